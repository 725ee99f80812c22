"""Column builders shared by the operators: ordered windows, rolling statistics, calendar fields."""
