"""DataFrame -> DataFrame operators over bar panels, labels, models and portfolios."""
