"""barwise: daily-equity research analytics as Spark DataFrame jobs.

The package turns raw exchange exports, corporate actions, policy rates,
news replies and quote feeds into a clean bar panel, technical and spectral
features, event labels, model diagnostics, walk-forward classifiers and
portfolio reports.  Every operator is a ``DataFrame -> DataFrame`` function;
``barwise.plans`` wires them into named jobs that read a folder of Parquet
tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
