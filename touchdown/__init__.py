"""touchdown: point-in-time feature engineering and landing-time prediction on Spark.

The library turns per-flight records and irregular update feeds into
training sets (time grids, as-of joins, data-quality filters, day-level
splits), fits MLlib regressors that correct the best available arrival
estimate, and reports prediction error overall and by lookahead.  Every
operator is a lazy DataFrame transformation; nothing is collected to the
driver except model parameters and one-row configuration lookups.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml", "jobs"]
