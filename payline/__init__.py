"""Compensation-review data jobs on Spark.

The package loads staged pay uploads into an effective-dated pay table,
publishes review-form values into it by fiscal year, restores form values to
a past cutoff, audits report access and computes the content of compensation
and promotion letters for a whole workforce. Every step is a DataFrame
transformation; jobs in :mod:`payline.plans` compose them and write results.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
