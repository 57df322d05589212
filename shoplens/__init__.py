"""shoplens: retail analytics on Spark.

Cleans raw shop exports into a checked star schema, derives order-level
financials, reports revenue, margin, returns, cohorts and BI measures, and
trains and evaluates repeat-purchase models, all as DataFrame functions.
"""

__version__ = "0.1.0"
