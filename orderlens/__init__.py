"""orderlens: order analytics on Spark.

Loads flat sales feeds into customers, products and orders tables with
validation, last-record-wins upserts and all-or-nothing snapshots, and reports
discounted revenue and best-selling products over any date range.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
