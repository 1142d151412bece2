"""stockcast: monthly sales and inventory analytics on Spark.

The library turns the raw tables of a medicinal-products maker (product
parameters, financial plan, wide monthly measures, hospitals and a feed of
stock movements) into a product-by-month panel, inventory metrics, model
features and baseline forecast backtests.  Every step is a lazy
``DataFrame -> DataFrame`` function built on Spark's own operators; the
``plans`` package wires them into jobs that read raw tables and write
results, and ``streaming`` keeps movement tables current from a feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
