"""parcelflow: order-fulfilment analytics on Apache Spark.

Landed order and delivery feeds are joined into a daily fact table, stock is
recomputed per warehouse, every fact row is classified into an order cycle,
and dashboard reports are computed on top, all as DataFrame / Spark SQL /
Structured Streaming plans.
"""

__version__ = "0.1.0"
