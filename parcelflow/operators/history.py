"""One cleaned order history for all reports."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas

EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
UNUSABLE = "sysrundate is null or order_id is null"


def trimmed(text: str) -> Column:
    """Text without Unicode white space at its ends; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(text, EDGE_SPACE, ""), F.lit(""))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Usable order rows in one spelling, each distinct one once, with ``copies``: how many rows it stands for.

    Text is trimmed, warehouse ids get upper-case ASCII letters, and the known status words
    their usual spelling. Cleaning cleaned rows again changes nothing.
    """
    low, up = string.ascii_lowercase, string.ascii_uppercase
    texts = {c: trimmed(c) for c in ("product_id", "inventory_source", "customer_id", "sameday_order_status")}
    rows = orders.where(f"not ({UNUSABLE})").withColumns(texts)
    lowered = F.translate("sameday_order_status", up, low)
    status = F.col("sameday_order_status")
    for word in schemas.ORDER_STATUSES:
        status = F.when(lowered == word.lower(), word).otherwise(status)
    rows = rows.withColumns({"inventory_source": F.translate("inventory_source", low, up), "sameday_order_status": status})
    return rows.groupBy(*[f.name for f in schemas.ORDERS.fields]).agg(F.count(F.lit(1)).alias("copies"))
