"""Product documents brought up to date with a newer catalogue export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["product_id", "warehouse_id"]
EXPORTED = ["product_name", "product_category", "stock_level"]
HAS_KEY = "product_id is not null and warehouse_id is not null"


def merge_export(documents: DataFrame, export: DataFrame) -> DataFrame:
    """All documents after the merge, with ``change``: inserted, updated, unchanged or kept.

    Every document with the key of an export row takes its three exported fields,
    NULLs included, and keeps doc_id and tags. Documents without an export row stay
    as they are. Of export rows with one key the last line counts; rows
    without a full key are left out.
    """
    latest = (export.where(HAS_KEY).groupBy(*KEY)
              .agg(F.max_by(F.struct("product_name", "product_category", F.col("stock_level").cast("double").alias("stock_level")),
                            "line_number").alias("exported")))
    stored = documents.select(*KEY, F.struct("doc_id", *EXPORTED, "tags").alias("stored"))
    same = F.lit(True)
    for field in EXPORTED:
        same = same & F.col(f"stored.{field}").eqNullSafe(F.col(f"exported.{field}"))
    change = (F.when(F.col("stored").isNull(), "inserted").when(F.col("exported").isNull(), "kept")
              .when(same, "unchanged").otherwise("updated"))
    fields = [F.when(F.col("exported").isNull(), F.col(f"stored.{f}")).otherwise(F.col(f"exported.{f}")).alias(f) for f in EXPORTED]
    return stored.join(latest, KEY, "full_outer").select("stored.doc_id", *KEY, *fields, "stored.tags", change.alias("change"))


# Reference SQL; the view catalogue_export holds the export's rows with their line numbers.
MERGED_DOCUMENTS_SQL = """
WITH e AS (SELECT * FROM catalogue_export WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY line_number DESC) = 1)
SELECT c.doc_id, c.product_id, c.warehouse_id,
       CASE WHEN e.line_number IS NULL THEN c.product_name ELSE e.product_name END AS product_name,
       CASE WHEN e.line_number IS NULL THEN c.product_category ELSE e.product_category END AS product_category,
       CASE WHEN e.line_number IS NULL THEN c.stock_level ELSE e.stock_level::DOUBLE END AS stock_level, c.tags,
       CASE WHEN e.line_number IS NULL THEN 'kept'
            WHEN c.product_name IS DISTINCT FROM e.product_name OR c.product_category IS DISTINCT FROM e.product_category
                 OR c.stock_level IS DISTINCT FROM e.stock_level::DOUBLE THEN 'updated' ELSE 'unchanged' END AS change
FROM catalogue c LEFT JOIN e USING (product_id, warehouse_id)
UNION ALL
SELECT NULL, product_id, warehouse_id, product_name, product_category, stock_level::DOUBLE, NULL, 'inserted'
FROM e ANTI JOIN catalogue USING (product_id, warehouse_id)
"""
