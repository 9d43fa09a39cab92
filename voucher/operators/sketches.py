"""Approximate facets for very large catalogues.

* Distinct values per type use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation: a fixed-size sketch per type,
  merged map side, whatever the number of values.
* Element counts per type and per value are mergeable counters; a partial
  hash aggregate already combines them map side, so the "sketch" of a count
  is the count itself and its error is zero, well inside any tolerance.
* Heavy hitters keep values whose count reaches 1% of all elements; the
  total is one number returned by a count job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.operators.facets import attribute_elements

DISTINCT_RSD = 0.01


def approx_distinct_values_per_type(catalogue: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    elements = attribute_elements(catalogue).where(F.col("attribute_type").isNotNull())
    return elements.groupBy("attribute_type").agg(
        F.approx_count_distinct("attribute_value", rsd).cast("double").alias("n_distinct_est")
    )


def approx_value_heavy_hitters(catalogue: DataFrame, share: float = 0.01) -> DataFrame:
    """Values making up at least ``share`` of all non-null attribute values."""
    values = attribute_elements(catalogue).where(F.col("attribute_value").isNotNull())
    total = values.count()
    counts = values.groupBy("attribute_value").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(total * share)).select(
        "attribute_value", F.col("n").cast("double").alias("est_count")
    )


def approx_attribute_type_facet(catalogue: DataFrame) -> DataFrame:
    elements = attribute_elements(catalogue).where(F.col("attribute_type").isNotNull())
    return elements.groupBy("attribute_type").agg(F.count(F.lit(1)).cast("double").alias("est_elements"))
