"""Facet counts over the catalogue.

Facets count list elements (a record with two 'sex' attributes adds two),
skip null keys and rank buckets by count descending, then key ascending by
UTF-8 bytes.  Counting is a partial hash aggregate per map task, so even a
key carried by a large share of all elements shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.functions.dates import utc_year
from voucher.operators.ordering import ranked_counts, ranked_within

FACET_SIZE = 100_000
VALUE_MIN_COUNT = 20


def attribute_elements(catalogue: DataFrame) -> DataFrame:
    """specimen_id, attribute_type, attribute_value per specimen attribute."""
    return catalogue.select("specimen_id", F.explode("attributes").alias("e")).select(
        "specimen_id", "e.attribute_type", "e.attribute_value"
    )


def part_elements(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("specimen_id", F.explode("parts").alias("p"))


def attribute_type_facet(catalogue: DataFrame, size: int = FACET_SIZE) -> DataFrame:
    counts = (
        attribute_elements(catalogue).where(F.col("attribute_type").isNotNull())
        .groupBy("attribute_type").agg(F.count(F.lit(1)).alias("n_elements"))
    )
    return ranked_counts(counts, "n_elements", ["attribute_type"], limit=size)


def attribute_value_facet(catalogue: DataFrame, min_count: int = VALUE_MIN_COUNT, size: int = FACET_SIZE) -> DataFrame:
    counts = (
        attribute_elements(catalogue).where(F.col("attribute_value").isNotNull())
        .groupBy("attribute_value").agg(F.count(F.lit(1)).alias("n_elements"))
        .where(F.col("n_elements") >= min_count)
    )
    return ranked_counts(counts, "n_elements", ["attribute_value"], limit=size)


def attribute_value_facet_by_type(catalogue: DataFrame, per_type: int = 10) -> DataFrame:
    counts = (
        attribute_elements(catalogue)
        .where(F.col("attribute_type").isNotNull() & F.col("attribute_value").isNotNull())
        .groupBy("attribute_type", "attribute_value").agg(F.count(F.lit(1)).alias("n_elements"))
    )
    return ranked_within(counts, ["attribute_type"], [F.col("n_elements").desc(), F.col("attribute_value").asc()], per_type)


def part_name_facet(catalogue: DataFrame) -> DataFrame:
    counts = (
        part_elements(catalogue).select("p.part_name").where(F.col("part_name").isNotNull())
        .groupBy("part_name").agg(F.count(F.lit(1)).alias("n_parts"))
    )
    return ranked_counts(counts, "n_parts", ["part_name"])


def part_attribute_type_facet(catalogue: DataFrame) -> DataFrame:
    counts = (
        part_elements(catalogue).select(F.explode("p.part_attributes").alias("e"))
        .select("e.attribute_type").where(F.col("attribute_type").isNotNull())
        .groupBy("attribute_type").agg(F.count(F.lit(1)).alias("n_elements"))
    )
    return ranked_counts(counts, "n_elements", ["attribute_type"])


def collection_facet(catalogue: DataFrame, collections: DataFrame) -> DataFrame:
    counts = (
        catalogue.where(F.col("guid_prefix").isNotNull()).groupBy("guid_prefix")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    names = collections.select("guid_prefix", "collection_name").dropDuplicates(["guid_prefix"])
    ranked = ranked_counts(counts, "n_records", ["guid_prefix"])
    return ranked.join(names, "guid_prefix", "left").select("guid_prefix", "collection_name", "n_records", "rank")


def scientific_name_facet(catalogue: DataFrame, size: int = 100) -> DataFrame:
    counts = (
        catalogue.where(F.col("scientific_name").isNotNull()).groupBy("scientific_name")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return ranked_counts(counts, "n_records", ["scientific_name"], limit=size)


def began_year_histogram(catalogue: DataFrame) -> DataFrame:
    return (
        catalogue.where(F.col("began_ts").isNotNull())
        .groupBy(utc_year(F.col("began_ts")).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def geo_grid_facet(catalogue: DataFrame) -> DataFrame:
    return (
        catalogue.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _list_size(col: str):
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(col)).cast("bigint")


def collection_summary(catalogue: DataFrame, collections: DataFrame) -> DataFrame:
    """Per collection code: records, points, dates, attributes, parts, undecodable."""
    per_prefix = catalogue.where(F.col("guid_prefix").isNotNull()).groupBy("guid_prefix").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("n_with_point"),
        F.count_if(F.col("began_ts").isNotNull()).alias("n_with_date"),
        F.sum(_list_size("attributes")).alias("n_attributes"),
        F.sum(_list_size("parts")).alias("n_parts"),
        F.count_if(F.col("decode_error").isNotNull()).alias("n_undecodable"),
    )
    names = (
        collections.select("guid_prefix", "institution", "collection_name").dropDuplicates(["guid_prefix"])
    )
    return per_prefix.join(names, "guid_prefix", "left").select(
        "guid_prefix", "institution", "collection_name", "n_records", "n_with_point", "n_with_date",
        F.coalesce("n_attributes", F.lit(0)).cast("bigint").alias("n_attributes"),
        F.coalesce("n_parts", F.lit(0)).cast("bigint").alias("n_parts"), "n_undecodable",
    )
