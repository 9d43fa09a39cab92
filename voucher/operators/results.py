"""Result shaping: the strict result check and the flattened result tables.

A record can be loaded, matched and counted in a facet yet not fit the shape
a result page shows (required text fields, string values, lists of objects).
``decode_error`` holds the path of its first misfit and is computed once at
load time; these steps only filter on it and flatten the typed lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_URL = "https://records.example.org/guid/"
RESULT_COLUMNS = (
    "specimen_id", "guid", "species", "relatedcatalogeditems", "dec_lat", "dec_long", "spec_locality",
    "attributedetail", "partdetail",
)


def decodable(catalogue: DataFrame) -> DataFrame:
    return catalogue.where(F.col("decode_error").isNull())


def decode_results(catalogue: DataFrame) -> DataFrame:
    """Records that fit the result shape, with the result fields."""
    return decodable(catalogue).select(*RESULT_COLUMNS)


def decode_failures(catalogue: DataFrame) -> DataFrame:
    """Records that do not fit, with the path of the first failing field."""
    return catalogue.where(F.col("decode_error").isNotNull()).select(
        "specimen_id", "guid", F.col("decode_error").alias("failed_path")
    )


def decode_failure_summary(failures: DataFrame) -> DataFrame:
    """Undecodable records per failing field, indexes written as []."""
    field = F.regexp_replace("failed_path", r"\[[0-9]+\]", "[]")
    return failures.groupBy(field.alias("failed_field")).agg(F.count(F.lit(1)).alias("n_records"))


def specimen_summary(results: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One summary row per record: label, link, locality, coordinates, related items.

    ``concat`` propagates nulls, so coordinates exist only when both texts do.
    """
    return results.select(
        "specimen_id",
        F.concat(F.col("guid"), F.lit(" | "), F.col("species")).alias("label"),
        F.concat(F.lit(base_url), F.col("guid")).alias("record_url"),
        F.col("spec_locality").alias("locality"),
        F.concat(F.col("dec_lat"), F.lit(", "), F.col("dec_long")).alias("coordinates"),
        F.col("relatedcatalogeditems").alias("related"),
    )


def _blank(c):
    return F.coalesce(c, F.lit(""))


def attribute_details(results: DataFrame) -> DataFrame:
    """One row per attribute of each record, in list order."""
    rows = results.select("specimen_id", "guid", F.posexplode("attributes").alias("pos", "e"))
    return rows.select(
        "specimen_id", "guid", F.col("pos").cast("int").alias("pos"),
        F.col("e.attribute_type").alias("attribute_type"), F.col("e.attribute_value").alias("attribute_value"),
        _blank(F.col("e.attribute_remark")).alias("attribute_remark"), _blank(F.col("e.attribute_date")).alias("attribute_date"),
    )


def part_details(results: DataFrame) -> DataFrame:
    """One row per part of each record, in list order; parts without attributes included."""
    rows = results.select("specimen_id", "guid", F.posexplode("parts").alias("pos", "p"))
    return rows.select(
        "specimen_id", "guid", F.col("pos").cast("int").alias("pos"),
        F.col("p.partID").alias("part_id"), F.col("p.part_name").alias("part_name"),
        *[_blank(F.col("p." + f)).alias(f) for f in ("condition", "disposition", "part_remark", "part_barcode")],
    )


def part_attribute_details(results: DataFrame) -> DataFrame:
    """One row per attribute of every part of each record."""
    parts = results.select("specimen_id", F.posexplode("parts").alias("part_pos", "p"))
    rows = parts.select("specimen_id", "part_pos", F.col("p.partID").alias("part_id"), F.posexplode("p.part_attributes").alias("pos", "e"))
    return rows.select(
        "specimen_id", F.col("part_pos").cast("int").alias("part_pos"), F.col("pos").cast("int").alias("pos"), "part_id",
        F.col("e.attribute_type").alias("attribute_type"), F.col("e.attribute_value").alias("attribute_value"),
        _blank(F.col("e.attribute_remark")).alias("attribute_remark"), _blank(F.col("e.attribute_date")).alias("attribute_date"),
    )


def result_count(page: DataFrame) -> DataFrame:
    """Number of rows shown on a result page (after the limit and the decode drop)."""
    return page.agg(F.count(F.lit(1)).cast("bigint").alias("n_results"))
