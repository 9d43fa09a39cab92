"""Jobs that profile and clean raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.operators.cleaning import cell_kinds, distinct_lines, normalize_cells, with_began_ts, with_coordinates
from voucher.operators.load import CATALOGUE_COLUMNS, rejected_lines, typed_elements, upsert_versions
from voucher.plans.common import built_once, catalogue, prepared, raw_lines
from voucher.sources.tables import CELL_COLUMNS, LINE_KEY, export_files


def normalized_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct export lines with every cell stripped (empty -> null)."""
    lines = distinct_lines(raw_lines(spark, root))
    return normalize_cells(lines).select(*LINE_KEY, *CELL_COLUMNS)


def cell_json_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Kind (object, array, string) of every non-null cleaned cell."""
    return cell_kinds(normalized_lines(spark, root))


def coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Numeric point of each line with both coordinate texts present."""
    pts = with_coordinates(normalized_lines(spark, root))
    return pts.where(F.col("has_point_text")).select(*LINE_KEY, "lat", "lon")


def coordinate_status(spark: SparkSession, root: str) -> DataFrame:
    """ok / not_numeric / out_of_range for each line with both coordinate texts."""
    pts = with_coordinates(normalized_lines(spark, root))
    return pts.where(F.col("has_point_text")).select(*LINE_KEY, F.col("coord_status").alias("status"))


def began_dates(spark: SparkSession, root: str) -> DataFrame:
    """Collecting date text and its UTC instant for lines with a date."""
    lines = normalized_lines(spark, root).where(F.col("began_date").isNotNull())
    return with_began_ts(lines).select(*LINE_KEY, "began_date", "began_ts")


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every refused export line with the first reason that applies, kept in a quarantine table."""
    return built_once(spark, root, "quarantine", lambda: rejected_lines(prepared(spark, root)).select(
        *LINE_KEY, F.col("raw_id").alias("collection_object_id"), "reject_reason"
    ))


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return rejects(spark, root).groupBy("export_file", "reject_reason").agg(F.count(F.lit(1)).alias("n_lines"))


def specimen_elements(spark: SparkSession, root: str) -> DataFrame:
    """Typed attribute, part and part-attribute rows of every accepted line."""
    return typed_elements(prepared(spark, root))


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Winning line and number of accepted lines per record id."""
    return upsert_versions(prepared(spark, root), export_files(spark, root))


def loaded_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue table: one record per raw id, latest accepted line winning."""
    return catalogue(spark, root).select(*CATALOGUE_COLUMNS)


def json_kind_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cells per column and kind (null, string, object, array) over distinct lines."""
    lines = normalized_lines(spark, root)
    kinds = cell_kinds(lines)
    per_kind = kinds.groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("n_cells"))
    nulls = lines.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().cast("int").alias("is_null")) for c in CELL_COLUMNS
    ]))).groupBy("column_name").agg(F.sum("is_null").cast("bigint").alias("n_cells")).where(F.col("n_cells") > 0)
    return per_kind.unionByName(nulls.select("column_name", F.lit(None).cast("string").alias("kind"), "n_cells"))
