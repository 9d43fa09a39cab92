"""The catalogue operators under their user-facing names.

Every function takes and returns DataFrames (compose with ``df.transform``);
see the modules named in each docstring for the details.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.operators import cleaning, facets, load, merge, results, search, search_index, uploads
from voucher.sources import catalogue_store, csv_export
from voucher.sources.tables import CELL_COLUMNS, LINE_KEY

PAGE_SIZE = search.PAGE_SIZE


# -- sources and sinks ------------------------------------------------------

def read_specimen_csv(spark: SparkSession, path: str | Sequence[str], line_number_column: str | None = None) -> DataFrame:
    """Headed UTF-8 CSV export files as raw text lines (sources.csv_export)."""
    return csv_export.read_export_csv(spark, path, line_number_column=line_number_column)


def load_specimens(
    spark: SparkSession, csv_path: str | Sequence[str], table_path: str, files: DataFrame | None = None
) -> DataFrame:
    """Load CSV export files into the versioned catalogue at ``table_path``.

    ``files`` is the delivery manifest (export_file, exported_at) that fixes
    the load order across files.  Without it the last load wins: its files, in
    name order, come after everything loaded before.  An existing catalogue
    keeps the ids the new files lack.  Returns the new version.
    """
    lines = csv_export.read_export_csv(spark, csv_path)
    if files is None:
        current, now = catalogue_store.read_latest(spark, table_path), F.lit(datetime.now(UTC))
        last = spark.range(1).select(F.lit(None).alias("last")) if current is None else current.agg(F.max("exported_at").alias("last"))
        loaded_at = last.select(F.greatest(now, F.col("last") + F.expr("interval 1 microsecond")).alias("at")).first()["at"]
        files = lines.select("export_file").distinct().withColumn("exported_at", F.lit(loaded_at))
    merge.load_export(spark, table_path, lines, files)
    return catalogue_store.read_latest(spark, table_path)


def upsert_specimens(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Records of ``incoming`` replace those of ``existing`` with the same specimen_id."""
    return merge.apply_winners(existing, incoming)


def apply_attribute_uploads(spark: SparkSession, table_path: str, uploaded: DataFrame) -> DataFrame:
    """Add users' uploaded attributes to the catalogue at ``table_path``, each once; returns their outcomes."""
    return uploads.apply_uploads(spark, table_path, uploaded)


def index_repairs(index: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Records that a search index lacks or holds in another state than the catalogue."""
    return search_index.index_repairs(index, catalogue)


def split_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) checked lines; rejected ones carry reject_reason."""
    prepared = load.prepare_lines(lines)
    return load.accepted_lines(prepared), load.rejected_lines(prepared)


# -- cleaning and projections ----------------------------------------------

def normalize_cells(lines: DataFrame, cols: Sequence[str] = CELL_COLUMNS) -> DataFrame:
    return cleaning.normalize_cells(lines, cols)


def decode_json_cells(lines: DataFrame, cols: Sequence[str] = CELL_COLUMNS) -> DataFrame:
    """(export_file, line_no, column_name, kind) for non-null cells of normalized lines."""
    return cleaning.cell_kinds(lines, cols)


def derive_coordinates(lines: DataFrame, lat: str = "dec_lat", lon: str = "dec_long") -> DataFrame:
    return cleaning.with_coordinates(lines, lat, lon)


def apply_specimen_schema(lines: DataFrame) -> DataFrame:
    """Typed attribute, part and part-attribute rows of the accepted lines."""
    return load.typed_elements(load.prepare_lines(lines))


def parse_began_date(lines: DataFrame, col: str = "began_date") -> DataFrame:
    return cleaning.with_began_ts(lines, col)


def validate_coordinates(lines: DataFrame) -> DataFrame:
    """Adds coord_status (ok, not_numeric, out_of_range) where both texts are present."""
    return cleaning.with_coordinates(lines)


def build_catalogue(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The catalogue with typed lists and decode_error, from raw lines and the manifest."""
    return load.build_catalogue(lines, files)


# -- filters and search ------------------------------------------------------

def filter_term(catalogue: DataFrame, attribute_type: str) -> DataFrame:
    return search.filter_term(catalogue, attribute_type)


def filter_wildcard(df: DataFrame, col: str, text: str) -> DataFrame:
    return search.filter_wildcard(df, col, text)


def filter_nested(catalogue: DataFrame, attribute_type: str, attribute_value: str) -> DataFrame:
    return search.filter_nested(catalogue, attribute_type, attribute_value)


def search_by_attribute(catalogue: DataFrame, attribute_type: str, attribute_value: str, limit: int = PAGE_SIZE) -> DataFrame:
    return search.search_page(catalogue, attribute_type, attribute_value, None, limit)


def search_by_name_and_attribute(
    catalogue: DataFrame, scientific_name: str | None, attribute_type: str, attribute_value: str, limit: int = PAGE_SIZE
) -> DataFrame:
    return search.search_page(catalogue, attribute_type, attribute_value, scientific_name, limit)


def first_by_guid(df: DataFrame, limit: int = PAGE_SIZE, offset: int = 0) -> DataFrame:
    return search.first_by_guid(df, limit, offset)


def lookup_specimens(catalogue: DataFrame, guids: Sequence[str] | None = None, guid_prefix: str | None = None) -> DataFrame:
    return search.lookup_specimens(catalogue, guids, guid_prefix)


def search_by_part(catalogue: DataFrame, part_name: str, attribute_type: str, attribute_value: str) -> DataFrame:
    return search.search_by_part(catalogue, part_name, attribute_type, attribute_value)


def filter_date_range(catalogue: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return search.filter_date_range(catalogue, start, end)


def filter_bounding_box(catalogue: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    return search.filter_bounding_box(catalogue, south, west, north, east)


def match_text(df: DataFrame, col: str, text: str, operator: str = "or") -> DataFrame:
    return search.match_text(df, col, text, operator)


# -- aggregations and results ------------------------------------------------

def attribute_type_facet(catalogue: DataFrame, size: int = facets.FACET_SIZE) -> DataFrame:
    return facets.attribute_type_facet(catalogue, size)


def attribute_value_facet(catalogue: DataFrame, min_count: int = facets.VALUE_MIN_COUNT, size: int = facets.FACET_SIZE) -> DataFrame:
    return facets.attribute_value_facet(catalogue, min_count, size)


def result_count(page: DataFrame) -> DataFrame:
    return results.result_count(page)


def decode_results(catalogue: DataFrame) -> DataFrame:
    return results.decode_results(catalogue)


def decode_failures(catalogue: DataFrame) -> DataFrame:
    return results.decode_failures(catalogue)


def specimen_summary(records: DataFrame, base_url: str = results.BASE_URL) -> DataFrame:
    return results.specimen_summary(records, base_url)


def attribute_details(records: DataFrame) -> DataFrame:
    return results.attribute_details(records)


def part_details(records: DataFrame) -> DataFrame:
    return results.part_details(records)


def part_attribute_details(records: DataFrame) -> DataFrame:
    return results.part_attribute_details(records)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "F", "LINE_KEY")]
