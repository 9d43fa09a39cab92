"""Access to the export tables kept as Parquet in one folder.

Every job reads its inputs from a folder holding one ``<name>.parquet`` per
table: ``specimen_export`` (one row per delivered export line, raw text),
``export_files`` (the delivery manifest), ``search_requests`` (the search
log) and ``collections`` (collection codes).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SPECIMEN_EXPORT = "specimen_export"
EXPORT_FILES = "export_files"
SEARCH_REQUESTS = "search_requests"
COLLECTIONS = "collections"

# Catalogue columns of an export line, in export order; all are raw text.
DECLARED_COLUMNS = (
    "collection_object_id",
    "guid",
    "guid_prefix",
    "scientific_name",
    "species",
    "dec_lat",
    "dec_long",
    "began_date",
    "spec_locality",
    "relatedcatalogeditems",
    "attributedetail",
    "partdetail",
)
# Columns some exports carry without the catalogue declaring them.
UNDECLARED_COLUMNS = ("collectors", "othercatalognumbers", "remarks")
CELL_COLUMNS = DECLARED_COLUMNS + UNDECLARED_COLUMNS
LINE_KEY = ("export_file", "line_no")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SPECIMEN_EXPORT)


def export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORT_FILES)


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEARCH_REQUESTS)


def collections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COLLECTIONS)
