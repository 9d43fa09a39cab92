"""Jobs that write the catalogue as committed versions and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.operators import merge, search_index, uploads
from voucher.operators.load import CATALOGUE_COLUMNS
from voucher.plans.common import catalogue, prepared, raw_lines, start
from voucher.session import new_work_dir
from voucher.sources import catalogue_store as store
from voucher.sources import documents, tables


def load_specimen_export(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every export file as one new catalogue version and return it."""
    store_root = store_root or new_work_dir(start(spark), "catalogue")
    merge.load_export(spark, store_root, raw_lines(spark, root), tables.export_files(spark, root), prepared(spark, root))
    return store.read_latest(spark, store_root).select(*CATALOGUE_COLUMNS)


def merge_export_file(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the files one commit at a time in export order; the final version."""
    store_root = store_root or new_work_dir(start(spark), "catalogue")
    merge.merge_all(spark, store_root, prepared(spark, root), tables.export_files(spark, root))
    return store.read_latest(spark, store_root).select(*CATALOGUE_COLUMNS)


def store_quarantine(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The quarantine rows of a catalogue store."""
    return store.read_quarantine(spark, store_root)


def catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    return merge.catalogue_changes(prepared(spark, root), tables.export_files(spark, root))


def export_search_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each catalogue record as the JSON document a search index receives, to a new folder; returns them."""
    found = documents.search_documents(catalogue(spark, root))
    documents.write_documents(found, out_dir or new_work_dir(spark, "documents"))
    return found


def apply_attribute_uploads(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Add users' uploaded attributes to the stored catalogue, loading it first where there is none; each upload's outcome."""
    store_root = store_root or new_work_dir(start(spark), "catalogue")
    if store.committed_state(spark, store_root)[0] == 0:
        load_specimen_export(spark, root, store_root)
    return uploads.apply_uploads(spark, store_root, tables.read_table(spark, root, "attribute_uploads"))


def repair_search_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Records that the portal's index lacks or holds in an outdated state.

    Writes them to ``repairs`` and the JSON documents to send to ``documents``
    under ``out_dir``, a new folder.
    """
    out = out_dir or new_work_dir(start(spark), "index-repairs")
    records = catalogue(spark, root)
    index = search_index.indexed_records(prepared(spark, root), tables.export_files(spark, root))
    search_index.index_repairs(index, records).write.parquet(f"{out}/repairs")
    found = spark.read.parquet(f"{out}/repairs")
    documents.write_documents(documents.search_documents(records.join(found, "specimen_id", "left_semi")), f"{out}/documents")
    return found
