"""Continuous catalogue load from export files as they arrive.

One streaming query reads a folder of export-line files and checks every line
once (the same per-line projection as the batch load).  Of each batch

* the rejected lines go to the store's quarantine with their raw cells, but for
  copies of lines that are there already;
* the last accepted line per record id is compared with the record that the
  catalogue store holds; only a line later in load order (exported_at,
  export_file, line_no) wins, so a file that arrives late never overwrites newer
  data.  A win changes the facet: -1 for each attribute type of the replaced
  record, +1 for each of the new one.

``foreachBatch`` commits upserts and rejected lines to the store together, once
even if the batch is replayed, and adds the changes to the attribute type counts, a small
table committed as a new version per batch.  A commit writes the batch's
records only; every twentieth or so writes the whole catalogue, so readers
combine few folders however long the stream runs.  A batch takes all waiting
files up to a number of bytes, so many small files need few batches.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.operators import merge
from voucher.operators.load import CATALOGUE_COLUMNS, as_written, prepare_lines
from voucher.operators.nested import typed_attributes
from voucher.operators.ordering import ranked_counts
from voucher.session import tune
from voucher.sources import catalogue_store as store
from voucher.sources.tables import LINE_KEY

RAW_QUARANTINE_CELLS = ("collection_object_id", "guid", "dec_lat", "dec_long", "began_date", "attributedetail", "partdetail")
_RECORD_FIELDS = tuple(c for c in CATALOGUE_COLUMNS if c != "specimen_id")

BATCH_BYTES = 256 * 1024 * 1024


def _paths(root: str) -> dict[str, str]:
    return {
        "catalogue": os.path.join(root, "catalogue"),
        "facet": os.path.join(root, "facet"),
        "catalogue_checkpoint": os.path.join(root, "checkpoint", "catalogue"),
    }


def _winners(last: DataFrame, current: DataFrame | None) -> DataFrame:
    """Of a batch's last lines those that become their id's record, with the attribute types (``old_types``) of the record replaced."""
    if current is None:
        return last.withColumn("old_types", F.lit(None).cast("array<string>"))
    order = F.struct(*store.LOAD_ORDER)
    # Only ids in the batch leave the scan of the stored records.
    held = store.latest_records(current.join(last.select("specimen_id"), "specimen_id", "left_semi"))
    held = held.select("specimen_id", order.alias("held"), F.col("types").alias("old_types"))
    return last.join(held, "specimen_id", "left").where(F.col("held").isNull() | (order > F.col("held"))).drop("held")


def _new_rejects(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """The batch's rejected lines that the quarantine lacks, each once."""
    rejects = batch.where("rejected is not null").select(*LINE_KEY, "rejected.*").dropDuplicates(list(LINE_KEY))
    known = store.read_quarantine(spark, root)
    return rejects if known is None else rejects.join(known.select(*LINE_KEY), list(LINE_KEY), "left_anti")


def _apply_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Commit the batch's upserts and rejected lines to the catalogue and its changes to the facet."""
    paths = _paths(root)
    version, done = store.committed_state(spark, paths["catalogue"])
    replayed = str(batch_id) in done  # then its commit is the latest
    batch = batch.persist(StorageLevel.DISK_ONLY)  # the checks run once for both kinds of lines
    last = store.latest_records(batch.where("rejected is null").drop("rejected")).persist()
    won = _winners(last, store.read_version(spark, paths["catalogue"], version - replayed)).persist()
    if not replayed:
        merge.commit_records(spark, paths["catalogue"], version, won.drop("old_types"), [str(batch_id)], _new_rejects(spark, paths["catalogue"], batch))
    changes = [won.select(F.explode(c).alias("attribute_type"), F.lit(n).alias("delta")) for c, n in (("types", 1), ("old_types", -1))]
    deltas = changes[0].unionByName(changes[1]).where("attribute_type is not null").groupBy("attribute_type").agg(F.sum("delta").alias("delta"))
    version, _ = store.committed_state(spark, paths["facet"])
    # A replayed batch finds its own commit as the latest; start from the one before it.
    done = {r.version: r.files for r in store.commit_log(spark, paths["facet"]).collect()}
    base = version
    while base > 0 and str(batch_id) in (done.get(base) or []):
        base -= 1
    counts = store.read_version(spark, paths["facet"], base)
    if counts is not None:
        deltas = deltas.unionByName(counts.select("attribute_type", F.col("n_elements").alias("delta")))
    new_counts = deltas.groupBy("attribute_type").agg(F.sum("delta").alias("n_elements")).where(F.col("n_elements") > 0)
    store.write_version(spark, paths["facet"], base + 1, new_counts, [str(batch_id)])
    for held in (won, last, batch):
        held.unpersist()


def run_export_stream(
    spark: SparkSession, lines_dir: str, files: DataFrame, root: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> None:
    """Stream every export-line file under ``lines_dir`` into the tables under ``root``.

    Runs until the folder is drained (availableNow) and can be called again:
    the checkpoint makes the query resume after its last committed batch.
    """
    tune(spark)
    paths = _paths(root)
    schema = spark.read.parquet(lines_dir).schema
    manifest = files.select("export_file", "exported_at").dropDuplicates(["export_file"])

    lines = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(lines_dir)
    query = (
        _checked_lines(lines).join(manifest, "export_file", "left")
        .writeStream.foreachBatch(lambda df, batch_id: _apply_batch(spark, root, df, batch_id))
        .option("checkpointLocation", paths["catalogue_checkpoint"]).outputMode("append")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _checked_lines(lines: DataFrame) -> DataFrame:
    """Every line as a record with its attribute types; ``rejected`` has reason and raw cells of a rejected line, else null."""
    checked = prepare_lines(lines, keep_raw=RAW_QUARANTINE_CELLS)
    accepted = F.col("reject_reason").isNull()
    rejected = F.struct("reject_reason", *[F.col("raw_" + c).alias(c) for c in RAW_QUARANTINE_CELLS])
    # Lists of rejected lines are not typed.
    lists = {c: F.when(accepted, F.col(c)) for c in ("attributedetail", "v_attributedetail")}
    return checked.withColumns(lists | {"rejected": F.when(~accepted, rejected)}).select(
        F.col("raw_id").alias("specimen_id"), *_RECORD_FIELDS, typed_attributes(as_written("attributedetail"))["attribute_type"].alias("types"), "rejected"
    )


def streamed_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after the batches committed so far."""
    return store.read_latest(spark, _paths(root)["catalogue"]).select(*CATALOGUE_COLUMNS)


def streamed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return store.read_quarantine(spark, _paths(root)["catalogue"]).select(*LINE_KEY, "reject_reason", *RAW_QUARANTINE_CELLS)


def streamed_facet(spark: SparkSession, root: str) -> DataFrame:
    _, counts = _latest(spark, _paths(root)["facet"])
    if counts is None:
        counts = spark.createDataFrame([], "attribute_type string, n_elements bigint")
    counts = counts.select("attribute_type", F.col("n_elements").cast("bigint").alias("n_elements"))
    return ranked_counts(counts, "n_elements", ["attribute_type"], limit=100_000)


def _latest(spark: SparkSession, root: str):
    version, _ = store.committed_state(spark, root)
    return version, store.read_version(spark, root, version)
