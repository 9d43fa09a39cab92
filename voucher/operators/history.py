"""How records came to their current state, and strict loading of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucher.operators.load import accepted_lines, with_load_order
from voucher.operators.ordering import with_running_total
from voucher.sources.tables import CELL_COLUMNS, LINE_KEY

BATCH_LINES = 1000


def specimen_history(prepared: DataFrame, files: DataFrame) -> DataFrame:
    """Every accepted line of each record in load order, with the fields it changed.

    Cells travel as 64-bit hashes, so a record exported very often sorts
    short rows only.
    """
    fields = [c for c in CELL_COLUMNS if c != "collection_object_id"]
    lines = accepted_lines(prepared).dropDuplicates(list(LINE_KEY)).select(
        F.col("raw_id").alias("specimen_id"), *LINE_KEY, F.array(*[F.xxhash64(c) for c in fields]).alias("cells")
    )
    w = Window.partitionBy("specimen_id").orderBy("exported_at", *LINE_KEY)
    versions = with_load_order(lines, files).select(
        "*", F.row_number().over(w).alias("version"), F.lag("cells").over(w).alias("before"), F.lead("line_no").over(w).isNull().alias("is_current")
    )
    names = F.array(*[F.lit(c) for c in fields])
    changed = F.filter(names, lambda c, i: F.get("cells", i) != F.get("before", i))
    return versions.select("specimen_id", "version", *LINE_KEY, "exported_at", changed.alias("changed_fields"), "is_current")


def strict_load(prepared: DataFrame, files: DataFrame, batch_lines: int = BATCH_LINES) -> tuple[DataFrame, DataFrame]:
    """Load each file in batches up to its first batch with a refused line.

    Returns (loaded, report): the keys of the lines that stay loaded, and one
    row per file with its first refused line, the reason, and how many lines
    were loaded, refused and never sent.
    """
    lines = prepared.select(*LINE_KEY, "reject_reason").dropDuplicates(list(LINE_KEY))
    placed = with_running_total(lines, ["export_file"], ["line_no"], F.lit(1))
    placed = placed.withColumn("batch", F.floor((F.col("running") - 1) / batch_lines))
    stops = placed.where("reject_reason is not null").groupBy("export_file").agg(
        F.min(F.struct("line_no", "reject_reason", "batch")).alias("stop")
    )
    sent = placed.join(stops, "export_file", "left").select(
        *LINE_KEY, "reject_reason", "stop", F.coalesce(F.col("batch") <= F.col("stop.batch"), F.lit(True)).alias("sent")
    )
    counts = sent.groupBy("export_file").agg(
        F.first("stop").alias("stop"),
        F.count_if(F.expr("sent and reject_reason is null")).alias("n_loaded"),
        F.count_if(F.expr("sent and reject_reason is not null")).alias("n_refused"),
        F.count_if(~F.col("sent")).alias("n_not_sent"),
    )
    report = files.select("export_file").distinct().join(counts, "export_file", "left").select(
        "export_file", F.col("stop.line_no").alias("first_error_line"), F.col("stop.reject_reason").alias("reject_reason"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_loaded", "n_refused", "n_not_sent")],
    )
    return sent.where("sent and reject_reason is null").select(*LINE_KEY), report
