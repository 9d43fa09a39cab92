"""Records from field stations' CSV files, each with all of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.functions.csv_text import cell_of, named_cells, record_cells
from voucher.functions.file_records import RECORDS_SCHEMA, file_records
from voucher.functions.json_cells import with_json_cells
from voucher.functions.text import normalize_cell
from voucher.operators.load import prepare_lines
from voucher.session import ship_to_workers
from voucher.sources.tables import CELL_COLUMNS


def station_lines(deliveries: DataFrame) -> DataFrame:
    """Checked data records of the files in (delivery_no, file_name, content); copies count once.

    The columns are those of ``prepare_lines``, with ``raw_named`` (all cells
    under their header names) and ``raw_delivery_no``.  Records go to tasks
    one by one after the split, so a large file is checked by many tasks.
    """
    ship_to_workers(file_records.__module__)
    files = deliveries.select(F.col("delivery_no").cast("bigint"), F.col("content").cast("binary"))
    # Copies are dropped record by record, so that no whole file is moved.
    records = files.mapInArrow(file_records, RECORDS_SCHEMA).dropDuplicates(["delivery_no", "line_no"]).select(
        F.col("delivery_no").cast(deliveries.schema["delivery_no"].dataType).alias("delivery_no"), "line_no", "header", "record"
    )
    cells = records.select("delivery_no", "line_no", record_cells(F.col("header")).alias("header"), record_cells(F.col("record")).alias("cells"))
    named = cells.select("*", named_cells(F.col("header"), F.col("cells")).alias("named"))
    surplus = F.slice("cells", F.size("header") + 1, F.greatest(F.size("cells") - F.size("header"), F.lit(0)))
    return prepare_lines(
        named.select(
            "delivery_no", "named", F.col("delivery_no").cast("string").alias("export_file"), F.col("line_no").cast("bigint").alias("line_no"),
            *[cell_of(F.col("named"), c).alias(c) for c in CELL_COLUMNS],
            # The leading comma marks surplus cells even where all are empty.
            F.when(F.size(surplus) > 0, F.concat(F.lit(","), F.array_join(surplus, ",", ""))).alias("trailing_cells"),
        ),
        keep_raw=("named", "delivery_no"),
    )


def refused_records(checked: DataFrame) -> DataFrame:
    """Refused records with their reason and all cells."""
    return checked.where("reject_reason is not null").select(
        F.col("raw_delivery_no").alias("delivery_no"), "line_no", F.col("raw_id").alias("collection_object_id"), "reject_reason",
        F.col("raw_named").alias("cells"),
    )


def latest_records(checked: DataFrame) -> DataFrame:
    """The last accepted record of each id: specimen_id, delivery_no, line_no, cells."""
    order = F.struct("raw_delivery_no", "line_no")
    last = checked.where("reject_reason is null").groupBy(F.col("raw_id").alias("specimen_id")).agg(
        F.max_by(F.struct(F.col("raw_delivery_no").alias("delivery_no"), "line_no", F.col("raw_named").alias("cells")), order).alias("r")
    )
    return last.select("specimen_id", "r.*")


def latest_evidence(checked: DataFrame) -> DataFrame:
    """What the last accepted record of each id says about its specimen: name, date and point."""
    told = F.struct("scientific_name", "began_ts", "lat", "lon")
    last = checked.where("reject_reason is null").groupBy(F.col("raw_id").alias("record_id")).agg(F.max_by(told, F.struct("raw_delivery_no", "line_no")).alias("r"))
    return last.select("record_id", "r.*")


def record_columns(records: DataFrame) -> DataFrame:
    """One row per record and column with a cell: its cleaned value and JSON kind."""
    cells = records.select("specimen_id", "delivery_no", "line_no", F.inline("cells")).withColumn("value", normalize_cell(F.col("value")))
    return with_json_cells(cells.where("value is not null"), ["value"]).select(
        "specimen_id", "column_no", "column_name", "value", F.col("k_value").alias("kind"), "delivery_no", "line_no"
    )
