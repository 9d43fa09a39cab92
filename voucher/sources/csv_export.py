"""Reading delivered CSV export files as raw text lines.

Each file has its own header, in any column order.  A record's cells are
mapped to its file's header by position.  No cell, column or repeated name is
lost: cells under names that the catalogue does not declare come in
``other_cells``, and cells after the last header column in ``trailing_cells``.

Quoted cells may hold line breaks, so whether a line starts a record depends
on every quote before it in the file.  Files are still read in blocks by many
tasks: a first pass counts each block's quotes and records for both cases,
inside and outside a quoted cell, and running totals over a file's blocks then
tell where each block really starts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucher.functions.csv_text import BYTE_ORDER_MARK, cell_of, named_cells, record_cells
from voucher.session import new_work_dir
from voucher.sources.tables import CELL_COLUMNS

FILE_NAME = r"([^/]+)$"
BLOCK = ("path", "block")


def _turns(line: Column) -> Column:
    """1 if a line's quotes lead from outside a quoted cell to inside one or back, else 0.

    Doubled quotes never do, nor does a single one amid an unquoted cell.
    """
    single = F.replace(line, F.lit('""'), F.lit(""))
    edges = F.regexp_replace(single, '(?<=[^,])"(?=[^,\r])', "")
    return (F.length(edges) - F.length(F.replace(edges, F.lit('"'), F.lit("")))) % 2


def file_blocks(lines: DataFrame) -> DataFrame:
    """Per block of a file: ``opened`` (1 if it starts inside a quoted cell), ``closed`` (the same for its end) and ``before``, the records that start in earlier blocks.

    ``lines`` has path, block, seq, turns and blank; no text is moved.
    """
    in_block = Window.partitionBy(*BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("turns").over(in_block), F.lit(0)) % 2
    counts = lines.select(*BLOCK, "turns", "blank", inside.alias("inside")).groupBy(*BLOCK).agg(
        (F.sum("turns") % 2).alias("turns"),
        *[F.count_if((F.col("inside") == i) & ~F.col("blank")).alias(f"starts_{i}") for i in (0, 1)],
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("opened", F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2)
    # A line starts a record where the block's own quotes undo the state it starts in.
    starts = F.when(F.col("opened") == 0, F.col("starts_0")).otherwise(F.col("starts_1"))
    return counts.withColumn("starts", starts).select(
        *BLOCK, "opened", ((F.col("opened") + F.col("turns")) % 2).alias("closed"), "starts",
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("before"),
    )


def csv_records(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """(path, record_no, record): the records of CSV files with their text, the header as number 1.

    Records end at LF or CRLF outside of quotes; empty lines there are left
    out.  Each block's lines meet in one task, and a record that spans blocks
    is put together from its parts.  The parts are written to the work folder
    first, so that later steps don't read the files again.
    """
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value", _turns(F.col("value")).alias("turns"), F.col("value").isin("", "\r").alias("blank"),
    )
    order = Window.partitionBy(*BLOCK).orderBy("seq")
    inside = (F.col("opened") + F.sum("turns").over(order) - F.col("turns")) % 2 == 1
    placed = lines.join(file_blocks(lines.drop("value")), list(BLOCK)).withColumn("inside", inside)
    starts = F.sum((~F.col("inside") & ~F.col("blank")).cast("long")).over(order)
    placed = placed.withColumn("record_no", F.col("before") + starts).where("inside or not blank")
    # Only a block's first and last record can have parts in other blocks.
    last = F.col("before") + F.col("starts")
    parted = (F.col("record_no") == F.col("before")) | ((F.col("closed") == 1) & (F.col("record_no") == last))
    parts = placed.groupBy(*BLOCK, "record_no", parted.alias("parted")).agg(F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("lines"))
    written = new_work_dir(spark, "csv-records")
    parts.select("path", "block", "record_no", "parted", F.array_join("lines.value", "\n").alias("record")).write.parquet(written)
    parts = spark.read.parquet(written)
    joined = parts.where("parted").groupBy("path", "record_no").agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"))
    records = parts.where("not parted").select("path", "record_no", "record").union(
        joined.select("path", "record_no", F.array_join("parts.record", "\n"))
    )
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def read_export_csv(
    spark: SparkSession, paths: Sequence[str] | str, line_number_column: str | None = None, file_name: str = FILE_NAME
) -> DataFrame:
    """Raw export lines of CSV files: export_file, line_no, the cells, trailing_cells, other_cells.

    ``line_number_column`` names a header column some exporters add to
    number their data lines; when a file has it, line_no comes from it (so a
    re-sent copy of a line keeps its number), otherwise from the position.
    ``file_name`` is a pattern whose group is the export's name in its path.
    ``other_cells`` lists (column_no, column_name, value) of all columns that
    have no column of their own here: unknown, blank and earlier repeated
    names.

    Files are read in blocks by many tasks; a block's size is Spark's
    ``spark.sql.files.maxPartitionBytes``.
    """
    records = csv_records(spark, paths)
    text = F.when(F.col("record_no") == 1, F.regexp_replace("record", "^" + BYTE_ORDER_MARK, "")).otherwise(F.col("record"))
    cells = record_cells(text)
    headers = records.where("record_no = 1").select("path", cells.alias("header"))
    lines = records.where("record_no > 1").join(headers, "path").select("path", (F.col("record_no") - 1).alias("line_no"), "header", cells.alias("cells"))
    lines = lines.select("path", "line_no", "header", "cells", named_cells(F.col("header"), F.col("cells")).alias("named"))
    n_head, n_cells = F.size("header"), F.size("cells")
    surplus = F.slice("cells", n_head + 1, F.greatest(n_cells - n_head, F.lit(0)))
    own = [*CELL_COLUMNS, *([line_number_column] if line_number_column else [])]
    names = F.col("named.column_name")
    others = F.filter(
        F.col("named"),
        lambda c: ~c["column_name"].isin(own) | F.array_contains(F.slice(names, c["column_no"] + 1, n_head), c["column_name"]),
    )
    line_no = F.col("line_no")
    if line_number_column is not None:
        line_no = F.coalesce(cell_of(F.col("named"), line_number_column).try_cast("bigint"), line_no)
    return lines.select(
        F.regexp_extract("path", file_name, 1).alias("export_file"),
        line_no.alias("line_no"),
        *[cell_of(F.col("named"), c).alias(c) for c in CELL_COLUMNS],
        F.when(n_cells > n_head, F.array_join(surplus, ",", "")).alias("trailing_cells"),
        others.alias("other_cells"),
    )


def csv_paths(folder: str) -> str:
    return os.path.join(folder, "*.csv")
