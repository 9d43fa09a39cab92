"""The portal's search index: what it holds, and what it should be sent.

The portal loads export files as they arrive and stops each at its first
batch with a refused line.  Its index therefore lacks records, and a file that
arrives late replaces newer records with older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.operators.history import strict_load
from voucher.operators.load import CATALOGUE_COLUMNS, upsert_winners
from voucher.sources.tables import LINE_KEY

_FIELDS = tuple(c for c in CATALOGUE_COLUMNS if c not in ("specimen_id", *LINE_KEY))


def indexed_records(prepared: DataFrame, files: DataFrame) -> DataFrame:
    """The records that the portal's own loader left in its index."""
    loaded, _ = strict_load(prepared, files)
    by_arrival = files.select("export_file", F.col("received_at").alias("exported_at"))
    return upsert_winners(prepared.join(loaded, list(LINE_KEY), "left_semi"), by_arrival).select(*CATALOGUE_COLUMNS)


def index_repairs(index: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Records that the index lacks ('add') or holds in another state ('replace').

    Two records are the same when all fields are, whichever lines they came from.
    """
    held = index.select(
        "specimen_id", F.struct(*_FIELDS).alias("held"), F.col("export_file").alias("indexed_file"), F.col("line_no").alias("indexed_line")
    )
    wanted = catalogue.select("specimen_id", *LINE_KEY, F.struct(*_FIELDS).alias("wanted"))
    differing = wanted.join(held, "specimen_id", "left").where(~F.col("wanted").eqNullSafe(F.col("held")))
    action = F.when(F.col("held").isNull(), "add").otherwise("replace")
    return differing.select("specimen_id", action.alias("action"), *LINE_KEY, "indexed_file", "indexed_line")
