"""Attributes that users upload for catalogued specimens.

``apply_uploads`` adds them to the specimens' attribute lists in a catalogue
store and keeps what became of every upload beside the version that it made.
An upload is added once: applying it again changes nothing.  A refused upload
is tried again with each run, as its specimen may have been loaded since.
A later export line of a specimen replaces the whole record, list included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucher.functions.text import strip_ws
from voucher.operators import merge
from voucher.operators.ordering import with_running_total
from voucher.sources import catalogue_store as store

ADDED = "added"
INCOMPLETE = "incomplete"
UNKNOWN_SPECIMEN = "unknown_specimen"
AMBIGUOUS_SPECIMEN = "ambiguous_specimen"


def _n_elements(cell: Column) -> Column:
    """Elements of a list cell: none for null, one for a bare object."""
    return F.when(cell.startswith("{"), 1).otherwise(F.coalesce(F.json_array_length(cell), F.lit(0)))


def upload_outcomes(catalogue: DataFrame, uploads: DataFrame) -> DataFrame:
    """What becomes of each upload: upload_id, status, specimen_id, pos, attribute_value, element.

    Added uploads carry their record, their place in its list from 0 (in
    order of uploaded_at, then upload_id) and the list element as JSON; these
    are null for the others.  Only records with an uploaded guid leave the
    scan of the catalogue, and a specimen with very many uploads is numbered
    by many tasks.
    """
    once = uploads.dropDuplicates(["upload_id"])
    holders = catalogue.join(once.select("guid").distinct(), "guid", "left_semi").groupBy("guid").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(F.struct("specimen_id", _n_elements(F.col("attributedetail")).alias("n_elements"))).alias("record"),
    )
    value = strip_ws(F.col("attribute_value"))
    blank = F.coalesce(strip_ws(F.col("attribute_type")) == "", F.lit(True)) | F.coalesce(value == "", F.lit(True))
    status = (
        F.when(blank, INCOMPLETE).when(F.col("n_records").isNull(), UNKNOWN_SPECIMEN)
        .when(F.col("n_records") > 1, AMBIGUOUS_SPECIMEN).otherwise(ADDED)
    )
    element = F.to_json(F.struct("attribute_type", value.alias("attribute_value"), "attribute_remark"))
    checked = once.join(holders, "guid", "left").select(
        "upload_id", "uploaded_at", status.alias("status"), "record", value.alias("value"), element.alias("json")
    )
    # Refused uploads share the empty id, which no record has.
    keyed = checked.withColumn("holder", F.when(F.col("status") == ADDED, F.col("record.specimen_id")).otherwise(""))
    placed = with_running_total(keyed, ["holder"], ["uploaded_at", "upload_id"], F.lit(1))

    def if_added(c: Column) -> Column:
        return F.when(F.col("status") == ADDED, c)

    return placed.select(
        "upload_id", "status", if_added(F.col("holder")).alias("specimen_id"),
        if_added(F.col("record.n_elements") + F.col("running") - 1).cast("int").alias("pos"),
        if_added(F.col("value")).alias("attribute_value"), if_added(F.col("json")).alias("element"),
    )


def with_added_attributes(catalogue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The records that gain attributes, with the new elements at the end of their lists.

    Existing elements keep their text.
    """
    new = outcomes.where(F.col("status") == ADDED).groupBy("specimen_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "element")))["element"].alias("new")
    )
    cell = F.col("attributedetail")
    old = F.when(cell.startswith("{"), cell).when(_n_elements(cell) > 0, F.substring(cell, F.lit(2), F.length(cell) - 2))
    joined = F.concat(F.lit("["), F.array_join(F.array(old, F.array_join("new", ",")), ","), F.lit("]"))
    return catalogue.join(new, "specimen_id").withColumn("attributedetail", joined).select(catalogue.columns)


def apply_uploads(spark: SparkSession, root: str, uploads: DataFrame) -> DataFrame:
    """Add uploads to the catalogue stored at ``root``; returns what became of each.

    Changed records and the outcomes become visible together, as one new
    version.  Where nothing changes, none is written.
    """
    version, _ = store.committed_state(spark, root)
    current = store.read_version(spark, root, version)
    if current is None:
        raise ValueError(f"no catalogue at {root}")
    known = store.read_uploads(spark, root)
    pending = uploads.join(known.where(F.col("status") == ADDED), "upload_id", "left_anti")
    outcomes = upload_outcomes(current, pending).join(known, ["upload_id", "status"], "left_anti").checkpoint()
    if not outcomes.isEmpty():
        merge.commit_records(spark, root, version, with_added_attributes(current, outcomes), uploads=outcomes)
    return store.read_uploads(spark, root).join(uploads, "upload_id", "left_semi")
