"""Merging export files into a versioned catalogue, one commit per file.

``merge_all`` commits the records of one delivered file at a time: each accepted line
inserts or wholly replaces the record of its raw id (the file's last line per
id wins), ids the file lacks are kept, rejected lines change nothing and go to
the quarantine.  The records of all files to merge are written together, and
each commit makes one more file's count.  A file already named in the
commit log is skipped, so merging twice changes nothing, and an interrupted
merge leaves no commit, so the next run simply redoes that file.

``catalogue_changes`` states, for every file in export order, which ids it
inserted, updated or left identical, from the line history alone: the
record after a file is that file's last accepted line of the id, and the
record before is the previous file's version of the id, found with a lag
over the (few) files that carry each id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucher.operators.load import (
    CATALOGUE_COLUMNS,
    accepted_lines,
    prepare_lines,
    rejected_lines,
    upsert_winners,
    with_load_order,
)
from voucher.sources import catalogue_store as store
from voucher.sources.tables import LINE_KEY

# Commits of changed records between two that write the whole table.
MERGE_AFTER = 20


def winners_and_rejects(prepared: DataFrame, files: DataFrame, per_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """(winning records of the accepted lines, of each file with ``per_file``; the rejected lines)."""
    winners = upsert_winners(prepared, files, [*CATALOGUE_COLUMNS[1:], "exported_at"], per_file)
    rejects = rejected_lines(prepared).select(*LINE_KEY, F.col("raw_id").alias("collection_object_id"), "reject_reason")
    return winners, rejects


def apply_winners(current: DataFrame | None, winners: DataFrame) -> DataFrame:
    """Upsert ``winners`` into ``current``; of two records of an id, the later in load order stays.

    Load order is exported_at, export_file, line_no, so loading an older file
    again changes nothing.  Tables without exported_at can't tell: there the
    incoming record replaces the stored one.
    """
    if current is None:
        return winners
    if "exported_at" not in current.columns or "exported_at" not in winners.columns:
        return current.join(winners.select("specimen_id"), "specimen_id", "left_anti").unionByName(winners)
    return store.latest_records(current.unionByName(winners))


def commit_records(
    spark: SparkSession, root: str, version: int, records: DataFrame, names: Sequence[str] = (),
    rejects: DataFrame | None = None, uploads: DataFrame | None = None,
) -> None:
    """Commit changed records on top of ``version``.

    Only these records are written.  After ``MERGE_AFTER`` such commits one
    writes the whole table, so readers combine a bounded number of folders.
    """
    parts = len(store.version_parts(spark, root, version))
    adds = 0 < parts < MERGE_AFTER
    if not adds:
        records = apply_winners(store.read_version(spark, root, version), records)
    store.write_version(spark, root, version + 1, records, list(names), rejects, adds, uploads)


def _commit(spark: SparkSession, root: str, version: int, prepared: DataFrame, files: DataFrame, names: list[str]) -> None:
    """Commit the records of checked lines, with the lines refused."""
    winners, rejects = winners_and_rejects(prepared, files)
    commit_records(spark, root, version, winners, names, rejects)


def files_in_load_order(files: DataFrame) -> list[str]:
    """Manifest file names by (exported_at, export_file); one short row per file."""
    ordered = files.dropDuplicates(["export_file"]).orderBy("exported_at", "export_file").select("export_file")
    return [r.export_file for r in ordered.collect()]


def merge_all(spark: SparkSession, root: str, prepared: DataFrame, files: DataFrame, stop_after: int | None = None) -> int:
    """Merge the checked lines of every file not yet committed, in load order; returns files merged now.

    All files' records are found and written in one pass, and their commits
    in one more.  When there are more than ``MERGE_AFTER`` since the last
    whole table, the last file's commit writes the next one, so a run writes
    the catalogue once at most, however many files it merges.
    """
    version, merged = store.committed_state(spark, root)
    pending = [name for name in files_in_load_order(files) if name not in merged][:stop_after]
    if not pending:
        return 0
    parts, folder = len(store.version_parts(spark, root, version)), store.new_folder(version + 1)
    lines = prepared.where(F.col("export_file").isin(pending))
    records, rejects = (
        store.write_rows(spark, path(root, folder), rows)
        for path, rows in zip((store.version_path, store.quarantine_path), winners_and_rejects(lines, files, per_file=True), strict=True)
    )
    added = pending if parts + len(pending) <= MERGE_AFTER else pending[:-1]
    if added:
        store.commit_each(spark, root, version, added, folder)
    for name in pending[len(added):]:
        own, version = F.col("export_file") == name, version + len(added)
        whole = apply_winners(store.read_version(spark, root, version), records.where(own))
        store.write_version(spark, root, version + 1, whole, [name], rejects.where(own))
    return len(pending)


def catalogue_changes(prepared: DataFrame, files: DataFrame) -> DataFrame:
    """(export_file, specimen_id, action) for every file and id it carries."""
    accepted = with_load_order(accepted_lines(prepared), files)
    payload_cols = [c for c in CATALOGUE_COLUMNS if c not in ("specimen_id", "export_file", "line_no")]
    per_file = accepted.groupBy(F.col("raw_id").alias("specimen_id"), "export_file").agg(
        F.max_by(F.struct(*payload_cols), F.col("line_no")).alias("after"), F.first("exported_at").alias("exported_at")
    )
    w = Window.partitionBy("specimen_id").orderBy("exported_at", "export_file")
    with_before = per_file.select("*", F.lag("after").over(w).alias("before"), F.row_number().over(w).alias("n"))
    same = F.lit(True)
    for c in payload_cols:
        same = same & F.col("before." + c).eqNullSafe(F.col("after." + c))
    action = F.when(F.col("n") == 1, F.lit("insert")).when(same, F.lit("unchanged")).otherwise(F.lit("update"))
    return with_before.select("export_file", "specimen_id", action.alias("action"))


def load_export(
    spark: SparkSession, root: str, lines: DataFrame, files: DataFrame, prepared: DataFrame | None = None
) -> int:
    """Load a batch of export files as one new catalogue version.

    Winners of the batch join the latest committed snapshot or replace older
    records there; ids the batch lacks are kept; rejected lines go to the quarantine.
    Loading the same files again yields identical records.  ``prepared`` may
    pass lines already checked by prepare_lines.  Returns the new version
    number.
    """
    version, _ = store.committed_state(spark, root)
    prepared = prepare_lines(lines) if prepared is None else prepared
    names = [r[0] for r in lines.select("export_file").distinct().collect()]  # only what was read counts as merged
    _commit(spark, root, version, prepared, files, names)
    return version + 1
