"""A versioned catalogue table on plain Parquet, plus its quarantine.

Layout under one root folder (shared storage on a cluster):

* ``versions/<attempt>/`` ... -- the rows a commit brings: a whole table, or
  records that add to the versions before it; several commits can share a
  folder, of which each brings its own files' rows;
* ``quarantine/<attempt>/`` -- the lines that the same load refused;
* ``uploads/<attempt>/`` -- what became of uploaded attributes;
* ``commits/`` -- a JSON commit log, one small record per version naming its
  folders and the export files it merged.

Each attempt writes new folders, and only a commit record makes them count:
readers never see half a load, nothing is ever overwritten, and a writer that
dies leaves nothing visible.  A single writer is assumed, as for any
plain-Parquet table.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voucher.sources.tables import LINE_KEY

COMMIT_SCHEMA = "version long, files array<string>, folder string, adds boolean, has_rejects boolean, has_uploads boolean, shared boolean"
UPLOAD_SCHEMA = "upload_id long, status string, specimen_id string, pos int, attribute_value string"
LOAD_ORDER = ("exported_at", *LINE_KEY)


def _commits(root: str) -> str:
    return os.path.join(root, "commits")


def new_folder(version: int) -> str:
    """A folder name for one attempt at a version."""
    return f"v{version:06d}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, folder: str) -> str:
    return os.path.join(root, "versions", folder)


def quarantine_path(root: str, folder: str) -> str:
    return os.path.join(root, "quarantine", folder)


def uploads_path(root: str, folder: str) -> str:
    return os.path.join(root, "uploads", folder)


def path_not_found(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """Committed versions and the files each merged (empty when there is no store yet)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(_commits(root))
    except AnalysisException as e:
        if path_not_found(e):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def committed_state(spark: SparkSession, root: str) -> tuple[int, set[str]]:
    """(latest committed version or 0, names of files already merged).

    The log holds one short row per committed version, so it is read whole.
    """
    rows = commit_log(spark, root).collect()
    version = max((r.version for r in rows), default=0)
    files = {f for r in rows for f in (r.files or [])}
    return version, files


def latest_records(records: DataFrame) -> DataFrame:
    """Of each specimen_id the record that is last in load order.

    Of two records from one line, the one with more attributes stays: users
    added to it since.
    """
    rest = [c for c in records.columns if c != "specimen_id"]
    order = [*LOAD_ORDER, *[F.length(c) for c in rest if c == "attributedetail"]]
    last = records.groupBy("specimen_id").agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("w"))
    return last.select("specimen_id", "w.*").select(records.columns)


def version_parts(spark: SparkSession, root: str, version: int) -> list[Row]:
    """The commits that make up a version: back to the last one that holds a whole table."""
    parts: list[Row] = []
    by_version = {r.version: r for r in commit_log(spark, root).where(F.col("version") <= version).orderBy("folder").collect()}
    for v in sorted(by_version, reverse=True):
        parts.append(by_version[v])
        if not by_version[v].adds:
            break
    return parts


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    parts = version_parts(spark, root, version)
    if not parts:
        return None
    rows = _committed_rows(spark, root, parts, version_path)
    return rows if len(parts) == 1 else latest_records(rows)


def _committed_rows(spark: SparkSession, root: str, commits: list[Row], path: Callable[[str, str], str]) -> DataFrame:
    """The rows that these commits bring; of a shared folder only those of committed files count."""
    own, shared = [path(root, r.folder) for r in commits if not r.shared], defaultdict(list)
    for r in commits:
        if r.shared:
            shared[path(root, r.folder)] += r.files
    tables = [spark.read.parquet(*own)] if own else []
    tables += [spark.read.parquet(p).where(F.col("export_file").isin(files)) for p, files in shared.items()]
    return reduce(DataFrame.unionByName, tables)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed catalogue, or None for an empty store."""
    version, _ = committed_state(spark, root)
    return read_version(spark, root, version)


def write_version(
    spark: SparkSession, root: str, version: int, rows: DataFrame, files: list[str], rejects: DataFrame | None = None, adds: bool = False,
    uploads: DataFrame | None = None,
) -> None:
    """Write a version's rows, refused lines and upload outcomes, then the commit record that makes them visible.

    With ``adds`` the rows are records that join those of the version before.
    """
    folder = new_folder(version)
    rows.write.parquet(version_path(root, folder))
    if rejects is not None:
        rejects.write.parquet(quarantine_path(root, folder))
    if uploads is not None:
        uploads.withColumn("version", F.lit(version).cast("long")).write.parquet(uploads_path(root, folder))
    commit(spark, root, version, files, folder, adds, rejects is not None, uploads is not None)


def write_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Write rows to a new folder and read them from there."""
    rows.write.parquet(path)
    return spark.read.parquet(path)


def commit(
    spark: SparkSession, root: str, version: int, files: list[str], folder: str, adds: bool, has_rejects: bool, has_uploads: bool = False,
) -> None:
    """Write the commit record that makes a folder's rows visible."""
    _log(spark, root, [(version, files, folder, adds, has_rejects, has_uploads, False)])


def commit_each(spark: SparkSession, root: str, version: int, files: list[str], folder: str) -> None:
    """Commit each file's rows of a shared folder as a version of its own, the first on top of ``version``.

    All records go to the log in one write, so it takes as long for many files as for one.
    """
    _log(spark, root, [(version + n, [name], folder, True, True, False, True) for n, name in enumerate(files, 1)])


def _log(spark: SparkSession, root: str, records: list[tuple]) -> None:
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(_commits(root))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Every refused line of the committed loads once, or None where nothing was loaded."""
    commits = commit_log(spark, root).where("has_rejects").collect()
    return _committed_rows(spark, root, commits, quarantine_path).dropDuplicates(list(LINE_KEY)) if commits else None


def read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The latest outcome of every upload tried so far (none for a store without uploads)."""
    folders = [r.folder for r in commit_log(spark, root).where("has_uploads").select("folder").collect()]
    if not folders:
        return spark.createDataFrame([], UPLOAD_SCHEMA)
    rows = spark.read.schema(UPLOAD_SCHEMA + ", version long").parquet(*[uploads_path(root, f) for f in folders])
    outcome = F.struct("status", "specimen_id", "pos", "attribute_value")
    return rows.groupBy("upload_id").agg(F.max_by(outcome, "version").alias("w")).select("upload_id", "w.*")
