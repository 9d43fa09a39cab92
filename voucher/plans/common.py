"""Inputs shared by the jobs: cleaned lines and the catalogue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voucher.operators.load import catalogue_of, prepare_lines
from voucher.session import new_work_dir, spread, tune, work_root
from voucher.sources import tables


def start(spark: SparkSession) -> SparkSession:
    tune(spark)
    work_root(spark)
    return spark


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(tables.export_lines(start(spark), root))


# Built plans (not data) per session and folder.  Building the check
# expressions costs thousands of calls into the JVM; a DataFrame is an
# immutable, lazily evaluated plan, so jobs over the same folder share it.
_PLANS: dict[tuple[str, int, str, str], DataFrame] = {}


def _session_key(spark: SparkSession) -> tuple[str, int]:
    return spark.sparkContext.applicationId, id(spark)


def built_once(spark: SparkSession, root: str, kind: str, build) -> DataFrame:
    """The job input of this kind for a folder, built once per session.

    Like a search service that loads its catalogue at start and serves it
    until restart, the checked lines and the catalogue are written once as
    Parquet tables in the shared work folder and every later job reads
    them: column pruning and filter pushdown apply, lineage back to the raw
    lines is cut, and a lost executor costs a re-read, not a recompute.
    """
    key = (*_session_key(spark), os.path.abspath(root), kind)
    if key not in _PLANS:
        path = new_work_dir(spark, kind)
        build().write.parquet(path)
        _PLANS[key] = spark.read.parquet(path)
    return _PLANS[key]


def release(spark: SparkSession) -> None:
    """Forget this session's built inputs (after a folder's data changed)."""
    for key in [k for k in _PLANS if k[:2] == _session_key(spark)]:
        _PLANS.pop(key)


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Every export line cleaned and checked (see operators.load.prepare_lines)."""
    return built_once(start(spark), root, "prepared", lambda: prepare_lines(raw_lines(spark, root)))


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The current catalogue built from every delivered export line."""
    return built_once(
        start(spark), root, "catalogue",
        lambda: catalogue_of(prepared(spark, root), tables.export_files(spark, root)).drop("v_attributedetail", "v_partdetail"),
    )
