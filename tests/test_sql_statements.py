"""Jobs against the SQL statements kept beside their code, run in DuckDB."""

import math
import os
import tempfile
from datetime import timezone

import duckdb
import pytest
from pyspark.sql import functions as F
from voucher.operators.cleaning import NORMALIZED_LINES_SQL, POINT_STATUS_SQL, POINTS_SQL
from voucher.plans import cleaning
from voucher.streaming import request_stream

TABLES = ("specimen_export", "export_files", "search_requests", "collections")


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if hasattr(v, "tzinfo"):
        return (v if v.tzinfo else v.replace(tzinfo=timezone.utc)).timestamp()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _same(got, want):
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    w = sorted(tuple(_norm(v) for v in r) for r in want)
    assert g == w


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (cleaning.normalized_lines, NORMALIZED_LINES_SQL),
    (cleaning.coordinates, POINTS_SQL),
    (cleaning.coordinate_status, POINT_STATUS_SQL),
])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    _same([tuple(r) for r in job(spark, path).collect()], _duck(path, sql))


def test_hourly_request_counts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="request-stream-")
    log = os.path.join(work, "log")
    reqs = spark.read.parquet(os.path.join(path, "search_requests.parquet"))
    months = [r[0] for r in reqs.select(F.date_trunc("month", "received_at")).distinct().orderBy(1).collect()]
    for i, m in enumerate(months):
        part = reqs.where(F.date_trunc("month", "received_at") == F.lit(m))
        part.coalesce(1).write.parquet(os.path.join(log, f"part-{i:04d}"))
    root = os.path.join(work, "tables")
    request_stream.run_request_stream(spark, os.path.join(log, "*"), root)
    got = [tuple(r) for r in request_stream.hourly_counts(spark, root).collect()]
    _same(got, _duck(path, request_stream.HOURLY_REQUEST_COUNTS_SQL))
