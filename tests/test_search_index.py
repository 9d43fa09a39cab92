"""Repairs of the portal's search index against plain Python."""

import json
import os
import tempfile

import pytest

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.operators import history, search_index
from voucher.plans import common, versioned
from voucher.sources import tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("batch_lines", [1000, 7])
def test_repairs(spark, data_dir, name, batch_lines, monkeypatch):
    monkeypatch.setattr(history.strict_load, "__defaults__", (batch_lines,))
    folder = os.path.join(data_dir, name)
    files = {f["export_file"]: f for f in table_rows(folder, "export_files")}
    lines = {(r["export_file"], r["line_no"]): r for r in table_rows(folder, "specimen_export")}
    sent = []
    for file in files:
        rows = [lines[k] for k in sorted(lines) if k[0] == file]
        bad = next((i for i, r in enumerate(rows) if bf.reject_reason(r)), len(rows))
        sent += rows[: (bad // batch_lines + 1) * batch_lines]
    index = bf.catalogue(sent, [f | {"exported_at": f["received_at"]} for f in files.values()])
    want = {}
    for sid, row in bf.catalogue(lines.values(), files.values()).items():
        held, place = index.get(sid), (row["export_file"], row["line_no"])
        if held is None:
            want[sid] = ("add", *place, None, None)
        elif any(bf.normalize(row[c]) != bf.normalize(held[c]) for c in bf.CELLS if c != "collection_object_id"):
            want[sid] = ("replace", *place, held["export_file"], held["line_no"])

    out = os.path.join(tempfile.mkdtemp(prefix="repairs-"), "out")
    found = versioned.repair_search_index(spark, folder, out)
    rows = found.collect()
    assert {r.specimen_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    assert sorted(json.loads(r.value)["_id"] for r in spark.read.text(f"{out}/documents").collect()) == sorted(want)

    records = common.catalogue(spark, folder)
    held = search_index.indexed_records(common.prepared(spark, folder), tables.export_files(spark, folder))
    repaired = held.join(found, "specimen_id", "left_anti").unionByName(
        records.join(found, "specimen_id", "left_semi").select(held.columns))
    assert search_index.index_repairs(repaired, records).isEmpty()
