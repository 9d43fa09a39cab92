"""Uploaded attributes in the stored catalogue against plain Python."""

import json
import os
import tempfile
from collections import defaultdict

import pytest

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.operators import merge
from voucher.operators.uploads import apply_uploads, upload_outcomes, with_added_attributes
from voucher.plans import common, versioned
from voucher.sources import catalogue_store as store
from voucher.sources import tables


def expected(catalogue, uploads):
    """({upload_id: outcome}, {specimen_id: its attribute list})."""
    holders, lists, outcomes = defaultdict(list), {}, {}
    for sid, row in catalogue.items():
        holders[bf.normalize(row["guid"])].append(sid)
        lists[sid] = list(bf._as_list(bf.json_value(bf.normalize(row["attributedetail"]))) or [])
    once = {u["upload_id"]: u for u in uploads}
    for u in sorted(once.values(), key=lambda u: (u["uploaded_at"], u["upload_id"])):
        found, value = holders.get(u["guid"], []), (u["attribute_value"] or "").strip(bf.WS)
        if not (u["attribute_type"] or "").strip(bf.WS) or not value:
            outcome = ("incomplete", None, None, None)
        elif len(found) != 1:
            outcome = ("ambiguous_specimen" if found else "unknown_specimen", None, None, None)
        else:
            outcome = ("added", found[0], len(lists[found[0]]), value)
            given = {"attribute_type": u["attribute_type"], "attribute_value": value, "attribute_remark": u["attribute_remark"]}
            lists[found[0]].append({k: v for k, v in given.items() if v is not None})
        outcomes[u["upload_id"]] = outcome
    return outcomes, lists


def stored_lists(records):
    return {r.specimen_id: bf._as_list(json.loads(r.attributedetail or "[]")) for r in records.select("specimen_id", "attributedetail").collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_uploads_join_their_records_once(spark, data_dir, name):
    folder, root = os.path.join(data_dir, name), tempfile.mkdtemp(prefix="uploads-")
    files = table_rows(folder, "export_files")
    want, lists = expected(bf.catalogue(table_rows(folder, "specimen_export"), files), table_rows(folder, "attribute_uploads"))
    for _ in range(2):
        got = versioned.apply_attribute_uploads(spark, folder, root).collect()
        assert {r.upload_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
        assert store.committed_state(spark, root)[0] == 2  # the load and the first run; the second adds nothing
        assert stored_lists(store.read_latest(spark, root)) == lists
    # loading the same export again keeps what users added
    merge.load_export(spark, root, common.raw_lines(spark, folder), tables.export_files(spark, folder), common.prepared(spark, folder))
    assert stored_lists(store.read_latest(spark, root)) == lists


def test_lists_keep_their_text_and_refused_uploads_are_tried_again(spark):
    cells = {"1": None, "2": '{"attribute_type": "sex"}', "3": "[ ]", "4": '[{"attribute_type":"sex", "n": 1.50}]'}
    schema = "specimen_id string, guid string, attributedetail string, exported_at timestamp, export_file string, line_no long"
    records = spark.createDataFrame([(i, "g" + i, c, None, "a.csv", int(i)) for i, c in cells.items()], schema)
    at = "timestamp'2024-01-01'"
    uploads = spark.sql(
        f"select id upload_id, concat('g', id % 5 + 1) guid, 'a\"b' attribute_type, ' 5 g ' attribute_value, "
        f"cast(null as string) attribute_remark, {at} uploaded_at from range(10)"
    )
    changed = with_added_attributes(records, upload_outcomes(records, uploads))
    new = '{"attribute_type":"a\\"b","attribute_value":"5 g"}'
    assert {r.specimen_id: r.attributedetail for r in changed.collect()} == {
        "1": f"[{new},{new}]", "2": f'[{cells["2"]},{new},{new}]', "3": f"[{new},{new}]", "4": f"{cells['4'][:-1]},{new},{new}]",
    }
    root = tempfile.mkdtemp(prefix="retried-")
    with pytest.raises(ValueError):
        apply_uploads(spark, root, uploads)
    merge.commit_records(spark, root, 0, records)
    first = {r.upload_id: r.status for r in apply_uploads(spark, root, uploads).collect()}
    assert {i for i, s in first.items() if s == "unknown_specimen"} == {4, 9}
    merge.commit_records(spark, root, 2, spark.createDataFrame([("5", "g5", None, None, "b.csv", 1)], schema))
    assert {r.status for r in apply_uploads(spark, root, uploads).collect()} == {"added"}
    assert {i: len(a) for i, a in stored_lists(store.read_latest(spark, root)).items()} == {"1": 2, "2": 3, "3": 2, "4": 3, "5": 2}
    assert apply_uploads(spark, root, uploads.limit(0)).count() == 0
