"""The load jobs against a row-by-row Python statement of the same rules."""

import json
import os

import pytest

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.functions import json_cells
from voucher.operators import load
from voucher.plans import cleaning, searches

FOLDERS = ["sf0.001", "odd"]


def _distinct(lines):
    seen = {}
    for row in lines:
        seen.setdefault((row["export_file"], row["line_no"]), row)
    return list(seen.values())


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, table_rows(folder, "specimen_export"), table_rows(folder, "export_files")


def test_normalize_cells(spark, tables):
    folder, lines, _ = tables
    got = {(r.export_file, r.line_no): r.asDict() for r in cleaning.normalized_lines(spark, folder).collect()}
    want = _distinct(lines)
    assert len(got) == len(want)
    for row in want:
        g = got[(row["export_file"], row["line_no"])]
        for c in bf.CELLS:
            assert g[c] == bf.normalize(row.get(c)), (row["export_file"], row["line_no"], c)


def test_json_kinds(spark, tables):
    folder, lines, _ = tables
    got = {(r.export_file, r.line_no, r.column_name): r.kind for r in cleaning.cell_json_kinds(spark, folder).collect()}
    want = {}
    for row in _distinct(lines):
        for c in bf.CELLS:
            cell = bf.normalize(row.get(c))
            if cell is not None:
                want[(row["export_file"], row["line_no"], c)] = bf.kind(cell)
    assert got == want


def test_coordinates_and_dates(spark, tables):
    folder, lines, _ = tables
    points = {(r.export_file, r.line_no): (r.lat, r.lon) for r in cleaning.coordinates(spark, folder).collect()}
    status = {(r.export_file, r.line_no): r.status for r in cleaning.coordinate_status(spark, folder).collect()}
    dates = {(r.export_file, r.line_no): r.began_ts for r in cleaning.began_dates(spark, folder).collect()}
    want_points, want_status, want_dates = {}, {}, {}
    for row in _distinct(lines):
        key = (row["export_file"], row["line_no"])
        present, lat, lon, st = bf.point(bf.normalize(row.get("dec_lat")), bf.normalize(row.get("dec_long")))
        if present:
            numeric = st != "not_numeric"
            want_points[key] = (lat if numeric else None, lon if numeric else None)
            want_status[key] = st
        text = bf.normalize(row.get("began_date"))
        if text is not None:
            want_dates[key] = bf.instant(text)
    assert points == want_points
    assert status == want_status
    assert {k: (v.timestamp() if v else None) for k, v in dates.items()} == {
        k: (v.timestamp() if v else None) for k, v in want_dates.items()
    }


def test_rejects(spark, tables):
    folder, lines, _ = tables
    got = {(r.export_file, r.line_no): r.reject_reason for r in cleaning.rejects(spark, folder).collect()}
    want = {}
    for row in _distinct(lines):
        reason = bf.reject_reason(row)
        if reason:
            want[(row["export_file"], row["line_no"])] = reason
    assert got == want


def test_catalogue_and_decode(spark, tables):
    folder, lines, files = tables
    want = bf.catalogue(lines, files)
    got = {r.specimen_id: r for r in cleaning.loaded_catalogue(spark, folder).collect()}
    assert set(got) == set(want)
    for sid, row in want.items():
        g = got[sid]
        assert (g.export_file, g.line_no) == (row["export_file"], row["line_no"])
        for c in bf.CELLS[1:]:
            assert getattr(g, c) == bf.normalize(row.get(c)), (sid, c)
    failures = {r.specimen_id: r.failed_path for r in searches.decode_failures(spark, folder).collect()}
    want_failures = {sid: bf.decode_failure(row) for sid, row in want.items() if bf.decode_failure(row)}
    assert failures == want_failures


def test_upsert_versions(spark, tables):
    folder, lines, files = tables
    got = {r.specimen_id: (r.export_file, r.line_no, r.n_versions) for r in cleaning.current_versions(spark, folder).collect()}
    winners = bf.catalogue(lines, files)
    counts = {}
    for row in _distinct(lines):
        if bf.reject_reason(row) is None:
            counts[row["collection_object_id"]] = counts.get(row["collection_object_id"], 0) + 1
    want = {sid: (row["export_file"], row["line_no"], counts[sid]) for sid, row in winners.items()}
    assert got == want


def test_filter_nested_same_element(spark, tables):
    folder, lines, files = tables
    got = {r.specimen_id for r in searches.filter_nested(spark, folder).collect()}
    want = set()
    for sid, row in bf.catalogue(lines, files).items():
        for e in bf.attributes(row):
            if e.get("attribute_type") == "sex" and bf.wildcard_match(bf.text_of(e.get("attribute_value")), "male"):
                want.add(sid)
                break
    assert got == want


def test_specimen_elements(spark, tables):
    folder, lines, _ = tables
    got = {(r.export_file, r.line_no, r.source_list, r.part_pos, r.pos): r for r in cleaning.specimen_elements(spark, folder).collect()}
    want = {}
    for row in _distinct(lines):
        if bf.reject_reason(row) is not None:
            continue
        key = (row["export_file"], row["line_no"])
        ad, pd = bf.json_value(bf.normalize(row.get("attributedetail"))), bf.json_value(bf.normalize(row.get("partdetail")))
        for pos, e in enumerate(bf._as_list(ad)):
            want[key + ("attribute", -1, pos)] = (e, bf.normalize(row.get("attributedetail")))
        for part_pos, p in enumerate(bf._as_list(pd)):
            want[key + ("part", part_pos, part_pos)] = ({"part_id": p.get("partID"), **p}, bf.normalize(row.get("partdetail")))
            for pos, e in enumerate(bf._as_list(p.get("part_attributes"))):
                want[key + ("part_attribute", part_pos, pos)] = (e, bf.normalize(row.get("partdetail")))
    assert set(got) == set(want)
    for k, (element, cell) in want.items():
        g = got[k]
        fields = ("attribute_type", "attribute_value", "attribute_remark", "attribute_date") if k[2] != "part" else (
            "part_id", "part_name", "condition", "disposition", "part_remark", "part_barcode")
        for f in fields:
            value, text = element.get(f), getattr(g, f)
            if value is None or isinstance(value, str):
                assert text == value, (k, f)
            else:
                # non-string values keep the text written in the cell
                assert text in cell and json.loads(text) == value, (k, f, text)


def test_list_cells_are_parsed_once(spark, monkeypatch):
    """The checks, the kinds and the parsed lists all come from one parse of each cell."""
    parsed, parse = [], json_cells.json_probe
    monkeypatch.setattr(json_cells, "json_probe", lambda cell: parsed.append(str(cell)) or parse(cell))
    schema = "export_file string, line_no long, trailing_cells string, " + ", ".join(f"{c} string" for c in load.CELL_COLUMNS)
    load.prepare_lines(spark.createDataFrame([], schema))
    assert len(parsed) == len(set(parsed)) == len(load.KIND_COLUMNS)
