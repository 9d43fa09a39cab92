"""Facets, audits and filters against brute-force Python versions on small tables."""

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.plans import cleaning, reports, searches, versioned


def _n(row, c):
    return bf.normalize(row.get(c))


def _rank(counts, key=lambda k: k):
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], key(kv[0])))
    return {k: (v, i + 1) for i, (k, v) in enumerate(ordered)}


def _utf8(s):
    return s.encode()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    lines = table_rows(folder, "specimen_export")
    files = table_rows(folder, "export_files")
    cat = bf.catalogue(lines, files)
    return folder, lines, files, cat, table_rows(folder, "collections")


def _parts(row):
    value = bf.json_value(_n(row, "partdetail"))
    return [p for p in bf._as_list(value) if isinstance(p, dict)]


def test_value_and_part_facets(spark, t):
    folder, _, _, cat, _ = t
    values, by_type, parts, part_types = Counter(), Counter(), Counter(), Counter()
    for row in cat.values():
        for e in bf.attributes(row):
            v, ty = bf.text_of(e.get("attribute_value")), bf.text_of(e.get("attribute_type"))
            if v is not None:
                values[v] += 1
            if v is not None and ty is not None:
                by_type[(ty, v)] += 1
        for p in _parts(row):
            if p.get("part_name") is not None:
                parts[bf.text_of(p.get("part_name"))] += 1
            for e in bf._as_list(p.get("part_attributes")):
                if isinstance(e, dict) and e.get("attribute_type") is not None:
                    part_types[bf.text_of(e.get("attribute_type"))] += 1
    want = _rank({k: v for k, v in values.items() if v >= 20}, _utf8)
    got = {r.attribute_value: (r.n_elements, r.rank) for r in searches.attribute_value_facet(spark, folder).collect()}
    assert got == want
    per_type = defaultdict(dict)
    for (ty, v), n in by_type.items():
        per_type[ty][v] = n
    want = {}
    for ty, counts in per_type.items():
        for v, (n, r) in _rank(counts, _utf8).items():
            if r <= 10:
                want[(ty, v)] = (n, r)
    got = {(r.attribute_type, r.attribute_value): (r.n_elements, r.rank) for r in searches.attribute_value_facet_by_type(spark, folder).collect()}
    assert got == want
    assert {r.part_name: (r.n_parts, r.rank) for r in searches.part_name_facet(spark, folder).collect()} == _rank(parts, _utf8)
    got = {r.attribute_type: (r.n_elements, r.rank) for r in searches.part_attribute_type_facet(spark, folder).collect()}
    assert got == _rank(part_types, _utf8)


def test_record_facets_and_summary(spark, t):
    folder, _, _, cat, colls = t
    names = {c["guid_prefix"]: c for c in colls}
    prefixes, sci, years, grid = Counter(), Counter(), Counter(), Counter()
    summary = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for row in cat.values():
        prefix = _n(row, "guid_prefix")
        _, lat, lon, _ = bf.point(_n(row, "dec_lat"), _n(row, "dec_long"))
        ts = bf.instant(_n(row, "began_date"))
        if _n(row, "scientific_name") is not None:
            sci[_n(row, "scientific_name")] += 1
        if ts is not None:
            years[ts.year] += 1
        if lat is not None and lon is not None:
            grid[(math.floor(lat), math.floor(lon))] += 1
        if prefix is not None:
            prefixes[prefix] += 1
            s = summary[prefix]
            s[0] += 1
            s[1] += lat is not None and lon is not None
            s[2] += ts is not None
            s[3] += len(bf.attributes(row)) if bf.json_value(_n(row, "attributedetail")) is not None else 0
            s[4] += len(bf._as_list(bf.json_value(_n(row, "partdetail"))))
            s[5] += bf.decode_failure(row) is not None
    got = {r.guid_prefix: (r.collection_name, r.n_records, r.rank) for r in searches.collection_facet(spark, folder).collect()}
    want = {k: (names.get(k, {}).get("collection_name"), n, r) for k, (n, r) in _rank(prefixes, _utf8).items()}
    assert got == want
    want_sci = {k: v for k, v in _rank(sci, _utf8).items() if v[1] <= 100}
    assert {r.scientific_name: (r.n_records, r.rank) for r in searches.scientific_name_facet(spark, folder).collect()} == want_sci
    assert {r.year: r.n_records for r in searches.began_year_histogram(spark, folder).collect()} == dict(years)
    assert {(r.cell_lat, r.cell_lon): r.n_records for r in searches.geo_grid_facet(spark, folder).collect()} == dict(grid)
    got = {r.guid_prefix: (r.institution, r.collection_name, r.n_records, r.n_with_point, r.n_with_date, r.n_attributes, r.n_parts, r.n_undecodable)
           for r in searches.collection_summary(spark, folder).collect()}
    want = {k: (names.get(k, {}).get("institution"), names.get(k, {}).get("collection_name"), *v) for k, v in summary.items()}
    assert got == want


def test_record_audits(spark, t):
    folder, lines, files, cat, _ = t
    guids = defaultdict(list)
    for sid, row in cat.items():
        if _n(row, "guid") is not None:
            guids[_n(row, "guid")].append(sid)
    want = {g: (len(s), sorted(s, key=_utf8)) for g, s in guids.items() if len(s) > 1}
    assert {r.guid: (r.n_records, list(r.specimen_ids)) for r in reports.guid_conflicts(spark, folder).collect()} == want
    canon = defaultdict(list)
    for sid in cat:
        stripped = sid.strip(bf.WS)
        c = stripped.lstrip("0") or ("0" if stripped else "")
        canon[c].append(sid)
    want = {sid: (c, len(s)) for c, s in canon.items() if len(s) > 1 for sid in s}
    assert {r.specimen_id: (r.canonical_id, r.n_variants) for r in reports.id_variant_collisions(spark, folder).collect()} == want
    distinct = {}
    for row in lines:
        distinct.setdefault((row["export_file"], row["line_no"]), row)
    per_id = defaultdict(list)
    for key, row in distinct.items():
        if row.get("collection_object_id"):
            per_id[row["collection_object_id"]].append((key, bf.reject_reason(row) is not None))
    want = {i: (len(v), len({k[0] for k, _ in v}), sum(r for _, r in v)) for i, v in per_id.items() if len(v) > 1}
    got = {r.collection_object_id: (r.n_lines, r.n_files, r.n_rejected) for r in reports.duplicate_id_audit(spark, folder).collect()}
    assert got == want
    copies = Counter((row["export_file"], row["line_no"]) for row in lines)
    manifest = {f["export_file"]: f for f in files}
    want = {}
    for name, f in manifest.items():
        keys = [k for k in distinct if k[0] == name]
        rejected = sum(1 for k in keys if bf.reject_reason(distinct[k]) is not None)
        winning = sum(1 for row in cat.values() if row["export_file"] == name)
        repeated = sum(copies[k] - 1 for k in keys)
        want[name] = (f["declared_rows"], len(keys), repeated, rejected, len(keys) - rejected, winning, len(keys) < f["declared_rows"])
    got = {r.export_file: (r.declared_rows, r.delivered_lines, r.repeated_lines, r.rejected_lines, r.accepted_lines, r.winning_lines, r.short)
           for r in reports.load_report_by_file(spark, folder).collect()}
    assert got == want


def test_profiles(spark, t):
    folder, lines, files, _, _ = t
    distinct = {}
    for row in lines:
        distinct.setdefault((row["export_file"], row["line_no"]), row)
    kinds = Counter()
    for row in distinct.values():
        for c in bf.CELLS:
            kinds[(c, bf.kind(bf.normalize(row.get(c))))] += 1
    assert {(r.column_name, r.kind): r.n_cells for r in cleaning.json_kind_profile(spark, folder).collect()} == dict(kinds)
    declared = set(bf.CELLS[:12])
    want = {}
    for f in {f["export_file"]: f for f in files}.values():
        for col in f["header"]:
            filled = sum(1 for k, row in distinct.items() if k[0] == f["export_file"] and col in bf.CELLS and bf.normalize(row.get(col)) is not None)
            want[(f["export_file"], col)] = (col in declared, filled, "collection_object_id" not in f["header"])
    got = {(r.export_file, r.column_name): (r.declared, r.n_filled, r.missing_required) for r in reports.header_profile(spark, folder).collect()}
    assert got == want


def test_filters(spark, t):
    folder, _, _, cat, _ = t
    start, end = datetime(1990, 1, 1, tzinfo=timezone.utc), datetime(2000, 1, 1, tzinfo=timezone.utc)
    want = {sid for sid, row in cat.items() if (ts := bf.instant(_n(row, "began_date"))) is not None and start <= ts < end}
    assert {r.specimen_id for r in searches.filter_date_range(spark, folder).collect()} == want
    want = set()
    for sid, row in cat.items():
        _, lat, lon, _ = bf.point(_n(row, "dec_lat"), _n(row, "dec_long"))
        if lat is not None and lon is not None and -10 <= lat <= 45 and (lon >= 160 or lon <= -165):
            want.add(sid)
    assert {r.specimen_id for r in searches.filter_bounding_box(spark, folder).collect()} == want

    def words(text):
        return {w.lower() for w in re.findall(r"[^\W_]+", text or "")}

    want = {sid for sid, row in cat.items() if words(_n(row, "scientific_name")) & {"cf", "mys"}}
    assert {r.specimen_id for r in searches.match_scientific_name(spark, folder).collect()} == want
    want = {sid for sid, row in cat.items() if _n(row, "relatedcatalogeditems") and {"parasite", "of"} <= words(_n(row, "relatedcatalogeditems"))}
    assert {r.specimen_id for r in searches.match_related_items(spark, folder).collect()} == want
    want = {sid for sid, row in cat.items() if any(
        e.get("attribute_type") == "reproductive data" and {"pregnant", "embryos"} <= words(bf.text_of(e.get("attribute_value")))
        for e in bf.attributes(row))}
    assert {r.specimen_id for r in searches.match_attribute_value_words(spark, folder).collect()} == want
    want = {}
    for sid, row in cat.items():
        n = sum(1 for p in _parts(row) if p.get("part_name") == "tissue (frozen)" and any(
            isinstance(e, dict) and e.get("attribute_type") == "preservation"
            and bf.wildcard_match(bf.text_of(e.get("attribute_value")), "frozen")
            for e in bf._as_list(p.get("part_attributes"))))
        if n:
            want[sid] = n
    assert {r.specimen_id: r.n_parts_matching for r in searches.search_by_part(spark, folder).collect()} == want
    want = {sid for sid, row in cat.items() if _n(row, "guid") in ("ZQM:Mamm:1", "ZQM:Mamm:2", "HVX:Bird:7") or _n(row, "guid_prefix") == "ZQM:Para"}
    assert {r.specimen_id for r in searches.lookup_specimens(spark, folder).collect()} == want


def test_catalogue_changes_and_as_of(spark, t):
    folder, lines, files, _, _ = t
    exported = {f["export_file"]: f["exported_at"] for f in files}
    accepted = {}
    for row in lines:
        if bf.reject_reason(row) is None:
            accepted.setdefault((row["export_file"], row["line_no"]), row)
    by_file = defaultdict(dict)
    for (name, line_no), row in sorted(accepted.items(), key=lambda kv: kv[0][1]):
        by_file[name][row["collection_object_id"]] = row
    record, want = {}, {}
    cells = [c for c in bf.CELLS if c != "collection_object_id"]
    for name in sorted(by_file, key=lambda n: (exported[n], n)):
        for sid, row in by_file[name].items():
            new = tuple(bf.normalize(row.get(c)) for c in cells)
            want[(name, sid)] = "insert" if sid not in record else ("unchanged" if record[sid] == new else "update")
            record[sid] = new
    got = {(r.export_file, r.specimen_id): r.action for r in versioned.catalogue_changes(spark, folder).collect()}
    assert got == want
    cutoff = datetime(2025, 1, 1, tzinfo=timezone.utc)
    early = [f for f in files if f["exported_at"] < cutoff]
    early_names = {f["export_file"] for f in early}
    want = bf.catalogue([row for row in lines if row["export_file"] in early_names], early)
    got = {r.specimen_id: (r.export_file, r.line_no) for r in reports.catalogue_as_of(spark, folder).collect()}
    assert got == {sid: (row["export_file"], row["line_no"]) for sid, row in want.items()}
