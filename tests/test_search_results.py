"""Search pages, result tables and estimates against plain Python over the catalogue's rows."""

import json
import os
import re
from collections import Counter, defaultdict

import pytest

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.plans import cleaning, reports, searches, versioned


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(folder):
    """Each record's normalized cells, attributes, parts and first misfit, by id."""
    found = {}
    for sid, row in bf.catalogue(table_rows(folder, "specimen_export"), table_rows(folder, "export_files")).items():
        cells = {c: bf.normalize(row.get(c)) for c in bf.CELLS}
        parts = [p for p in bf._as_list(bf.json_value(cells["partdetail"])) if isinstance(p, dict)]
        found[sid] = cells | {"attributes": bf.attributes(row), "parts": parts, "misfit": bf.decode_failure(row)}
    return found


def has(record, kind, value):
    """Whether one attribute has exactly this type and a value that fits the wildcard text."""
    return any(e.get("attribute_type") == kind and bf.wildcard_match(bf.text_of(e.get("attribute_value")), value) for e in record["attributes"])


def in_guid_order(records, keep=lambda r: True):
    """(rank, id, record) of the records to keep, those without a guid last."""
    ids = sorted((s for s, r in records.items() if keep(r)), key=lambda s: (records[s]["guid"] is None, (records[s]["guid"] or "").encode(), s.encode()))
    return [(i, s, records[s]) for i, s in enumerate(ids, 1)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, want):
    assert rows(df) == sorted(want, key=repr)


def test_exact_types_and_first_records(spark, folder, records):
    terms = [(s, i, bf.text_of(e.get("attribute_value"))) for s, r in records.items() for i, e in enumerate(r["attributes"]) if e.get("attribute_type") == "sex"]
    same(searches.filter_term(spark, folder), terms)
    same(searches.first_by_guid(spark, folder), [(i, s, r["guid"]) for i, s, r in in_guid_order(records)[:100]])


def test_search_pages(spark, folder, records):
    males = [m for m in in_guid_order(records, lambda r: has(r, "sex", "male"))[:100] if not m[2]["misfit"]]
    shown = ("guid", "species", "relatedcatalogeditems", "dec_lat", "dec_long", "spec_locality")
    same(searches.search_by_attribute(spark, folder), [(i, s, *(r[c] for c in shown)) for i, s, r in males])
    same(searches.result_count(spark, folder), [(len(males),)])
    females = in_guid_order(records, lambda r: r["scientific_name"] is not None and has(r, "sex", "f?m*e"))[:100]
    females = [(i, *summary(s, r)) for i, s, r in females if not r["misfit"]]
    same(searches.attribute_search_page(spark, folder), [(*r, len(females)) for r in females])
    ages = in_guid_order(records, lambda r: has(r, "age class", ""))
    same(searches.paged_search_all_pages(spark, folder), [((i - 1) // 100 + 1, i, s, r["guid"]) for i, s, r in ages if not r["misfit"]])


def summary(sid, r):
    place = f"{r['dec_lat']}, {r['dec_long']}" if r["dec_lat"] is not None and r["dec_long"] is not None else None
    return sid, f"{r['guid']} | {r['species']}", f"https://records.example.org/guid/{r['guid']}", r["spec_locality"], place, r["relatedcatalogeditems"]


def test_combined_filter(spark, folder, records):
    def keep(r):
        _, lat, lon, _ = bf.point(r["dec_lat"], r["dec_long"])
        began = bf.instant(r["began_date"])
        skins = any(p.get("part_name") == "skin" for p in r["parts"])
        return has(r, "sex", "female") and skins and r["guid_prefix"] == "ZQM:Mamm" and began and 1950 <= began.year < 2000 and lat is not None and lon is not None

    found = searches.combined_specimen_filter(spark, folder)
    assert {r["specimen_id"]: r["guid"] for r in found.collect()} == {s: r["guid"] for s, r in records.items() if keep(r)}


def test_result_tables(spark, folder, records):
    fit = {s: r for s, r in records.items() if not r["misfit"]}
    same(searches.decode_results(spark, folder), [
        (s, *(r[c] for c in ("guid", "species", "relatedcatalogeditems", "dec_lat", "dec_long", "spec_locality", "attributedetail", "partdetail"))) for s, r in fit.items()
    ])
    same(searches.specimen_summary(spark, folder), [summary(s, r) for s, r in fit.items()])

    def told(e):
        return e["attribute_type"], e["attribute_value"], e.get("attribute_remark") or "", e.get("attribute_date") or ""

    same(searches.attribute_details(spark, folder), [(s, r["guid"], i, *told(e)) for s, r in fit.items() for i, e in enumerate(r["attributes"])])
    same(searches.part_details(spark, folder), [
        (s, r["guid"], i, p["partID"], p["part_name"], *(p.get(c) or "" for c in ("condition", "disposition", "part_remark", "part_barcode")))
        for s, r in fit.items() for i, p in enumerate(r["parts"])
    ])
    same(searches.part_attribute_details(spark, folder), [
        (s, i, j, p["partID"], *told(e)) for s, r in fit.items() for i, p in enumerate(r["parts"]) for j, e in enumerate(p.get("part_attributes") or [])
    ])
    misfits = Counter(re.sub(r"\[\d+\]", "[]", r["misfit"]) for r in records.values() if r["misfit"])
    same(searches.decode_failure_summary(spark, folder), misfits.items())


def test_rejects_and_searches_in_vain(spark, folder, records):
    lines = {(r["export_file"], r["line_no"]): r for r in table_rows(folder, "specimen_export")}
    reasons = Counter((f, why) for (f, _), r in lines.items() if (why := bf.reject_reason(r)))
    same(cleaning.rejects_by_reason(spark, folder), [(*k, n) for k, n in reasons.items()])

    asked = {r["request_id"]: r for r in table_rows(folder, "search_requests")}.values()
    vain, known = Counter(), {}
    for r in asked:
        key = (r["attribute_type"], r["attribute_value"], r["scientific_name"])
        if key not in known:
            known[key] = any(has(x, key[0], key[1]) and (key[2] is None or bf.wildcard_match(x["scientific_name"], key[2])) for x in records.values())
        vain[key[:2]] += not known[key]
    ranked = sorted(((-n, t.encode(), v.encode()) for (t, v), n in vain.items() if n))
    same(reports.zero_result_searches(spark, folder), [(t.decode(), v.decode(), -n, i) for i, (n, t, v) in enumerate(ranked, 1)])


def test_field_coverage(spark, folder, records):
    found = reports.collection_field_coverage(spark, folder).collect()
    sizes = Counter(r["guid_prefix"] for r in records.values())
    for r in found:
        filled = sum(x["guid_prefix"] == r[0] and x[r[1]] is not None for x in records.values()) if r[1] in bf.CELLS else None
        assert r[2] == sizes[r[0]] and filled in (None, r[3])
    assert {r[0] for r in found} >= set(sizes) - {None}


def test_estimates_lie_near_the_counts(spark, folder, records):
    elements, values, every = Counter(), defaultdict(set), Counter()
    for r in records.values():
        for e in r["attributes"]:
            kind, value = bf.text_of(e.get("attribute_type")), bf.text_of(e.get("attribute_value"))
            elements[kind] += 1
            values[kind] |= {value} - {None}
            every[value] += value is not None
    for found, counts, margin in (
        (reports.approx_attribute_type_facet(spark, folder), elements, 0.02), (reports.approx_distinct_values_per_type(spark, folder), {k: len(v) for k, v in values.items()}, 0.05),
    ):
        got = {r[0]: r[1] for r in found.collect()}
        assert set(got) == set(counts) - {None} and all(abs(got[k] - counts[k]) <= margin * counts[k] for k in got)
    got = {r[0]: r[1] for r in reports.approx_value_heavy_hitters(spark, folder).collect()}
    total = sum(every.values())
    assert {v for v, n in every.items() if n >= 0.01 * total} <= set(got) <= {v for v, n in every.items() if n >= 0.008 * total}
    assert all(abs(n - every[v]) <= 0.05 * every[v] for v, n in got.items())


def test_search_documents_hold_every_record(spark, folder, records):
    found = versioned.export_search_documents(spark, folder).collect()
    assert len(found) == len(records)
    text = next(c for c in found[0].asDict() if isinstance(found[0][c], str) and found[0][c].startswith("{"))
    assert Counter(json.loads(r[text]).get("guid") for r in found) == Counter(r["guid"] for r in records.values())
