"""Reports and searches against brute-force Python versions on small tables."""

import os
import re
from collections import Counter, defaultdict

import pytest

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.plans import reports, searches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    lines = table_rows(folder, "specimen_export")
    files = table_rows(folder, "export_files")
    return folder, bf.catalogue(lines, files), table_rows(folder, "search_requests"), files


def _n(row, c):
    return bf.normalize(row.get(c))


def _matches(rows, req):
    out = []
    for sid, row in rows.items():
        ok = any(
            e.get("attribute_type") == req["attribute_type"]
            and bf.wildcard_match(bf.text_of(e.get("attribute_value")), req["attribute_value"])
            for e in bf.attributes(row)
        )
        if ok and req["scientific_name"] is not None:
            ok = bf.wildcard_match(_n(row, "scientific_name"), req["scientific_name"])
        if ok:
            out.append(sid)
    return out


def _page(rows, sids):
    def key(s):
        return (_n(rows[s], "guid") is None, (_n(rows[s], "guid") or "").encode(), s.encode())

    ranked = sorted(sids, key=key)[:100]
    return [(i + 1, s) for i, s in enumerate(ranked) if bf.decode_failure(rows[s]) is None]


def test_request_totals_and_pages(spark, tables):
    folder, rows, reqs, _ = tables
    distinct = {}
    for r in reqs:
        distinct.setdefault(r["request_id"], r)
    totals = {r.request_id: (r.n_matches, r.n_shown) for r in reports.request_match_totals(spark, folder).collect()}
    pages = defaultdict(set)
    for r in reports.batch_search_requests(spark, folder).collect():
        pages[r.request_id].add((r.rank, r.specimen_id))
    want_totals, want_pages = {}, {}
    for rid, req in distinct.items():
        sids = _matches(rows, req)
        page = _page(rows, sids)
        want_totals[rid] = (len(sids), len(page))
        if page:
            want_pages[rid] = set(page)
    assert totals == want_totals
    assert dict(pages) == want_pages


def test_search_page(spark, tables):
    folder, rows, _, _ = tables
    got = [(r.rank, r.specimen_id) for r in searches.search_by_name_and_attribute(spark, folder).collect()]
    want = _page(rows, _matches(rows, {"attribute_type": "sex", "attribute_value": "male", "scientific_name": "mys"}))
    assert sorted(got) == want


def test_attribute_type_facet(spark, tables):
    folder, rows, _, _ = tables
    counts = Counter(e.get("attribute_type") for row in rows.values() for e in bf.attributes(row))
    counts.pop(None, None)
    counts = Counter({bf.text_of(k): v for k, v in counts.items()})
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    want = [(k, v, i + 1) for i, (k, v) in enumerate(ranked)]
    got = sorted(((r.attribute_type, r.n_elements, r.rank) for r in searches.attribute_type_facet(spark, folder).collect()), key=lambda t: t[2])
    assert got == want


def test_related_links_and_groups(spark, tables):
    folder, rows, _, _ = tables
    guids = {}
    for sid, row in rows.items():
        g = _n(row, "guid")
        if g is not None:
            guids.setdefault(g, []).append(sid)
    want_links = {}
    edges = defaultdict(set)
    pattern = re.compile(r"(?<![A-Za-z])[A-Za-z]+:[A-Za-z]+:[0-9]+(?![0-9])")
    for sid, row in rows.items():
        text = _n(row, "relatedcatalogeditems")
        if text is None:
            continue
        prev_end = 0
        for pos, m in enumerate(pattern.finditer(text)):
            before = text[prev_end:m.start()]
            groups = re.findall(r"\(([^()]*)\)", before)
            last_close = before.rfind(")")
            relation = None
            if groups and last_close >= 0:
                opened = before.rfind("(", 0, last_close)
                relation = before[opened + 1:last_close].strip(bf.WS).lower() if opened >= 0 and "(" not in before[opened + 1:last_close] else None
            want_links[(sid, pos)] = (m.group(0), relation, m.group(0) in guids)
            for other in guids.get(m.group(0), []):
                if other != sid:
                    edges[sid].add(other)
                    edges[other].add(sid)
            prev_end = m.end()
    got_links = {(r.specimen_id, r.pos): (r.related_guid, r.relation, r.resolved) for r in reports.related_item_links(spark, folder).collect()}
    assert got_links == want_links
    want_groups, seen = {}, set()
    for start in edges:
        if start in seen:
            continue
        comp, stack = set(), [start]
        while stack:
            n = stack.pop()
            if n in comp:
                continue
            comp.add(n)
            stack.extend(edges[n] - comp)
        seen |= comp
        gid = min(comp, key=lambda s: s.encode())
        for n in comp:
            want_groups[n] = (gid, len(comp))
    got_groups = {r.specimen_id: (r.group_id, r.group_size) for r in reports.related_specimen_groups(spark, folder).collect()}
    assert got_groups == want_groups


def test_late_files(spark, data_dir):
    for folder in ("sf0.001", "sf0.01", "sf0.1", "odd"):
        path = os.path.join(data_dir, folder)
        files = {f["export_file"]: f for f in table_rows(path, "export_files")}
        want = {}
        for f in files.values():
            n = sum(
                1 for g in files.values()
                if (g["exported_at"], g["export_file"]) > (f["exported_at"], f["export_file"]) and g["received_at"] < f["received_at"]
            )
            if n:
                want[f["export_file"]] = n
        got = {r.export_file: r.n_overtaking for r in reports.late_export_files(spark, path).collect()}
        assert got == want, folder
