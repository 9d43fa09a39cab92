"""Hosts and parasites against plain Python, from the catalogue's links and attributes."""

import os
from collections import Counter, defaultdict

import pytest

from tests import brute_force as bf
from tests.conftest import table_rows
from voucher.operators import links
from voucher.plans import reports


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_checklist_of_the_catalogue(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    records = bf.catalogue(table_rows(folder, "specimen_export"), table_rows(folder, "export_files"))
    species = {s: bf.normalize(r["species"]) for s, r in records.items() if (bf.normalize(r["species"]) or "").strip(bf.WS)}
    holders = defaultdict(list)
    for s, r in records.items():
        holders[bf.normalize(r["guid"])].append(s)
    pairs, named = set(), Counter()
    for link in reports.related_item_links(spark, folder).collect():
        for other in holders[link.related_guid]:
            if other != link.specimen_id and {other, link.specimen_id} <= set(species):
                if link.relation == "parasite of":
                    pairs.add((link.specimen_id, other))
                elif link.relation == "host of":
                    pairs.add((other, link.specimen_id))
    for s in species:
        hosts = [(bf.text_of(e.get("attribute_value")) or "").split() for e in bf.attributes(records[s]) if e.get("attribute_type") == "host"]
        named.update((species[s], host) for host in {" ".join(h[:2]) for h in hosts if len(h) > 1})
    linked = Counter((species[p], species[h]) for p, h in pairs)
    want = {(*k, linked[k], named[k]) for k in linked | named}
    assert {tuple(r) for r in reports.host_parasite_checklist(spark, folder).collect()} == want and want


def test_links_stated_twice_count_once(spark):
    rows = [
        ("1", "A:B:1", "Ixodes ricinus", "(parasite of) A:B:2; (PARASITE OF ) A:B:2", [("host", "Mus  musculus (wild)"), ("host", "Mus"), ("host", "Mus musculus")]),
        ("2", "A:B:2", "Mus musculus", "(host of) A:B:1; (host of) A:B:2", None), ("3", "A:B:2", " ", "(host of) A:B:1", [("host", "Mus musculus")]),
    ]
    table = spark.createDataFrame(rows, "specimen_id string, guid string, species string, relatedcatalogeditems string, attributes array<struct<attribute_type:string,attribute_value:string>>")
    found = links.host_parasite_checklist(table, links.related_item_links(table)).collect()
    assert [tuple(r) for r in found] == [("Ixodes ricinus", "Mus musculus", 1, 1)]
