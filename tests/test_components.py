"""Connected components and linked specimen groups on made-up graphs."""

from voucher.operators.components import connected_components
from voucher.operators.links import related_specimen_groups


def test_long_chain_with_its_smallest_node_at_the_far_end(spark):
    n = 100
    edges = [(i + 1, i + 2) for i in range(n)] + [(n + 1, 0), (5000, 5001), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(n + 2), 0), 5000: 5000, 5001: 5000}


def test_records_that_share_a_guid_group_through_it(spark):
    catalogue = spark.createDataFrame([("1", "g"), ("2", "g"), ("3", "h"), ("4", "own"), ("5", None)], "specimen_id string, guid string")
    links = spark.createDataFrame([("3", "g", True), ("4", "own", True), ("5", "none", False)], "specimen_id string, related_guid string, resolved boolean")
    found = related_specimen_groups(catalogue, links).collect()
    assert {tuple(r) for r in found} == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3)}
