"""Links between records named in related-items text, and linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.functions.text import WHITESPACE, strip_ws
from voucher.operators.components import connected_components

# A catalogue-id reference: ASCII letters, colon, ASCII letters, colon, ASCII digits.
REFERENCE_PATTERN = r"[A-Za-z]+:[A-Za-z]+:[0-9]+"
# Whole-text split into references, each with the text that precedes it.
_SEGMENT_PATTERN = r"(?s)(.*?)(?<![A-Za-z])([A-Za-z]+:[A-Za-z]+:[0-9]+)(?![0-9])"
# The last parenthesized text of a segment that no later ')' follows.
_LAST_GROUP = r"\(([^()]*)\)[^)]*$"


def related_item_links(catalogue: DataFrame) -> DataFrame:
    """One row per reference in relatedcatalogeditems, with relation and resolution.

    The relation is the text inside the last parentheses closed before the
    reference and after the previous reference, lower-cased and trimmed.
    """
    text = F.col("relatedcatalogeditems")
    segments = F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 1)
    refs = F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 2)
    rows = catalogue.where(text.isNotNull()).select(
        "specimen_id", F.posexplode(F.arrays_zip(segments.alias("before"), refs.alias("ref"))).alias("pos", "z")
    )
    last_group = F.regexp_extract(F.col("z.before"), _LAST_GROUP, 1)
    has_group = F.col("z.before").rlike(_LAST_GROUP)
    links = rows.select(
        "specimen_id", F.col("pos").cast("int").alias("pos"), F.col("z.ref").alias("related_guid"),
        F.when(has_group, F.lower(strip_ws(last_group))).alias("relation"),
    )
    guids = catalogue.where(F.col("guid").isNotNull()).select(F.col("guid").alias("related_guid")).distinct()
    resolved = links.join(guids.select("related_guid", F.lit(True).alias("resolved")), "related_guid", "left")
    return resolved.select("specimen_id", "pos", "related_guid", "relation", F.coalesce("resolved", F.lit(False)).alias("resolved"))


def reference_edges(catalogue: DataFrame, links: DataFrame) -> DataFrame:
    """Edges (a, b) between records and the referenced guids that they name or hold.

    A guid is a node of its own, so one that many records share costs its
    references plus its holders.  Records are marked "a" and guids "b", which
    makes the smallest node of a component its smallest record id.
    """
    named = links.where("resolved").select("specimen_id", F.col("related_guid").alias("guid")).distinct()
    holders = catalogue.select("specimen_id", "guid").join(named.select("guid").distinct(), "guid", "left_semi").select("specimen_id", "guid")
    return named.union(holders).select(F.concat(F.lit("a"), "specimen_id").alias("a"), F.concat(F.lit("b"), "guid").alias("b"))


def related_specimen_groups(catalogue: DataFrame, links: DataFrame) -> DataFrame:
    """Records in linked groups of two or more: group_id (smallest id) and group size."""
    nodes = connected_components(reference_edges(catalogue, links)).where("node like 'a%'")
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return nodes.join(sizes, "component").select(
        F.expr("substring(node, 2)").alias("specimen_id"), F.expr("substring(component, 2)").alias("group_id"), "group_size"
    )


def host_parasite_checklist(catalogue: DataFrame, links: DataFrame) -> DataFrame:
    """Which parasite species were found on which host species: linked pairs of records, and parasites that name their host.

    A link stated by both records counts once.  A named host is the first two
    words of an attribute of type ``host``.  Records without a species are
    left out.
    """
    records = catalogue.where(strip_ws(F.col("species")) != "")
    species = records.select("specimen_id", "guid", "species")
    stated = links.where("relation in ('parasite of', 'host of')").select("specimen_id", "related_guid", "relation").distinct()
    other = species.select(F.col("specimen_id").alias("other_id"), F.col("guid").alias("related_guid"), F.col("species").alias("other_species"))
    pairs = stated.join(species.drop("guid"), "specimen_id").join(other, "related_guid").where("specimen_id != other_id")
    own, others = F.struct(F.col("specimen_id").alias("id"), "species"), F.struct(F.col("other_id").alias("id"), F.col("other_species").alias("species"))
    is_parasite = F.col("relation") == "parasite of"
    found = pairs.select(F.when(is_parasite, own).otherwise(others).alias("parasite"), F.when(is_parasite, others).otherwise(own).alias("host")).distinct()
    linked = found.groupBy(F.col("parasite.species").alias("parasite_species"), F.col("host.species").alias("host_species")).agg(F.count(F.lit(1)).alias("n_links"))

    hosts = F.filter("attributes", lambda e: e["attribute_type"] == "host")
    words = F.transform(hosts, lambda e: F.filter(F.split(e["attribute_value"], f"[{WHITESPACE}]+"), lambda w: w != ""))
    names = F.array_distinct(F.transform(F.filter(words, lambda w: F.size(w) > 1), lambda w: F.array_join(F.slice(w, 1, 2), " ")))
    named = records.select(F.col("species").alias("parasite_species"), F.explode(names).alias("host_species"))
    named = named.groupBy("parasite_species", "host_species").agg(F.count(F.lit(1)).alias("n_named"))
    return linked.join(named, ["parasite_species", "host_species"], "full").fillna(0, ["n_links", "n_named"])
