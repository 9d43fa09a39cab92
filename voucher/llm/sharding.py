"""Place rows on shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A tree is a mapping from a node's name to its subtree, or to a (shard number, weight) leaf.
Tree = Mapping[str, Union["Tree", tuple[int, float]]]


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """``shards`` equal shards, ``per_rack`` to a rack and ``racks`` racks to a region.

    Regions fill up in order.  When all are full, one more shard opens a
    region of its own, so it takes rows only into itself.
    """
    tree: dict = {}
    for s in range(shards):
        rack = s // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[f"shard{s}"] = (s, 1.0)
    return tree


def weight(tree: Tree | tuple[int, float]) -> float:
    return tree[1] if isinstance(tree, tuple) else sum(weight(t) for t in tree.values())


def place(key: Column, tree: Tree) -> Column:
    """The shard number that ``key`` descends to.

    At every level each child draws ``-ln(u) / weight``, with u a hash of the
    key and the child's name; the least draw wins, so a child is chosen in
    proportion to its weight.  A changed weight alters only that child's draw:
    rows move into or out of its subtree and nowhere else.
    """
    live = {name: child for name, child in tree.items() if weight(child) > 0}
    if not live:
        raise ValueError("the tree has no shard with a weight above zero")
    draws = []
    for i, (name, child) in enumerate(live.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11)
        draws.append(F.struct((-F.log((bits + 0.5) / float(2**53)) / weight(child)).alias("draw"), F.lit(i).alias("i")))
    winner = F.least(*draws)["i"] if len(draws) > 1 else F.lit(0)
    below = [F.lit(c[0]) if isinstance(c, tuple) else place(key, c) for c in live.values()]
    if len(below) == 1:
        return below[0]
    chosen = F.when(winner == 0, below[0])
    for i, b in enumerate(below[1:-1], 1):
        chosen = chosen.when(winner == i, b)
    return chosen.otherwise(below[-1])


def number_within(df: DataFrame, group: str, order: Sequence[str], slot: str = "slot", buckets: int = 256) -> DataFrame:
    """``df`` with a gapless number from 0 within each value of ``group``.

    Rows are numbered within hash buckets of ``order`` and shifted by the
    sizes of the buckets before, so that no group meets in one task; the table
    of sizes has ``buckets`` rows per group.  Fully equal rows get numbers in
    any order.
    """
    df = df.withColumn("__b", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(F.col(group).alias("__g"), F.col("__b").alias("__c"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    own = F.row_number().over(Window.partitionBy(group, "__b").orderBy(*order)) - 1
    numbered = df.withColumn("__own", own).join(starts, F.col(group).eqNullSafe(F.col("__g")) & (F.col("__b") == F.col("__c")))
    return numbered.withColumn(slot, (F.col("__own") + F.col("__start")).cast("long")).drop("__b", "__own", "__g", "__c", "__start")


def shard_rows(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", buckets: int = 256) -> DataFrame:
    """Each row's place among ``shards`` equal shards, and with one more shard.

    Returns id_col, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (its number within the shard) and grown_shard.  Only the id and the
    shard count decide.  A null text has no bytes; rows with a null id share
    one shard.  Texts are reduced to their size and checksum before any row
    moves.
    """
    data = F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b""))
    key = F.col(id_col).cast("string")
    placed = docs.select(
        F.col(id_col), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        place(key, even_tree(shards)).alias("shard"), place(key, even_tree(shards + 1)).alias("grown_shard"),
    )
    return number_within(placed, "shard", [id_col, "text_crc32"], buckets=buckets)
