"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.llm.columns import Compute, with_text_columns
from voucher.operators.components import connected_components
from voucher.session import ship_to_workers, work_root

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if over half of the text's shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(r), SEED) for r in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint) for whole texts, A-Z in lower case, words split at ASCII white space."""

    def start() -> Compute:
        return lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]}

    return with_text_columns(docs.select(id_col, text_col), text_col, start, "fingerprint long", keep_text=False)


def _split(mask: int, parts: int) -> list[int]:
    """The bits that ``mask`` leaves free, in ``parts`` runs, each joined to the mask."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[x:y]) for x, y in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def tree_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs within ``max_bits`` of each other that connect all that such pairs connect."""
    near = np.zeros(len(values), bool)
    for at in range(0, len(values), 512):
        near[at : at + 512] = (np.bitwise_count(values[at : at + 512, None] ^ values) <= max_bits).sum(axis=1) > 1
    left, links = np.flatnonzero(near), []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            close = np.bitwise_count(values[left] ^ values[at]) <= max_bits
            links += [(at, x) for x in left[close]]
            todo += list(left[close])
            left = left[~close]
    return links


def link_fingerprints(fps: DataFrame, max_bits: int, group_limit: int = 4096) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints (fingerprint, node).

    Fingerprints are cut into ``max_bits + 1`` blocks; a pair that differs in
    at most ``max_bits`` bits agrees on one of them, so groups that share a
    block hold every such pair.  A group of more than ``group_limit``
    fingerprints is cut again by its other bits in the same way, which loses
    no pair and leaves every task a bounded group.  Within a group the links
    that connect its close pairs are returned, not all pairs.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in _split(0, max_bits + 1)])
    rows = fps.select("fingerprint", "node", F.explode(masks).alias("mask"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column("group"):
                values = group.values.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
                nodes = group.values.field("node").to_numpy(zero_copy_only=False)
                for x, y in tree_links(values, max_bits):
                    a.append(nodes[x])
                    b.append(nodes[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    found = None
    while True:
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        large = sizes.where(F.col("n") > group_limit).select("mask", "value").checkpoint()
        hot = [r[0] for r in large.select("mask").distinct().collect()]  # at most as many as there are masks
        small = rows.join(large, ["mask", "value"], "left_anti") if hot else rows
        groups = small.groupBy("mask", "value").agg(F.collect_list(F.struct("fingerprint", "node")).alias("group")).where(F.size("group") > 1)
        made = groups.select("group").mapInArrow(links, "a long, b long")
        found = made if found is None else found.union(made)
        if not hot:
            return found
        finer = F.create_map(*[x for m in hot for x in (F.lit(m), F.array(*[F.lit(_signed(s)) for s in _split(m % (1 << 64), max_bits + 1)]))])
        rows = rows.join(large, ["mask", "value"]).select("fingerprint", "node", F.explode(finer[F.col("mask")]).alias("mask")).checkpoint()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint, component_id): documents linked through close fingerprints.

    Two documents link if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable through links, a
    document's own if none is smaller.  Texts with fewer words than
    ``shingle`` hash as one shingle; texts without words get fingerprint zero
    and link like others.  Rows with a null id are left out; repeated rows
    stay.  Ids may be of any type that Spark can order.

    Equal fingerprints are reduced to one node before the search, so a group
    of exact copies costs one row.  Texts are read once and never shuffled.
    """
    work_root(docs.sparkSession)
    own = fingerprints(docs.where(F.col(id_col).isNotNull()), shingle, id_col, text_col).checkpoint()
    nodes = own.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    groups = connected_components(link_fingerprints(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    grouped = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


ship_to_workers(__name__)
