"""Rank documents for each of many queries by the words they share, exactly."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from voucher.llm.decontaminate import words_of
from voucher.session import ship_to_workers

WIDTH = 4096  # coordinates of a document's sketch
ROWS, BYTES = 512, 2_000_000  # documents and bytes of text looked at together


class Slice:
    """The terms of some texts: each distinct one, and how often each text holds it."""

    def __init__(self, texts: list[bytes]) -> None:
        words = [words_of(t) for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        encoded = pa.array([w for x in words for w in x], pa.binary()).dictionary_encode()
        self.terms = encoded.dictionary
        held = np.repeat(np.arange(len(texts)), self.sizes) * max(1, len(self.terms)) + encoded.indices.to_numpy()
        self.keys, self.counts = np.unique(held, return_counts=True)
        self.text, self.term = np.divmod(self.keys, max(1, len(self.terms)))


def slices(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, Slice]]:
    """The rows in portions of bounded size, or of one longer text, with their terms."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text_col).cast(pa.binary()).to_pylist()]
        first = 0
        while first < len(texts):
            end, size = first + 1, len(texts[first])
            while end < min(len(texts), first + ROWS) and size + len(texts[end]) <= BYTES:
                size += len(texts[end])
                end += 1
            yield batch.slice(first, end - first), Slice(texts[first:end])
            first = end


@dataclass
class Queries:
    """A block of queries: their distinct terms and, for each query, its terms' numbers and repeats."""

    names: list
    terms: pa.Array
    at: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[object, bytes]]) -> Queries:
        counts = [Counter(words_of(text)) for _, text in rows]
        numbers = {t: i for i, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        at = [np.array([numbers[t] for t in c], np.int64) for c in counts]
        return cls([name for name, _ in rows], pa.array(list(numbers), pa.binary()), at, [np.array(list(c.values()), np.int64) for c in counts])


def term_counts(docs: DataFrame, text_col: str, terms: pa.Array) -> tuple[int, int, np.ndarray]:
    """The number of documents with a term, of all their terms, and of documents that hold each of ``terms``."""
    others = len(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, filled, total = np.zeros(others + 1, np.int64), 0, 0
        for _, texts in slices(batches, text_col):
            place = pc.index_in(texts.terms, value_set=terms).fill_null(others).to_numpy()
            holders += np.bincount(place[texts.term], minlength=others + 1)
            filled += int((texts.sizes > 0).sum())
            total += int(texts.sizes.sum())
        n = np.concatenate((holders[:others], [filled, total]))
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some])], names=["term", "n"])

    n = [0] * (others + 2)
    for row in docs.select(text_col).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        n[row["term"]] = row["n"]  # at most one row for each term of the block
    return n[-2], n[-1], np.array(n[:-2], np.int64)


class Leaders:
    """The best documents so far for each query of a block."""

    def __init__(self, queries: Queries, filled: int, total: int, holders: np.ndarray, limit: int) -> None:
        weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
        self.queries, self.filled, self.total, self.limit = queries, filled, total, limit
        self.coordinate = np.array([crc32(t) % WIDTH for t in queries.terms.to_pylist()], np.int64)
        self.weights = [weight[at] * n for at, n in zip(queries.at, queries.repeats, strict=True)]
        self.best: list[list[tuple]] = [[] for _ in queries.names]
        self.least = np.ones(len(queries.names), np.int64)  # a lower score can't enter

    def look_at(self, ids: list, texts: Slice) -> None:
        """Fold each document into a sketch, bound its scores by it, and score in falling order of the bounds."""
        length = 100 - 25 + 25 * texts.sizes * self.filled // max(1, self.total)
        impact = 1_000_000_000 * texts.counts // (1000 * texts.counts + 12 * length[texts.text])
        coordinate = np.array([crc32(t) % WIDTH for t in texts.terms.to_pylist()], np.int64)
        sketch = np.zeros(WIDTH * len(ids))
        np.maximum.at(sketch, coordinate[texts.term] * len(ids) + texts.text, impact.astype(np.float64))
        sketch = sketch.reshape(WIDTH, len(ids))
        here = pc.index_in(self.queries.terms, value_set=texts.terms).fill_null(-1).to_numpy()
        for q, (at, weights) in enumerate(zip(self.queries.at, self.weights, strict=True)):
            bounds = weights @ sketch[self.coordinate[at]]
            open_ones = np.flatnonzero(bounds >= self.least[q])
            open_ones = open_ones[np.argsort(-bounds[open_ones])]
            known = here[at] >= 0
            terms, weights = here[at][known], weights[known]
            for i in range(0, len(open_ones), self.limit):
                some = open_ones[i : i + self.limit]
                if bounds[some[0]] < self.least[q]:
                    break
                wanted = some[:, None] * len(texts.terms) + terms
                place = np.minimum(np.searchsorted(texts.keys, wanted), len(texts.keys) - 1)
                scores = np.where(texts.keys[place] == wanted, impact[place], 0) @ weights
                self.enter(q, [(-s, ids[d]) for s, d in zip(scores.tolist(), some.tolist(), strict=True) if s >= self.least[q]])

    def enter(self, q: int, found: list[tuple]) -> None:
        if found:
            self.best[q] = sorted(self.best[q] + found)[: self.limit]
            if len(self.best[q]) == self.limit:
                self.least[q] = -self.best[q][-1][0]


def rank_documents(
    docs: DataFrame, queries: DataFrame, limit: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text: str = "text", block_bytes: int = 1_000_000,
) -> DataFrame:
    """Rows (item, rank, id, score): the ``limit`` best documents for each query, best first, equal scores by id.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case.  A term weighs floor(1000 * ln((2N + 2) / (2h + 1))) where h of
    the N documents with terms hold it, and counts for more the more often a
    document has it, the less so the longer the document; a query's repeats
    count again.  Only scores above 0 are listed.

    Every task keeps the best documents of its part: a document's terms fold
    into the greatest impact at each coordinate of a sketch, which bounds its
    score for every query from above, and exact scores are computed from the
    highest bound down, until no bound reaches the last place.  Queries are
    taken in blocks of about ``block_bytes``, each small enough to send to
    every task, and every document passes every block.

    Null and empty texts have no terms.  Rows without an id are left out;
    rows that repeat an id are ranked each.  Equal rows of ``queries`` count
    once, and texts that share an item id are ranked each for themselves.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = queries.where(F.col(item_text).isNotNull()).select(F.col(item_col).alias("item"), F.encode(item_text, "UTF-8").alias("data")).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // block_bytes
    fields = StructType([StructField("query", LongType()), items.schema["item"], docs.schema["id"], StructField("score", LongType())])
    types = [to_arrow_type(f.dataType) for f in fields]
    ranked = None
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "data"), F.lit(blocks)) == b) if blocks > 1 else items
        block = Queries.of([(r["item"], bytes(r["data"])) for r in part.collect()])  # one block: a bounded size
        sent = spark.sparkContext.broadcast((block, *term_counts(docs, "text", block.terms)))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            leaders = Leaders(*sent.value, limit)
            for rows, texts in slices(batches, "text"):
                if len(texts.terms):
                    leaders.look_at(rows.column("id").to_pylist(), texts)
            found = [(q, leaders.queries.names[q], d, -s) for q, best in enumerate(leaders.best) for s, d in best]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=fields.names)

        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        best = docs.mapInArrow(run, fields).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
        best = best.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked


ship_to_workers(__name__)
