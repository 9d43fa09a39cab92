"""Find benchmark passages in training documents with a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucher.llm.columns import Compute, with_text_columns
from voucher.session import ship_to_workers, work_root

# Bytes of ASCII letters, digits and every non-ASCII character stay; A-Z become lower case; others part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    Feeding a document's words keeps the longest suffix that occurs in any
    item.  A state knows the items that hold its window of ``window`` words,
    and the items shorter than a window that end there as a whole.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        self.window, self.ids = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        texts = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words_of(text or b"")]) for name, text in items]
        for _, word_ids in texts:
            last = 0
            for w in word_ids:
                last = self._extend(last, w)
        self.holders: dict[int, set] = {}
        self.short: dict[int, list] = {}
        self.least = min([window, *(len(w) for _, w in texts if w)])
        for name, word_ids in texts:
            state = 0
            for w in word_ids:
                state = self.next[state][w]
                at = self._of_window(state)
                if at:
                    self.holders.setdefault(at, set()).add(name)
            if 0 < len(word_ids) < window:
                while self.length[self.link[state]] >= len(word_ids):
                    state = self.link[state]
                self.short.setdefault(state, []).append((len(word_ids), name))
        self.windows = [self._of_window(s) for s in range(len(self.next))]
        self.ends: list[list] = [[]] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[s] = self.ends[self.link[s]] + self.short.get(s, [])

    def _of_window(self, state: int) -> int:
        """The state of the last ``window`` words of a state, or 0 if it is shorter."""
        if self.length[state] < self.window:
            return 0
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _extend(self, last: int, w: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        if w in nxt[last]:
            known = nxt[last][w]
            return known if length[known] == length[last] + 1 else self._copy(last, known, w)
        state = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last != -1 and w not in nxt[last]:
            nxt[last][w] = state
            last = link[last]
        if last != -1:
            known = nxt[last][w]
            link[state] = known if length[known] == length[last] + 1 else self._copy(last, known, w)
        return state

    def _copy(self, last: int, known: int, w: int) -> int:
        """Split off the strings of ``known`` that end the path through ``last``."""
        state = len(self.next)
        self.next.append(dict(self.next[known]))
        self.link.append(self.link[known])
        self.length.append(self.length[last] + 1)
        self.link[known] = state
        while last != -1 and self.next[last].get(w) == known:
            self.next[last][w] = state
            last = self.link[last]
        return state

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Spans [start, end) of words inside occurring windows, in order and apart, and the items hit."""
        get = self.ids.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).view(np.int8)))
        spans: list[list[int]] = []
        items: set = set()
        nxt, link, length = self.next, self.link, self.length
        for first, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.least].tolist():
            state = size = 0
            for i, w in enumerate(ids[first:end].tolist(), first + 1):
                while state and w not in nxt[state]:
                    state = link[state]
                    size = length[state]
                state = nxt[state].get(w, 0)
                size = size + 1 if state else 0
                covers = 0
                if size >= self.window:
                    at = self.windows[state]
                    items |= self.holders[at]
                    covers = self.window
                for n, name in self.ends[state]:
                    if n <= size:
                        items.add(name)
                        covers = max(covers, n)
                if covers:
                    start = i - covers
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, i])
        return spans, items


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
    window: int = 13, block_words: int = 200_000, keep_text: bool = True,
) -> DataFrame:
    """``docs`` with n_words, spans and items: where benchmark items occur in each text.

    A document word is hit if it lies in an occurrence of ``window``
    consecutive words of an item, or of a whole item that is shorter.  Texts
    and items compare in words of letters, digits and non-ASCII characters,
    A-Z in lower case.  ``spans`` are the hit runs [start, end) in words and
    ``items`` the ids of the items found, as strings in order.  Null and empty
    texts have no words; items without words never match; an item with a null
    id marks words but is not listed.  Columns of these names are replaced.

    Benchmark items are taken in blocks of about ``block_words`` words, each
    small enough to send to every task, and every document passes every block.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.encode(item_text, "UTF-8").alias("data")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    blocks = 1 + n_bytes // (6 * block_words)
    found = docs
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "data"), F.lit(blocks)) == b) if blocks > 1 else items
        sent = spark.sparkContext.broadcast([(r[0], bytes(r[1])) for r in part.collect()])  # one block: a bounded size

        def start(sent=sent) -> Compute:
            automaton = ItemAutomaton(sent.value, window)

            def compute(texts: list[bytes]) -> dict[str, object]:
                n_words, spans, names = [], [], []
                for text in texts:
                    words = words_of(text)
                    found, hit = automaton.find(words)
                    n_words.append(len(words))
                    spans.append([{"start": x, "end": y} for x, y in found])
                    names.append(sorted(n for n in hit if n is not None))
                return {"n_words": n_words, "__spans": spans, "__items": names}

            return compute

        last = b == blocks - 1
        old = ["spans", "items"] if b else []
        found = with_text_columns(found, text_col, start, "n_words long, __spans array<struct<start:int,end:int>>, __items array<string>", keep_text or not last)
        if b:
            found = found.withColumns({"__spans": F.concat("spans", "__spans"), "__items": F.concat("items", "__items")})
        found = found.drop("spans", "items", *old).withColumnsRenamed({"__spans": "spans", "__items": "items"})
        if not last:  # one automaton in memory at a time
            work_root(spark)
            found = found.checkpoint()
    if blocks > 1:
        apart = F.aggregate(
            F.array_sort("spans"), F.slice("spans", 1, 0),
            lambda done, s: F.when(
                (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
                F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                    F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
            ).otherwise(F.concat(done, F.array(s))),
        )
        found = found.withColumns({"spans": F.when(F.size("spans") > 0, apart).otherwise(F.col("spans")), "items": F.array_sort(F.array_distinct("items"))})
    return found


def judge(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Add n_hit (words hit) and contaminated (any hit, and at least one word in ``one_in``)."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def cut_words(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8))).reshape(-1, 2)
    kept, at = [], 0
    for s in spans:
        kept.append(text[at : edges[s["start"], 0]])
        at = edges[s["end"] - 1, 1]
    return b"".join([*kept, text[at:]])


def cut_passages(found: DataFrame, text_col: str = "text", min_words: int = 13, one_in: int = 20) -> DataFrame:
    """Texts of ``find_benchmark`` without their benchmark passages, and n_cut, the number of words cut.

    A passage is cut if it has at least ``min_words`` words or at least one
    word in ``one_in`` of the text; marks around it stay.  The columns spans,
    items and n_words still describe the text before.
    """

    def length(span: Column) -> Column:
        return span["end"] - span["start"]

    over = F.filter("spans", lambda s: (length(s) >= min_words) | (length(s) * one_in >= F.col("n_words")))

    def start() -> Compute:
        return lambda texts, spans: {"__rest": [cut_words(t, s) if s else None for t, s in zip(texts, spans, strict=True)]}

    n_cut = F.aggregate("__over", F.lit(0).cast("long"), lambda n, s: n + length(s))
    marked = found.withColumn("__over", over).withColumn("n_cut", n_cut)
    cut = with_text_columns(marked, text_col, start, "__rest string", also="__over")
    return cut.withColumn(text_col, F.coalesce("__rest", text_col)).drop("__rest")


ship_to_workers(__name__)
