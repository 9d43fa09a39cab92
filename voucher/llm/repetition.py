"""Text quality rules, with repeated passages found by a suffix array."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.llm.columns import Compute, with_text_columns
from voucher.session import ship_to_workers

WHITE_SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"


def _starts(keys: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, where its run of equal values starts."""
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def longest_repeats(words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each word, the longest passage from it on that its text has elsewhere too, or 0 if under ``least`` words.

    ``words`` holds the numbered words of several texts, ``ends`` where each
    word's text ends.  Prefix doubling sorts the suffixes: positions are
    ranked by their first word, then by pairs of ranks at growing offsets,
    and only positions that still share a rank are sorted again.  The ranks
    of every step then give the common prefix of neighbours in suffix order.
    """
    n, width = len(words), 1
    if not n:
        return np.zeros(0, np.int64)
    keys = ends * (words.max(initial=0) + 1) + words
    order = np.argsort(keys)
    rank = np.empty(n, np.int64)
    rank[order] = _starts(keys[order])
    steps, active = [rank], order
    while True:
        first = rank[active]
        alone = np.concatenate((first[1:] != first[:-1], [True])) & np.concatenate(([True], first[1:] != first[:-1]))
        active = active[~alone]
        if not len(active):
            break
        later = active + width
        second = np.where(later < ends[active], rank[np.minimum(later, n - 1)], -1)
        keys = rank[active] * (n + 1) + second + 1
        by = np.argsort(keys)
        active, keys = active[by], keys[by]
        old = rank[active]
        rank = rank.copy()
        rank[active] = old + _starts(keys) - _starts(old)
        steps.append(rank)
        width *= 2
    found = np.zeros(n, np.int64)
    level = least.bit_length() - 1
    if level >= len(steps):
        return found
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    near = np.flatnonzero(steps[level][suffixes[1:]] == steps[level][suffixes[:-1]])
    a, b = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(near), np.int64)
    for k in range(len(steps) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < ends[a]) & (y < ends[b])
        same[same] = steps[k][x[same]] == steps[k][y[same]]
        common[same] += 1 << k
    common[common < least] = 0
    np.maximum.at(found, a, common)
    np.maximum.at(found, b, common)
    return found


def measure(texts: list[bytes], least: int) -> dict[str, np.ndarray]:
    """The measures of ``judge_texts`` for a list of UTF-8 texts."""
    ids: dict[bytes, int] = {}
    numbered, counts, rest = [], [], {"word_chars": [], "n_symbols": [], "n_dup_lines": []}
    for text in texts:
        words = text.split()
        counts.append(len(words))
        numbered += [ids.setdefault(w, len(ids)) for w in words]
        rest["word_chars"].append(len(text.translate(None, WHITE_SPACE).decode(errors="replace")))
        rest["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
        lines = [x for x in text.split(b"\n") if x.strip()]
        rest["n_dup_lines"].append(len(lines) - len(set(lines)))
    n_words = np.array(counts, np.int64)
    ends = np.repeat(np.cumsum(n_words), n_words)
    found = longest_repeats(np.array(numbered, np.int64), ends, least)
    at = np.flatnonzero(found)
    edges = np.zeros(len(found) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + found[at], -1)
    doc = np.repeat(np.arange(len(texts)), n_words)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc, found)
    covered = np.bincount(doc, np.cumsum(edges[:-1]) > 0, len(texts)).astype(np.int64)
    return {"n_words": n_words, "n_repeat_words": covered, "longest_repeat": longest} | {k: np.array(v, np.int64) for k, v in rest.items()}


def judge_texts(
    docs: DataFrame, text_col: str = "text", min_words: int = 20, least: int = 8, max_percent: int = 30, max_longest: int = 250, keep_text: bool = True
) -> DataFrame:
    """``docs`` with quality measures of each whole text and whether it is kept.

    Adds n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words inside passages of ``least`` or more words that the
    text holds twice), longest_repeat (words), base_failed and kept; columns
    of these names are replaced.  A text fails the base rules with fewer than
    ``min_words`` words or more than ``max_percent`` % repeated words, and is
    kept if it passes them and repeats no passage longer than ``max_longest``
    words.  Words are split at ASCII white space.  Null and empty texts have no words
    and fail.  Each text is judged by itself where it lies; nothing is
    shuffled.
    """

    def start() -> Compute:
        return lambda texts: measure(texts, least)

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_percent * F.col("n_words"))
    judged = with_text_columns(docs, text_col, start, fields, keep_text, batch_bytes=1_000_000)
    return judged.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= max_longest))


ship_to_workers(__name__)
