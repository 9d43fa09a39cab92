"""Remove long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.llm.columns import Compute, pack, with_text_columns
from voucher.session import ship_to_workers, work_root

ANCHOR, COARSE_UNIT = 32, 16
PLACE_BITS = np.uint64((1 << 32) - 1)  # the part of an anchor's key that tells its place
SALTS = 16
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of names."""
    x = a * ODD[0]
    x ^= x >> np.uint64(32)
    x += b
    x *= ODD[1]
    x ^= x >> np.uint64(29)
    return x


class Names:
    """Names of the strings of a text: equal strings have equal names, whatever text they are in.

    Prefix doubling: the name of the 2w bytes from a position is made of the
    names of w bytes at the position and at offset w.
    """

    def __init__(self, data: bytes, n: int, width: int) -> None:
        now = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64)
        w = 8
        while w < width:
            now = pair(now[:-w], now[w:])
            w *= 2
            if w == ANCHOR:
                self.anchors = now[:n]
        self.names, self.width = now, width

    def of(self, at: np.ndarray, length: int) -> np.ndarray:
        """Names of ``length`` bytes, at least ``width``, at each position."""
        name = self.names[at]
        for offset in [*range(self.width, length - self.width, self.width), length - self.width]:
            name = pair(name, self.names[at + offset])
        return name


def find_runs(texts: list[bytes], length: int, step: int) -> dict[str, np.ndarray]:
    """Every start of a string of ``length`` bytes, in runs of up to ``step`` starts.

    Each string picks the position in it whose next bytes have the least
    name, and runs are counted off from there.  The choice depends on the
    string alone, so equal strings lie at the same place of runs whose common
    bytes (``core``: what every string of a run holds) are equal.  ``whole``
    names all bytes of a run; ``flank`` has those beside the core.
    """
    width = 1 << (2 * length // 3).bit_length() - 1
    sizes = np.array([len(t) for t in texts], np.int64)
    n, span = int(sizes.sum()), length - ANCHOR + 1
    data = b"".join(texts) + bytes(4 * length + 8)
    names = Names(data, n, width)
    place = np.arange(n)
    keys = np.full((n // span + 2) * span, np.uint64(2**64 - 1))
    keys[:n] = names.anchors & ~PLACE_BITS | place.astype(np.uint64)
    table = keys.reshape(-1, span)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    behind = np.minimum.accumulate(table, axis=1).ravel()[span - 1 : span - 1 + n]
    anchor = (np.minimum(ahead, behind) & PLACE_BITS).astype(np.int64)

    ends = np.repeat(np.cumsum(sizes), sizes)
    block = (anchor - place) // step
    group = np.where(ends - place >= length, anchor * (length // step + 1) + block, -1)
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    first, after = edges[:-1], edges[1:]
    first, after = first[group[first] >= 0], after[group[first] >= 0]
    core_at, core_length = anchor[first] - block[first] * step, length - step + 1
    core = names.of(core_at, core_length)
    shape = ((after - first) * length + core_at - first).astype(np.uint64)
    whole = pair(pair(names.of(first, length), names.of(after - 1, length)), shape)
    text = np.searchsorted(np.cumsum(sizes), first, side="right")
    return {
        "text": text, "at": first - (np.cumsum(sizes) - sizes)[text], "n": after - first, "core": core.view(np.int64), "whole": whole.view(np.int64),
        "skip": first - core_at + step - 1, "flank_at": core_at - step + 1, "core_length": core_length, "data": np.frombuffer(data, np.uint8),
    }


RUN = "at:int,n:int,core:long,whole:long"


def _lists(found: dict, pick: np.ndarray, n_texts: int, flank: int) -> pa.Array:
    """The picked runs as one list for each text."""
    columns = {k: pa.array(found[k][pick], t) for k, t in (("at", pa.int32()), ("n", pa.int32()), ("core", pa.int64()), ("whole", pa.int64()))}
    if flank:
        left = found["flank_at"][pick][:, None] + np.arange(flank)
        right = left + flank + found["core_length"]
        # A run at a text's edge has no use for the bytes beyond it.
        both = found["data"][np.concatenate((np.maximum(left, 0), right), axis=1)]
        columns["skip"] = pa.array(found["skip"][pick], pa.int32())
        columns["flank"] = pa.array([x.tobytes() for x in both], pa.binary())
    offsets = np.concatenate(([0], np.cumsum(np.bincount(found["text"][pick], minlength=n_texts))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of which every string occurs elsewhere, and one run of each kind that needs a closer look.

    A run whose core is unique has no repeated string and leaves.  Runs with
    the same core and the same bytes throughout are repeated as a whole.  The
    rest share a core with runs that differ beside it.
    """
    cores = runs.groupBy("core").agg(F.count(F.lit(1)).alias("c"), (F.min("whole") != F.max("whole")).alias("mixed")).where("c > 1")
    shared = runs.join(cores.select("core", "mixed").checkpoint(), "core").checkpoint()  # written first, so that Spark can split a hot core
    mixed = shared.where("mixed").drop("mixed")
    others = [F.col(c) for c in runs.columns if c not in ("core", "whole")]
    kinds = mixed.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("c"), F.min(F.struct(*others)).alias("one")).checkpoint()
    again = mixed.join(kinds.where("c > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    place = ["id", "version", "at", "n"]
    return shared.where("not mixed").select(place).union(again.select(place)), kinds.select("core", "whole", "one.*")


def per_text(runs: DataFrame) -> DataFrame:
    """Each text's runs as one list of numbers, the start in the upper half and the length in the lower."""
    packed = F.shiftleft(F.col("at").cast("long"), 32) + F.col("n")
    return runs.groupBy("id", "version").agg(F.collect_list(packed).alias("starts"))


def covered(packed: list[int], length: int, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in strings of ``length`` bytes that start in the packed runs."""
    runs = np.array(packed, np.int64)
    at = runs >> 32
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + (runs & 0xFFFFFFFF) - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_starts(docs: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """Rows (id, version, at, n): n successive byte positions whose next ``length`` bytes also start elsewhere.

    ``docs`` has id, version and text, ``packed`` the same with compressed texts.  Strings are ranked at growing lengths:
    first the core of runs of starts, then that of the shorter runs in those
    still open, then whole strings; what is unique at a length leaves, and
    what is repeated past ``length`` is settled.
    """
    width = 1 << (2 * length // 3).bit_length() - 1
    coarse = max(1, (length - width + 1) // COARSE_UNIT) * COARSE_UNIT

    def first_look() -> Compute:
        def compute(texts: list[bytes]) -> dict[str, object]:
            found = find_runs(texts, length, coarse)
            return {"runs": _lists(found, np.arange(len(found["at"])), len(texts), 0)}

        return compute

    runs = with_text_columns(docs, "text", first_look, f"runs array<struct<{RUN}>>", keep_text=False, batch_bytes=250_000)
    done, open_runs = _settle(runs.select("id", "version", F.inline("runs")))

    def closer_look() -> Compute:
        def compute(texts: list[bytes], asked: list[list[int]]) -> dict[str, object]:
            found = find_runs(texts, length, COARSE_UNIT)
            pick, bounds = [], np.searchsorted(found["text"], np.arange(len(texts) + 1))
            for text, packed, x, y in zip(texts, asked, bounds, bounds[1:], strict=False):
                pick.append(x + np.flatnonzero(covered(packed, 1, len(text))[found["at"][x:y]]))
            return {"runs": _lists(found, np.concatenate(pick), len(texts), COARSE_UNIT - 1)}

        return compute

    texts = packed.join(per_text(open_runs), ["id", "version"])
    fields = f"runs array<struct<{RUN},skip:int,flank:binary>>"
    closer = with_text_columns(texts, "text", closer_look, fields, keep_text=False, batch_bytes=250_000, also="starts", packed=True)
    more, last = _settle(closer.select("id", "version", F.inline("runs")))

    each = last.select("id", "version", "core", "at", "skip", "flank", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    beside = F.expr(f"substring(flank, skip + k + 1, {COARSE_UNIT - 1})")
    each = each.select("id", "version", (F.col("at") + F.col("k")).alias("at"), F.lit(1).alias("n"), F.xxhash64("core", F.col("skip") + F.col("k"), beside).alias("name"), "core")
    # A string that a large share of the texts hold is dealt to several tasks.
    each = each.withColumn("salt", F.pmod(F.xxhash64("id", "at"), F.lit(SALTS)))
    salts = F.explode(F.array(*[F.lit(i).cast("long") for i in range(SALTS)])).alias("salt")
    twice = each.groupBy("core", "name").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("core", "name", salts)
    return done.union(more).union(each.join(twice, ["core", "name", "salt"], "left_semi").select("id", "version", "at", "n"))


def drop_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_bytes, n_removed, n_spans, kept): texts without the strings that occur twice.

    Removes every byte that lies in a string of ``length`` UTF-8 bytes that
    also starts anywhere else in the table, the same text included; strings
    are judged on the input and never cross texts.  ``kept`` has the other
    bytes, joined; a cut may part a character.  Null and empty texts have no
    bytes.  Rows without an id are left out; repeated rows count as copies.
    ``length`` is at least 64.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    work_root(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    # Texts travel to their repeated strings compressed.
    packed = with_text_columns(rows, "text", lambda: lambda texts: {"packed": [pack(t) for t in texts]}, "packed binary", keep_text=False)
    packed = packed.withColumnRenamed("packed", "text")
    starts = per_text(repeated_starts(rows, packed, length))

    def start() -> Compute:
        def compute(texts: list[bytes], starts: list[list[int] | None]) -> dict[str, object]:
            removed, spans, kept = [], [], []
            for text, packed in zip(texts, starts, strict=True):
                gone = covered(packed or [], length, len(text))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.view(np.int8), prepend=0) == 1).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if spans[-1] else text)
            return {"n_bytes": [len(t) for t in texts], "n_removed": removed, "n_spans": spans, "kept": kept}

        return compute

    joined = packed.join(starts, ["id", "version"], "left").select(F.col("id").alias(id_col), "text", "starts")
    fields = "n_bytes long, n_removed long, n_spans long, kept binary"
    return with_text_columns(joined, "text", start, fields, keep_text=False, also="starts", packed=True)


ship_to_workers(__name__)
