"""Pack tokenised documents into training sequences of bounded length."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voucher.session import ship_to_workers

class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    For lower-casing tokenizers that drop white space, split punctuation from
    letters and mark the last token of a run of letters with ``</w>``.  Ids
    are kept as little-endian 32-bit words; the memory of known words starts
    anew at ``most`` of them.
    """

    def __init__(self, path: str, most: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.most, self.known = Tokenizer.from_file(path), most, {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # By token id: does it end a run of letters, and a sentence?
        self.last, self.stops = np.zeros((2, max(vocabulary.values()) + 1), bool)
        self.last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.stops[[i for t, i in vocabulary.items() if not t.removesuffix("</w>").strip(".!?")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode words of letters as one text, whose ids part after each word's last token."""
        for at in range(0, len(words), 4096):
            part = words[at : at + 4096]
            ids = self._ids(b" ".join(part).decode())
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                self.known.update((w, data[x:y]) for w, x, y in zip(part, [0, *ends], ends, strict=False))
            else:  # a letter that becomes a letter and a mark
                self.known.update((w, self._ids(w.decode()).tobytes()) for w in part)

    def _learn(self, words: set[bytes]) -> None:
        known, stopped = self.known, []
        for w in (b".", b","):
            known[w] = self._ids(w.decode()).tobytes()
        letters = {w for w in words if w.isalpha()}
        for w in words - letters:
            base = w[:-1] if w[-1] in b".," else w
            if base and (base.isalpha() or base.decode(errors="replace").isalpha()):
                letters.add(base)
                if base is not w:
                    stopped.append((w, base))
            elif w not in known:
                known[w] = self._ids(w.decode(errors="replace")).tobytes()
        self._learn_letters([w for w in letters if w not in known])
        known.update((w, known[base] + known[w[-1:]]) for w, base in stopped)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]  # a special token's case counts
        if len(self.known) > self.most:
            self.known = {}
        missing = set().union(*split).difference(self.known)
        if missing:
            self._learn(missing)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), "<u4") for words in split]


def choose_cuts(at: list[int], cost: list[int], size: int) -> list[int]:
    """Cuts, as indexes into the boundaries ``at``, with least padding plus penalties.

    Windows run between chosen cuts, the first from at[0], and hold at most
    ``size`` tokens; each costs its padding and the ``cost`` of its end.  The
    last cut may be any within ``size`` of the end.  ``best + position`` only
    falls along the queue, whose head is the best start in reach, so every
    boundary enters and leaves the queue once.
    """
    total, back, queue = [at[0]] * len(at), [0] * len(at), deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > size:
            queue.popleft()
        back[j] = queue[0]
        total[j] = now = total[queue[0]] + size + cost[j]
        while queue and total[queue[-1]] >= now:
            queue.pop()
        queue.append(j)
    j = min((j for j in range(len(at)) if at[-1] - at[j] < size), key=lambda j: (total[j] - at[j], -j))
    cuts = [j]
    while j:
        cuts.append(j := back[j])
    return cuts[::-1]


def _boundaries(pieces: list, stops: np.ndarray, size: int, inside: int, hard: int) -> tuple[list[int], list[int]]:
    """Where windows may end, and the penalty: none at a document's end, ``inside`` after a sentence, else ``hard``."""
    at, cost, base = [0], [0], 0
    for _, _, ids, _ in pieces:
        ends = np.flatnonzero(stops[ids[:-2]]) + 1
        for end, penalty in [*((e, inside) for e in ends.tolist()), (len(ids), 0)]:
            while base + end - at[-1] > size:
                at.append(at[-1] + size)
                cost.append(hard)
            at.append(base + end)
            cost.append(penalty)
        base += len(ids)
    return at, cost


def _take(pieces: deque, n: int) -> list:
    """The first ``n`` tokens' pieces, removed from ``pieces``."""
    taken = []
    while n:
        name, start, ids, whole = pieces.popleft()
        taken.append((name, start, ids[:n], whole))
        if len(ids) > n:
            pieces.appendleft((name, start + n, ids[n:], whole))
        n -= min(n, len(ids))
    return taken


def last_lengths(left: int, size: int, hard: int) -> list[int]:
    """Lengths for the last ``left`` tokens: powers of two need no padding, each more cut costs ``hard``."""
    options, taken = [], []
    while left:
        options.append((hard * len(taken) + size - left, [*taken, left]))
        taken.append(1 << left.bit_length() - 1)
        left -= taken[-1]
    return min([*options, (hard * (len(taken) - 1), taken)])[1] if taken else []


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
    inside: int = 8, hard: int = 64, chunk_tokens: int = 500_000,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens, in table order.

    Returns one row per piece: the id, start (its document's tokens before
    it), ids (little-endian unsigned 32-bit token ids), doc_tokens,
    sequence_id and offset (its place in the sequence).  Each document's ids
    are followed by ``end_id``; null and empty texts have that id alone.

    Windows end at documents or sentences where that costs little padding:
    ``inside`` and ``hard`` are the tokens of padding that a cut after a
    sentence or elsewhere is worth.  Each partition is packed as a stream of
    chunks of ``chunk_tokens`` or one longer document; what a chunk leaves
    over opens the next.  The last tokens go into lengths that are powers of
    two, which need no padding.  Nothing is shuffled, and a repeated task
    gives the same sequences.
    """
    out = StructType([docs.schema[id_col], *StructType.fromDDL("start long, ids binary, doc_tokens long, sequence_id long, offset long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4")
        pieces: deque = deque()
        kind = None

        def rows(lengths: list[int]) -> pa.RecordBatch:
            nonlocal sequence
            made: list = [[] for _ in out]
            for n in lengths:
                offset = 0
                for name, start, ids, whole in _take(pieces, n):
                    for column, value in zip(made, (name, start, ids.tobytes(), whole, sequence, offset), strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            types = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(made, types, strict=True)], names=out.names)

        def packed() -> pa.RecordBatch:
            at, cost = _boundaries(list(pieces), encoder.stops, size, inside, hard)
            cuts = choose_cuts(at, cost, size)
            return rows([at[y] - at[x] for x, y in zip(cuts, cuts[1:], strict=False)])

        waiting = 0
        for batch in batches:
            kind = batch.column(0).type
            texts = batch.column(1).cast(pa.binary())
            for first in range(0, len(batch), 64):
                names = batch.column(0).slice(first, 64).to_pylist()
                for name, ids in zip(names, encoder.encode([t or b"" for t in texts.slice(first, 64).to_pylist()]), strict=True):
                    pieces.append((name, 0, np.concatenate((ids, end)), len(ids) + 1))
                    waiting += len(ids) + 1
                if waiting >= chunk_tokens:
                    yield packed()
                    waiting = 0
        if pieces:
            yield packed()
            yield rows(last_lengths(sum(len(p[2]) for p in pieces), size, hard))

    return docs.select(id_col, text_col).mapInArrow(run, out)


ship_to_workers(__name__)
