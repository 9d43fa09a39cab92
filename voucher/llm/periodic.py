"""Find stretches of words that repeat with a period, and collapse them.

A run is a stretch with a smallest period q (words q apart are identical) of
at least ``max(shortest, 2 * q)`` words that no neighbouring word extends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voucher.llm.columns import Compute, with_text_columns
from voucher.session import ship_to_workers

# Transforms work modulo this prime: 7 * 2^20 + 1, of which 3 is a generator.
PRIME, GENERATOR = 7_340_033, 3
LONGEST_BLOCK = 1 << 16
DIRECT = 64
CHUNK = 1 << 15


def residue(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, nearest to zero; exact for whole numbers below 2^53."""
    k = x * (1 / PRIME)
    np.rint(k, out=k)
    k *= PRIME
    x -= k
    return x


class Transform:
    """Number-theoretic transforms of rows whose length is a power of two."""

    def __init__(self) -> None:
        self.tables: dict[tuple, np.ndarray] = {}

    def powers(self, order: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
        """The table root^(i * j) for a root of unity of ``order``."""
        key = (order, rows, inverse)
        if key not in self.tables:
            root = pow(GENERATOR, (PRIME - 1) // order, PRIME)
            if inverse:
                root = pow(root, -1, PRIME)
            row = np.ones(order, np.int64)
            done = 1
            while done < order:  # the first powers times the next one give as many more
                row[done : 2 * done] = row[:done] * pow(root, done, PRIME) % PRIME
                done *= 2
            self.tables[key] = residue(row[np.outer(np.arange(rows), np.arange(columns)) % order].astype(np.float64))
        return self.tables[key]

    def there(self, x: np.ndarray, n: int, inverse: bool = False) -> np.ndarray:
        """The transform of each row, filled up with zeros to ``n``, in an order that ``back`` undoes.

        Short transforms are exact matrix products; longer ones are split.
        """
        rows, given = x.shape
        if n <= DIRECT:
            return residue(x @ self.powers(n, n, n, inverse)[:given])
        rest = n // DIRECT
        filled = -(-given // rest)
        if filled * rest > given:
            x = np.pad(x, ((0, 0), (0, filled * rest - given)))
        first = residue(np.matmul(self.powers(DIRECT, DIRECT, DIRECT, inverse)[:, :filled], x.reshape(rows, filled, rest)))
        first *= self.powers(n, DIRECT, rest, inverse)
        return self.there(residue(first).reshape(rows * DIRECT, rest), rest, inverse).reshape(rows, n)

    def back(self, x: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` values of the rows whose transform is ``x``, times the rows' length."""
        rows, n = x.shape
        if n <= DIRECT:
            return residue(x @ self.powers(n, n, n, True)[:, :count])
        rest = n // DIRECT
        first = self.back(x.reshape(rows * DIRECT, rest), rest).reshape(rows, DIRECT, rest)
        first *= self.powers(n, DIRECT, rest, True)
        needed = -(-count // rest)
        found = np.matmul(self.powers(DIRECT, DIRECT, DIRECT, True)[:needed], residue(first))
        return residue(found).reshape(rows, needed * rest)[:, :count]

    def recurrences(self, codes: np.ndarray, blocks: np.ndarray, size: int, nearest: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, distance) of each block that occurs again ``nearest`` to ``nearest + count - 1`` words on.

        The sum of squared differences between a block and each place of the
        window behind it is a convolution; it is zero where they are equal.
        ``codes`` reaches beyond the last window.  Modulo the prime another
        sum may be zero too, so the caller compares the words.
        """
        width = count + size - 1
        n = 1 << (width - 1).bit_length()
        squares = np.concatenate(([0], np.cumsum(residue(codes**2))))
        squares = residue(squares[size:] - squares[:-size]) * n
        views = [np.lib.stride_tricks.sliding_window_view(*x) for x in ((codes, size), (codes, width), (squares, count))]
        found = [(np.zeros(0, np.int64),) * 2]
        step = max(1, CHUNK // n)
        for start in (blocks[i : i + step] for i in range(0, len(blocks), step)):
            block, window = views[0][start], views[1][start + nearest]
            total = views[2][start + nearest] + squares[start, None]
            # The product's inverse transform is n times the sums of products.
            total -= 2 * self.back(residue(self.there(window, n) * self.there(block, n, inverse=True)), count)
            row, place = np.nonzero(residue(total) == 0)
            found.append((start[row], place + nearest))
        at, apart = (np.concatenate(x) for x in zip(*found, strict=True))
        return at, apart


class Stretches:
    """Lengths of equal stretches of words, by comparing two polynomial hashes of 31 bits each."""

    MODULI, BASES = (2_147_483_647, 2_147_483_629), (1_103_515_245, 1_220_703_125)

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.tables = []
        for modulus, base in zip(self.MODULI, self.BASES, strict=True):
            power = np.ones(n + 1, np.int64)
            done = 1
            while done <= n:
                power[done : 2 * done] = power[: min(done, n + 1 - done)] * pow(base, done, modulus) % modulus
                done *= 2
            sums = np.zeros(n + 1, np.int64)
            np.cumsum((words + 1) * power[:n] % modulus, out=sums[1:])
            self.tables.append((modulus, power, sums % modulus))

    def equal(self, a: np.ndarray, length: np.ndarray, apart: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` equal those ``apart`` words later."""
        same = np.ones(len(a), bool)
        for modulus, power, sums in self.tables:
            here = (sums[a + length] - sums[a]) % modulus * power[apart] % modulus
            same &= here == (sums[a + apart + length] - sums[a + apart]) % modulus
        return same

    def first_blocks(self, at: np.ndarray, apart: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the blocks that do recur ``apart`` words on, those whose neighbour before them doesn't."""
        same = self.equal(at, np.full_like(at, size), apart)
        order = np.lexsort((at[same], apart[same]))
        at, apart = at[same][order], apart[same][order]
        follows = (np.diff(at, prepend=-1) == size) & (np.diff(apart, prepend=-1) == 0)
        return at[~follows], apart[~follows]

    def reach(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words, up to ``most``, from ``at`` on (or before it, if ``step`` is -1) equal those ``apart`` later."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at if step > 0 else at - middle, middle, apart)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_runs(transform: Transform, words: np.ndarray, sizes: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of the texts whose word numbers lie in ``words`` one after another.

    A run with period q has at least q places whose word recurs q words on.
    Blocks of b words, b a power of two, start at every b-th word; such a
    stretch holds a whole block if q is at least 2b - 1, so each block is
    looked for at the distances from 2b - 1 to 4b - 2.  Past the longest
    block, further windows follow.  Each recurrence is then extended to both
    sides as far as words are equal.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    longest = int(sizes.max(initial=0))
    if longest < shortest:
        return np.zeros((0, 4), np.int64)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    codes = np.zeros(len(words) + 4 * min(longest, LONGEST_BLOCK))
    codes[: len(words)] = residue((words * 2_654_435_761 % PRIME).astype(np.float64))
    stretches, found = None, []
    size, nearest, last = 2, 1, 6
    while nearest <= longest // 2:
        blocks = np.arange(0, len(words) - size, size)
        end = ends[text_of[blocks]]
        blocks = blocks[(blocks + size + nearest <= end) & (end - starts[text_of[blocks]] >= max(shortest, 2 * nearest))]
        at, apart = transform.recurrences(codes, blocks, size, nearest, last - nearest + 1)
        inside = at + apart + size <= ends[text_of[at]]
        if inside.any():
            stretches = stretches or Stretches(words)
            at, apart = stretches.first_blocks(at[inside], apart[inside], size)
            text = text_of[at]
            after = stretches.reach(at, apart, ends[text] - at - apart, 1)
            before = stretches.reach(at, apart, at - starts[text], -1)
            length = before + after + apart
            run = length >= np.maximum(shortest, 2 * apart)
            found.append(np.stack((text, at - before - starts[text], length, apart), axis=1)[run])
        nearest = last + 1
        size = min(2 * size, LONGEST_BLOCK)
        last = nearest + 2 * size - 1
    if not found:
        return np.zeros((0, 4), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]  # by text, start, length, period
    # The same stretch also has multiples of its period.
    return runs[np.concatenate(([True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)))[: len(runs)]]


def word_numbers(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts, a number for each distinct one, and each text's number of words."""
    words = [t.split() for t in texts]
    flat = pa.array([w for x in words for w in x], pa.binary())
    return flat, flat.dictionary_encode().indices.to_numpy().astype(np.int64), np.array([len(w) for w in words], np.int64)


def collapse_runs(docs: DataFrame, text_col: str = "text", shortest: int = 12, keep_text: bool = True) -> DataFrame:
    """``docs`` with n_words, runs and collapsed: periodic runs of words, and the text with one period of each.

    Words are what white space (U+0020, U+0009 to U+000D) parts, compared
    exactly.  ``runs`` lists start (word number from 0), length and period of
    every run, by start, then period.  ``collapsed`` joins the remaining words
    by one space: a word leaves if any run holds it after that run's first
    period.  Null and empty texts have no words, no runs and an empty
    ``collapsed``.  Every row is judged alone, repeated ones and those with
    null ids too; columns of these names are replaced.
    """

    def start() -> Compute:
        transform = Transform()

        def compute(texts: list[bytes]) -> dict[str, object]:
            words, numbers, sizes = word_numbers(texts)
            runs = find_runs(transform, numbers, sizes, shortest)
            order = np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))
            text, first, length, period = runs[order].T
            starts = np.cumsum(sizes) - sizes
            edges = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(edges, starts[text] + first + period, 1)
            np.add.at(edges, starts[text] + first + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            left = words.filter(pa.array(kept)).to_pylist()
            cuts = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], np.cumsum(sizes)))].tolist()
            offsets = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts)))))
            fields = [pa.array(x, pa.int64()) for x in (first, length, period)]
            listed = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
            return {
                "n_words": sizes,
                "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed),
                "collapsed": pa.array([b" ".join(left[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            }

        return compute

    fields = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return with_text_columns(docs, text_col, start, fields, keep_text, batch_bytes=2_000_000)


ship_to_workers(__name__)
