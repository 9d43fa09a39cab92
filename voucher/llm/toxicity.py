"""Toxicity scores from the nearest labelled documents."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.llm.columns import Compute, with_text_columns
from voucher.llm.decontaminate import words_of
from voucher.session import ship_to_workers, work_root

BLOCK = 64
FIRST = 3  # blocks opened before others are ruled out


@dataclass
class Examples:
    """Posting lists of all words of labelled documents, in blocks with each term's largest weight.

    ``prior`` is the share of label 1 among examples without words, and what
    a text without known words scores.
    """

    terms: dict[bytes, int]
    scale: np.ndarray  # each term's inverse document frequency times its association with the label
    at: np.ndarray  # the postings, ordered by term and example: term, example and weight
    who: np.ndarray
    weights: np.ndarray
    names: np.ndarray
    labels: np.ndarray
    votes: np.ndarray  # how many labelled rows an example stands for
    prior: float

    def __post_init__(self) -> None:
        self.blocks = -(-len(self.names) // BLOCK)
        cell = self.at.astype(np.int64) * self.blocks + self.who // BLOCK
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(cell, minlength=len(self.terms) * self.blocks)))).astype(np.int32)
        self.most = np.zeros(len(self.terms) * self.blocks, np.float32)
        np.maximum.at(self.most, cell, self.weights)
        self.most = self.most.reshape(len(self.terms), self.blocks)

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and unit-length weights of the text's known words."""
        return weigh({w: n for w, n in Counter(words_of(text)).items() if w in self.terms}, self.terms, self.scale)

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine above zero, exactly.

        No example of a block can beat the block's bound, so after the few
        blocks of the highest bounds only those that can reach the k-th best
        are opened.
        """
        bounds = weight @ self.most[at]
        order = np.argsort(-bounds, kind="stable")
        cosines = self.cosines(at, weight, order[:FIRST])
        least = np.partition(cosines, -k)[-k] if len(cosines) >= k else 0
        rest = order[FIRST:]
        rest = rest[(bounds[rest] > 0) & (bounds[rest] * 1.00001 >= least)]
        if len(rest):
            cosines += self.cosines(at, weight, rest)
            least = np.partition(cosines, -k)[-k] if len(cosines) >= k else 0
        who = np.flatnonzero((cosines > 0) & (cosines >= least))
        who = who[np.lexsort((who, -cosines[who]))][:k]
        return cosines[who], who

    def cosines(self, at: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The cosine of every example in ``blocks``; 0 for all others."""
        cells = at[:, None] * self.blocks + blocks
        first = self.starts[cells].ravel()
        n = self.starts[cells + 1].ravel() - first
        postings = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        products = np.repeat(weight, n.reshape(cells.shape).sum(axis=1)) * self.weights[postings]
        return np.bincount(self.who[postings], products, minlength=len(self.names))


def weigh(counts: dict[bytes, int], terms: dict[bytes, int], scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and unit-length weights of counted words; words of no weight are left out."""
    at = np.fromiter((terms[w] for w in counts), np.int64, len(counts))
    weight = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * scale[at]
    at, weight = at[weight > 0], weight[weight > 0]
    return at, (weight / max(np.linalg.norm(weight), 1e-300)).astype(np.float32)


def learn_examples(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = 2000
) -> Examples:
    """Choose labelled examples and weigh their words.

    At most ``per_label`` examples of each label are taken, by a hash of the
    id; each then stands for its share of that label's rows.  All their words
    span the vectors.  A word weighs its TF-IDF, with document frequencies
    over all of ``docs``, times its chi-square with the label among the
    examples: a few insults then outweigh the many words of a long text, and
    no word has to be frequent to count.  Labels other than 0 and 1 and
    labelled rows without a document are ignored.
    """
    work_root(docs.sparkSession)
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    counts = {r[0]: r[1] for r in marked.groupBy("label").count().collect()}
    chosen = marked.where("label = 1").orderBy(F.xxhash64("id"), "id").limit(per_label)
    chosen = chosen.union(marked.where("label = 0").orderBy(F.xxhash64("id"), "id").limit(per_label))
    texts = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("data")).join(F.broadcast(chosen), "id")
    rows = sorted(texts.collect(), key=lambda r: (r["id"], r["label"], r["data"] or b""))  # a bounded number of texts
    y = np.array([r["label"] for r in rows], np.int64)
    n1, n0 = int(y.sum()), int(len(y) - y.sum())

    terms: dict[bytes, int] = {}
    bags = [Counter(words_of(bytes(r["data"] or b""))) for r in rows]
    held = [np.fromiter((terms.setdefault(w, len(terms)) for w in bag), np.int64, len(bag)) for bag in bags]
    with_1, with_0 = (np.bincount(np.concatenate([np.zeros(0, np.int64), *(h for h, of in zip(held, y, strict=True) if of == label)]), minlength=len(terms)).astype(float) for label in (1, 0))
    both = with_1 + with_0
    chi_square = (n1 + n0) * (with_1 * n0 - with_0 * n1) ** 2 / (np.maximum(both * (n1 + n0 - both), 1) * max(1, n1 * n0))
    idf = inverse_frequencies(docs, terms, text_col)
    scale = idf * chi_square

    votes = np.array([counts.get(label, 0) / max(1, (n0, n1)[label]) for label in (0, 1)])[y]
    vectors = [weigh(bag, terms, scale) for bag in bags]
    found = [i for i, (at, _) in enumerate(vectors) if len(at)]
    rest = np.setdiff1d(np.arange(len(y)), found)
    prior = float((votes[rest] * y[rest]).sum() + 0.01) / float(votes[rest].sum() + 1)
    # examples of one language and with the same strongest word share blocks, which keeps bounds low
    found.sort(key=lambda i: (y[i], held[i][idf[held[i]].argmin()], vectors[i][0][vectors[i][1].argmax()], i))
    at = np.concatenate([np.zeros(0, np.int32), *(vectors[i][0].astype(np.int32) for i in found)])
    who = np.repeat(np.arange(len(found), dtype=np.int32), [len(vectors[i][0]) for i in found])
    weights = np.concatenate([np.zeros(0, np.float32), *(vectors[i][1] for i in found)])
    by_term = np.lexsort((who, at))
    names = np.array([str(rows[i]["id"]) for i in found], object)
    return Examples(terms, scale, at[by_term], who[by_term], weights[by_term], names, y[found], votes[found], prior)


def inverse_frequencies(docs: DataFrame, terms: dict[bytes, int], text_col: str) -> np.ndarray:
    """ln((1 + N) / (1 + df)) + 1 of each term over all N documents."""
    known = frozenset(terms)

    def start() -> Compute:
        return lambda texts: {"__at": [[terms[w] for w in known.intersection(words_of(t))] for t in texts]}

    held = with_text_columns(docs.select(text_col), text_col, start, "__at array<int>", keep_text=False)
    held = held.select(F.explode(F.concat("__at", F.array(F.lit(-1)))).alias("at")).groupBy("at").count()
    found = held.toArrow()  # a row for each term
    counts = np.zeros(len(terms) + 1)
    counts[found["at"].to_numpy()] = found["count"].to_numpy()  # -1, the last, counts documents
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def score_toxicity(
    docs: DataFrame, examples: Examples, text_col: str = "text", k: int = 15, evidence: int = 3, keep_text: bool = True
) -> DataFrame:
    """``docs`` with score (0 to 1), predicted (1 from 0.5 on) and evidence.

    A text's ``k`` nearest examples by exact cosine vote for their label, each
    with the weight 1 / (1.05 - cosine) and as many votes as labelled rows it
    stands for; the prior of texts without evidence has one more vote.
    ``evidence`` lists the nearest examples with their label and similarity.
    Null and empty texts, and texts without a known word, score the prior.
    Columns of these names are replaced.  Texts stay in their partitions; the
    index has a bounded number of examples.
    """
    parts = [getattr(examples, f.name) for f in fields(examples)]
    sent = docs.sparkSession.sparkContext.broadcast(parts)

    def start() -> Compute:
        index = Examples(*sent.value)

        def compute(texts: list[bytes]) -> dict[str, object]:
            scores, near = [], []
            for text in texts:
                at, weight = index.vector(text)
                cosines, who = index.nearest(at, weight, k) if len(at) else (weight, at)
                votes = index.votes[who] / (1.05 - np.minimum(cosines, 1))
                scores.append(float(((votes * index.labels[who]).sum() + index.prior) / (votes.sum() + 1)))
                near.append([{"id": str(index.names[i]), "label": int(index.labels[i]), "similarity": float(c)} for i, c in zip(who[:evidence], cosines, strict=False)])
            return {"score": scores, "evidence": near}

        return compute

    scored = with_text_columns(docs, text_col, start, "score double, evidence array<struct<id:string,label:int,similarity:double>>", keep_text)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


ship_to_workers(__name__)
