"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

1. A bounded number of labelled documents are the examples. Their terms are all their words and the
   first letters of words, which stand for a word's other forms.
2. Every term has its TF-IDF weight. Terms that depend on the label weigh more, by the part of their
   log odds ratio that chance doesn't explain. It means the same at every share of toxic labels.
3. An inverted index gives every example's exact part of the cosine from rare terms. Alike examples share
   a block, and the highest weight of each frequent term in a block bounds the other part. Where the bound
   reaches the cosines found so far, the blocks are multiplied out, so neighbours are exact.
4. Neighbours vote with weights that fall with distance, to zero without a common term; the base
   rate has one vote, which decides where all neighbours are far.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import fold
from tessera.llm.text import sized_batches, word_hashes
from tessera.sources.tables import read_table

EXAMPLES = 20_000
EMPHASIS = 30  # added to a term's weight of 1 for each unit of its certain log odds ratio
CERTAIN = 3  # standard errors that are taken off a log odds ratio
STEM_LETTERS = 4
NEIGHBOURS = 15
EVIDENCE = 3
NEAR = 0.1  # added to a neighbour's distance before it is turned into a weight
FREQUENT = 1 / 16  # share of the examples from which a term is bounded instead of summed
BLOCK = 16  # examples with one bound
PIVOTS = 32  # examples that the others are grouped by
BLOCKS_AT_ONCE = 32  # multiplied out together
TRIED = 64  # examples worked out first, to know how near the others must be
TEXTS = 256  # compared at a time
ROUNDING = 1e-5  # more than the error of a cosine in single precision
BATCH_BYTES = 4 << 20
TERMS_AT_ONCE = 1 << 20  # numbered at a time
REJECTED_FROM = 0.5
WORD = re.compile(r"[^\W_]+")
EVIDENCE_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))


def text_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct terms, and how often each occurs."""
    words = WORD.findall((text or "").lower())
    found = Counter(words)
    found.update([word[:STEM_LETTERS] + "*" for word in words])
    return word_hashes(found), np.fromiter(found.values(), np.int64, len(found))


def _pieces(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given pieces of ``values`` along its last axis, one after the other."""
    return np.concatenate([values[..., :0], *(values[..., a:a + n] for a, n in zip(start.tolist(), length.tolist()) if n)], axis=-1)


class NearestExamples:
    """Block-max index over the vectors of at most about ``EXAMPLES`` labelled examples.

    ``terms`` are the sorted hashes of all terms and ``idf`` their weights. Example i has ``length[i]`` terms: ``term``
    and ``count`` list the numbers and occurrences of all examples' terms, one example after the other. Each
    weight is held once, in single precision: by example for frequent terms, by term for rare ones.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray, length: np.ndarray,
                 term: np.ndarray, count: np.ndarray, base_rate: float, rate_without: float):
        self.terms, self.idf, self.base_rate, self.rate_without = terms, idf, base_rate, rate_without
        self.ids, self.toxic = ids, toxic
        if not len(ids):
            return
        weight = (1 + np.log(count, dtype=np.float32)) * idf.astype(np.float32)[term]
        first = np.cumsum(length) - length
        weight /= np.repeat(np.sqrt(np.add.reduceat(weight ** 2, first)), length)
        held = np.bincount(term, minlength=len(idf))
        frequent = held > FREQUENT * len(ids)
        order = self._alike(first, term, weight, frequent)
        self.ids, self.toxic = ids[order], toxic[order]
        term, weight = (_pieces(values, first[order], length[order]) for values in (term, weight))
        place = np.repeat(np.arange(len(ids), dtype=np.int32), length[order])
        common = frequent[term]

        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        self.common, self.common_weight = self.column[term[common]], weight[common]
        self.n_common = np.bincount(place[common], minlength=len(ids))
        self.first_common = np.cumsum(self.n_common) - self.n_common
        self.highest = np.zeros((int(frequent.sum()), -(-len(ids) // BLOCK)), np.float32)
        np.maximum.at(self.highest, (self.common, place[common] // BLOCK), self.common_weight)

        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.rare = np.stack([place[rare], weight[rare].view(np.int32)])  # place, and the bits of the weight
        self.held = np.where(frequent, 0, held).astype(np.int32)
        self.start = np.cumsum(self.held) - self.held

    @staticmethod
    def _alike(first: np.ndarray, term: np.ndarray, weight: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """An order of the examples that puts those with the same nearest pivot side by side."""
        ends = np.append(first[1:], len(term))
        nearest, best = np.zeros(len(first), np.int64), np.full(len(first), -1.0)
        pivot = np.zeros(len(frequent), np.float32)
        for i in range(0, len(first), max(1, len(first) // PIVOTS)):
            own = slice(first[i], ends[i])
            pivot[term[own]] = weight[own] * frequent[term[own]]
            cosines = np.add.reduceat(pivot[term] * weight, first)
            pivot[term[own]] = 0
            nearest[cosines > best] = i
            best = np.maximum(best, cosines)
        return np.lexsort((ends - first, nearest))

    def _weighted(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / np.sqrt((weights ** 2).sum())

    def _nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        queries = np.zeros((len(vectors), len(self.highest)), np.float32)
        for query, (terms, weights) in zip(queries, vectors):
            common = self.column[terms] >= 0
            query[self.column[terms[common]]] = weights[common]
        size, blocks = len(self.ids), np.arange(0, len(self.ids), BLOCK)
        needed = np.zeros(len(vectors), np.float32)
        waiting: defaultdict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)  # by part: texts and their sums over rare terms
        for i, (bounds, (terms, weights)) in enumerate(zip(queries @ self.highest, vectors)):
            place, weight = _pieces(self.rare, self.start[terms], self.held[terms])
            rare = np.bincount(place, weight.view(np.float32) * np.repeat(weights.astype(np.float32), self.held[terms]), size).astype(np.float32)
            if size > TRIED:
                tried = np.argpartition(rare + np.repeat(bounds, BLOCK)[:size], -TRIED)[-TRIED:]
                needed[i] = np.partition(self._cosines(tried, queries[i], rare), -k)[-k] - ROUNDING
            bounds += np.maximum.reduceat(rare, blocks)
            for part in np.unique(np.flatnonzero(bounds >= needed[i]) // BLOCKS_AT_ONCE).tolist():
                waiting[part].append((i, rare[part * BLOCK * BLOCKS_AT_ONCE:(part + 1) * BLOCK * BLOCKS_AT_ONCE].copy()))
        near = []
        for part, texts in waiting.items():
            first = part * BLOCK * BLOCKS_AT_ONCE
            text = np.array([i for i, _ in texts])
            cosines = queries[text] @ self._unpacked(slice(first, first + BLOCK * BLOCKS_AT_ONCE)) + np.stack([rare for _, rare in texts])
            row, place = np.nonzero(cosines >= np.maximum(needed[text], np.finfo(np.float32).tiny)[:, None])
            near.append((text[row], place + first, cosines[row, place]))
        text, place, cosine = map(np.concatenate, zip(*near))
        order = np.lexsort((self.ids[place], -cosine.round(6), text))
        ends = np.searchsorted(text[order], np.arange(len(vectors) + 1))
        for start, end in pairwise(ends.tolist()):
            best = order[start:min(end, start + k)]
            yield place[best], cosine[best].astype(float)

    def _unpacked(self, part: slice) -> np.ndarray:
        """Weights of the frequent terms of consecutive examples, one column each."""
        n = self.n_common[part]
        weights = np.zeros((len(self.highest), len(n)), np.float32)
        own = slice(self.first_common[part.start], self.first_common[part.start] + n.sum())
        weights[self.common[own], np.repeat(np.arange(len(n)), n)] = self.common_weight[own]
        return weights

    def _cosines(self, places: np.ndarray, query: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """The cosines of some examples, from the sums over rare terms."""
        start, n = self.first_common[places], self.n_common[places]
        products = query[_pieces(self.common, start, n)] * _pieces(self.common_weight, start, n)
        return rare[places] + np.bincount(np.repeat(np.arange(len(n)), n), products, len(n))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples that share a term, nearest first, ties to the smaller id."""
        return next(self._nearest([self._weighted(terms, counts)], k))

    def scores(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """For every text the probability that it is toxic, and its nearest examples as evidence."""
        scored: dict[str | None, tuple[float, list[dict]]] = dict.fromkeys(texts, (self.rate_without, []))
        distinct = list(scored)
        for start in range(0, len(distinct) if len(self.ids) else 0, TEXTS):
            known, vectors = [], []
            for text in distinct[start:start + TEXTS]:
                hashes, counts = text_terms(text)
                order = hashes.argsort()  # makes the search below faster
                hashes, counts = hashes[order], counts[order]
                terms = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
                found = self.terms[terms] == hashes
                if found.any():
                    known.append(text)
                    vectors.append(self._weighted(terms[found], counts[found]))
            for text, (places, cosines) in zip(known, self._nearest(vectors, NEIGHBOURS)):
                votes = 1 / (1 - np.minimum(cosines, 1) + NEAR) - 1 / (1 + NEAR)
                evidence = [{"doc_id": int(self.ids[p]), "similarity": float(c), "toxic": int(self.toxic[p])}
                            for p, c in zip(places[:EVIDENCE], cosines)]
                scored[text] = float((votes @ self.toxic[places] + self.base_rate) / (votes.sum() + 1)), evidence
        return [scored[text] for text in texts]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_terms(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array([f[0].view(np.int64) for f in found], pa.list_(pa.int64())),
                                          pa.array([f[1] for f in found], pa.list_(pa.int64())).cast(pa.list_(pa.int32()))], names=["doc_id", "toxic", "terms", "counts"])


def _emphasis(n: np.ndarray, n_toxic: np.ndarray, size: int, toxic: int) -> np.ndarray:
    """Factor of a term's weight, from the log odds ratio of the label with and without the term."""
    cells = [n_toxic + 0.5, n - n_toxic + 0.5, toxic - n_toxic + 0.5, size - toxic - n + n_toxic + 0.5]
    a, b, c, d = cells
    return 1 + EMPHASIS * np.maximum(0, np.abs(np.log(a * d / (b * c))) - CERTAIN * np.sqrt(sum(1 / cell for cell in cells)))


def fit_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> NearestExamples:
    """Learn from about ``examples`` labelled rows, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values teach nothing; of contradicting
    labels the higher counts).
    """
    valid = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, examples / max(1, valid.count()))
    chosen = valid.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about `examples` rows of two numbers
    rows = (labelled.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"), "text")
            .mapInArrow(_example_terms, "doc_id bigint, toxic int, terms array<bigint>, counts array<int>").toArrow())
    size = rows.num_rows
    if not size:
        return NearestExamples(*([np.empty(0)] * 7), 0.0, 0.0)
    ids, labelled_toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
    length = pc.list_value_length(rows["terms"]).to_numpy()
    hashes, counts = pc.list_flatten(rows["terms"]).to_numpy().view(np.uint64), pc.list_flatten(rows["counts"]).to_numpy()
    del rows
    terms = np.unique(hashes)
    numbers = np.empty(len(hashes), np.int32)
    for start in range(0, len(hashes), TERMS_AT_ONCE):
        numbers[start:start + TERMS_AT_ONCE] = np.searchsorted(terms, hashes[start:start + TERMS_AT_ONCE])
    del hashes
    toxic = int(labelled_toxic.sum())
    n = np.bincount(numbers, minlength=len(terms))
    n_toxic = np.bincount(numbers[np.repeat(labelled_toxic == 1, length)], minlength=len(terms))
    weights = (np.log((1 + size) / (1 + n)) + 1) * _emphasis(n, n_toxic, size, toxic)
    found, without = length > 0, labelled_toxic[length == 0]
    return NearestExamples(terms, weights, ids[found], labelled_toxic[found], length[found], numbers, counts,
                           toxic / size, float(without.sum() / max(1, len(without))))


def score_toxicity(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """``row, score, evidence`` for every row of ``docs``; ``row`` holds its columns.

    Only the text decides. A text without a term of any example, such as a null or empty one, gets
    the share of toxic ones among the examples without terms, or 0, and no evidence. ``score`` is 0 for all if
    nothing was labelled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of examples and terms

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, BATCH_BYTES):
            found = shared.value.scores(pc.struct_field(batch.column("row"), "text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], EVIDENCE_TYPE)],
                                             names=["row", "score", "evidence"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double, evidence array<struct<doc_id:bigint,similarity:double,toxic:int>>")


def drop_toxic(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """The rows of ``docs`` that score below one half."""
    return score_toxicity(docs, model).filter(F.col("score") < REJECTED_FROM).select("row.*")


def fit_stored_labels(spark: SparkSession, tables_dir: str) -> NearestExamples:
    """Examples from the stored documents and labels, without the fifth of the ids that is held out."""
    labels = read_table(spark, tables_dir, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    return fit_examples(read_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, decision and evidence of every document."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text"), fit_stored_labels(spark, tables_dir))
    return scored.select("row.doc_id", (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"), "evidence")
