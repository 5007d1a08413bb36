"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded number of documents per language in Spark. The log
probabilities form one matrix of languages by hash buckets, which every task gets; a document is
scored by the sparse counts of its own n-grams times that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

GRAM = 3
BUCKETS = 1 << 16
DOCS_PER_LANGUAGE = 3000
SMOOTHING = 0.1
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[i, b]``: of n-gram bucket b in language i; ``log_prior[i]``: of the language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        buckets, counts = gram_counts(text)
        score = self.log_prior + self.log_probability[:, buckets] @ counts
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(score - score[best]).sum())


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the lower-cased text's n-grams (a space at both ends) and how often each occurs."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes) - GRAM + 1, CHARS_AT_ONCE):
        part = codes[start:start + CHARS_AT_ONCE + GRAM - 1]
        hashed = np.zeros(len(part) - GRAM + 1, np.uint32)
        for i in range(GRAM):
            hashed = (hashed + part[i:len(hashed) + i]) * np.uint32(0x9E3779B1)
        counts += np.bincount(hashed >> np.uint32(16), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, bucket, n`` of each batch."""
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            buckets, counts = gram_counts(text)
            totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                             names=["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``docs_per_language`` rows of every language, chosen by a hash of text and id.

    Rows without text or language teach nothing. The model holds languages x 65,536 numbers.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.empty(0), np.empty((0, BUCKETS)))
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n)))), F.col("lang"))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    counted = (sample.mapInArrow(_count_grams, "lang string, bucket bigint, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    counts[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["bucket"].to_numpy(int)] += counted["n"].to_numpy(float)
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``row, lang_pred, score`` for every row of ``docs``; ``row`` holds its columns other than ``text``.

    Only the text decides. ``score`` is the posterior probability of the prediction. Null texts and
    texts without a letter get ``und`` and 0, as does every text if the model learned from nothing.
    Texts are read whole, the counts of very long ones in parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x 65,536 numbers

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row"), "text")
    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold number from the id's text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the three folds in four that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
