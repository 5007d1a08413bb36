"""Language-model scores of documents by stupid backoff.

The model is the corpus itself: how often every word follows every other one, counted over all
documents. The score of a word is

    count(before, word) / count(before), or, for a pair that occurs nowhere else,
    0.4 * count(word) / count(all words),

where the occurrence that is being scored is never counted, so a text doesn't vouch for itself.

Most word pairs are rare, so a corpus has nearly as many different ones as words, and they must travel in
little space. Texts are scored in batches. A batch sends the hashes of its distinct words and pairs, sorted and cut into
ranges, to where each range is counted over all batches. It gets back only the counts, in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, mix, row_key, word_hashes
from tessera.sources.tables import read_table

BACKOFF = 0.4
UNSEEN = 0.5  # occurrences credited to a word that is nowhere else
BATCH_BYTES = 4 << 20  # of text
START = np.uint64(0)  # stands before the first word of a text
ALL_WORDS = np.uint64(0)  # the first hash that every batch sends, counted once for each word


def _packed(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones and so on, so that small values compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel() for packed in column.to_pylist()]


def _hashes(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring words, and of all words; and the number of words of each text.

    ``START`` is a word here, the first one of every text.
    """
    words = [np.append(START, word_hashes(text.lower().split())) for text in byte_texts(texts)]
    pairs = [mix(mix(own[:-1]) + own[1:]) for own in words]
    return np.concatenate(pairs), mix(np.concatenate(words) + np.uint64(1)), np.array([len(own) for own in pairs])


def _sent(ranges: int) -> Callable[[tuple, pa.Table], pa.Table]:
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def send(key: tuple, texts: pa.Table) -> pa.Table:
        pairs, words, lengths = _hashes(texts)
        hashes, counts = np.unique(np.concatenate([pairs, words]), return_counts=True)
        hashes, counts = np.append(ALL_WORDS, hashes), np.append(len(pairs), counts)
        last = np.bincount(np.searchsorted(hashes, words[np.cumsum(lengths + 1) - 1]), minlength=len(hashes))
        parts = [np.split(values, np.searchsorted(hashes, edges[1:])) for values in (hashes, counts, last)]
        steps = [np.diff(part, prepend=edge).view(np.int64) for part, edge in zip(parts[0], edges)]
        return pa.table({"batch": pa.array([key[0].as_py()] * ranges, pa.int64()), "range": pa.array(range(ranges), pa.int64()),
                         **{name: pa.array(map(_packed, values), pa.binary()) for name, values in (("steps", steps), ("counts", parts[1]), ("last", parts[2]))}})
    return send


def _totals(rows: pa.Table) -> pa.Table:
    """``batch, range, counts, last``: both numbers summed over all batches, in the order of every batch's hashes."""
    steps = _unpacked(rows["steps"])  # from the same edge in all rows
    place = np.unique(np.concatenate([np.cumsum(own) for own in steps]), return_inverse=True)[1]
    ends = np.cumsum([len(own) for own in steps])[:-1]
    sums = {name: np.bincount(place, np.concatenate(_unpacked(rows[name])))[place] for name in ("counts", "last")}
    return pa.table({"batch": rows["batch"], "range": rows["range"],
                     **{name: pa.array(map(_packed, np.split(values, ends)), pa.binary()) for name, values in sums.items()}})


def _scored(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """``key, doc_id, n_words, log_score`` of a batch of texts."""
    pairs, words, lengths = _hashes(texts)
    place = np.unique(np.concatenate([pairs, words]), return_inverse=True)[1] + 1  # after ALL_WORDS
    totals = totals.sort_by("range")
    counts, last = (np.concatenate(_unpacked(totals[name])) for name in ("counts", "last"))
    pair, word = np.split(place, [len(pairs)])
    ends = np.cumsum(lengths + 1)
    before, word = np.delete(word, ends - 1), np.delete(word, ends - lengths - 1)
    n_pair, n_before, n_word = counts[pair], counts[before] - last[before], counts[word]
    seen = (n_pair - 1) / np.maximum(n_before - 1, 1)
    scores = np.log(np.where(n_pair > 1, seen, BACKOFF * np.maximum(n_word - 1, UNSEEN) / max(counts[0], 1)))
    sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), scores, len(lengths))
    return pa.table({"key": texts["key"], "doc_id": texts["doc_id"], "n_words": lengths, "log_score": sums.astype(float)})


def sent_hashes(texts: DataFrame, ranges: int) -> DataFrame:
    """``batch, range, steps, counts, last``: the distinct words and pairs of every batch of texts, in one row per range of hashes.

    ``steps`` lead from each hash to the next larger one. ``counts`` are the occurrences in the batch, ``last`` those at the end of a text.
    """
    return texts.groupBy("batch").applyInArrow(_sent(ranges), "batch bigint, range bigint, steps binary, counts binary, last binary")


def score_documents(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``key, doc_id, n_words, log_score, perplexity`` for every row of ``docs``.

    ``log_score`` is the sum over the words, which are compared in lower case (A-Z), and
    ``perplexity`` the exponential of its negative mean. Texts that are null or have no words have
    0 words, score 0 and no perplexity. Repeated rows are scored alike, each as a text of its own
    that vouches for the others. Other columns aren't read. About ``batch_bytes`` of text are scored at a time.
    """
    batches = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / batch_bytes))
    texts = docs.select(row_key().alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts = texts.withColumn("batch", F.pmod("key", F.lit(batches)))
    totals = sent_hashes(texts, batches).groupBy("range").applyInArrow(_totals, "batch bigint, range bigint, counts binary, last binary")
    scored = (texts.groupBy("batch").cogroup(totals.groupBy("batch"))
              .applyInArrow(_scored, "key bigint, doc_id bigint, n_words bigint, log_score double"))
    return scored.withColumn("perplexity", F.exp(F.try_divide(-F.col("log_score"), F.col("n_words"))))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backoff score and perplexity of every stored document."""
    return score_documents(read_table(spark, tables_dir, "documents")).drop("key")
