"""Words, word hashes and row keys shared by the corpus operators.

A word is a run of bytes other than space and the controls 0x09-0x0D, which is exactly how
``bytes.split()`` cuts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

ROLLING_BASE = 0x9E3779B97F4A7C15
ROLLING_INVERSE = pow(ROLLING_BASE, -1, 1 << 64)


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def rolling_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2^64) of every ``length`` consecutive items; empty if there are fewer.

    A window's hash is the polynomial of its items, taken as the difference of two prefix sums and
    scaled so that it does not depend on where the window starts.
    """
    n = len(items) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(items), ROLLING_BASE, np.uint64))
    back = np.cumprod(np.full(n, ROLLING_INVERSE, np.uint64))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * powers)])
    return mix((prefix[length:] - prefix[:-length]) * back)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value, so that any part of it can choose a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def row_key() -> Column:
    """A key for rows of documents: equal only for rows with the same doc_id and text, never null."""
    return F.xxhash64("doc_id", "text")


def packed(docs: DataFrame) -> DataFrame:
    """``key, row``: whole rows as one struct, so that no column of theirs can clash with a join's."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def sized_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterable[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` at most, or a single row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
