"""Find documents that contain benchmark items, by SimHash of item-sized windows.

1. The benchmark's items become an index: their word shingles, their SimHash fingerprints, and for
   each of ``BLOCKS`` blocks of the fingerprint a table that says which items are within
   ``RADIUS // BLOCKS`` bits of every possible block value.
2. Every document is read once, in whole. A window as long as an item can only be similar to it if
   they share a shingle, so windows are placed wherever a shingle of an item of that length occurs,
   at every start that covers it.
3. A window's fingerprint is looked up block by block. Two fingerprints within the radius have at
   least one block within its share of the radius, so the lookup finds every item within it.
4. Each candidate is verified by the exact similarity of the weighted shingles: the sum of the
   smaller counts over the sum of the larger ones.

Words are compared in lower case and without punctuation. The index is broadcast in slices of
bounded size, with one pass over the documents for each; a usual benchmark fits into the first.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, packed, rolling_hashes, row_key, word_hashes
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 8
RADIUS = 23  # two bits in each block, and one less than it takes to leave all blocks with three
SLICE_CHARS = 5_000_000
STARTS_AT_ONCE = 1 << 14
FILTER_BITS = 22
PUNCTUATION = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().translate(PUNCTUATION).split()


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """For every position, how often each of the 64 bits is set in the hashes before it."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def window_fingerprints(counts: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each start: the bits set in over half of them, as 8 bytes."""
    return np.packbits(2 * (counts[starts + length] - counts[starts]) > length, axis=1, bitorder="little")


class ItemGroup:
    """Items with the same number of shingles of the same length."""

    def __init__(self, size: int, length: int, items: list[tuple[int, np.ndarray]]):
        self.size, self.length = size, length
        self.ids = [i for i, _ in items]
        self.weights = [Counter(h.tolist()) for _, h in items]
        prints = np.concatenate([window_fingerprints(bit_counts(h), np.zeros(1, np.int64), length) for _, h in items])
        values = np.arange(256, dtype=np.uint8)
        #: near[b, v, i]: block b of item i is within its share of the radius of the value v
        self.near = np.stack([np.bitwise_count(values[:, None] ^ prints[None, :, b]) <= RADIUS // BLOCKS for b in range(BLOCKS)])
        self.prints = prints

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs of all fingerprints within the radius."""
        found = self.near[0][windows[:, 0]]
        for b in range(1, BLOCKS):
            found = found | self.near[b][windows[:, b]]
        window, item = np.nonzero(found)
        distance = np.bitwise_count(windows[window] ^ self.prints[item]).sum(axis=1)
        return window[distance <= RADIUS], item[distance <= RADIUS]


class BenchmarkIndex:
    """Items by shingle and by fingerprint."""

    def __init__(self, items: list[tuple[int, bytes]]):
        grouped: dict[tuple[int, int], list] = defaultdict(list)
        for item_id, text in items:
            words = plain_words(text)
            size = min(SHINGLE_WORDS, len(words))
            if size:
                hashes = rolling_hashes(word_hashes(words), size)
                grouped[size, len(hashes)].append((item_id, hashes))
        self.groups = [ItemGroup(size, length, members) for (size, length), members in sorted(grouped.items())]
        self.shingles: dict[int, tuple[np.ndarray, dict[int, list[int]]]] = {}
        for size in sorted({g.size for g in self.groups}):
            where: dict[int, list[int]] = defaultdict(list)
            for at, group in enumerate(self.groups):
                if group.size == size:
                    for shingle in set().union(*group.weights):
                        where[shingle].append(at)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[np.array(list(where), np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
            self.shingles[size] = maybe, dict(where)

    def matches(self, text: bytes, similarity: float) -> list[tuple[int, float, int]]:
        """(item, similarity, first word) of the most similar window for every item found in the text."""
        words = plain_words(text)
        hashed = word_hashes(words)
        best: dict[int, tuple[float, int]] = {}
        for size, (maybe, where) in self.shingles.items():
            hashes = rolling_hashes(hashed, size)
            hits: dict[int, list[int]] = defaultdict(list)
            for at in np.flatnonzero(maybe[hashes >> np.uint64(64 - FILTER_BITS)]).tolist():
                for group in where.get(int(hashes[at]), ()):
                    hits[group].append(at)
            for group, places in hits.items():
                self._verify(self.groups[group], hashes, np.array(places), similarity, best)
        return [(item, found, start) for item, (found, start) in sorted(best.items())]

    def _verify(self, group: ItemGroup, hashes: np.ndarray, places: np.ndarray, similarity: float, best: dict) -> None:
        length = min(group.length, len(hashes))  # a text shorter than the item is one window
        last = len(hashes) - length
        steps = np.zeros(last + 2, np.int32)  # how many of the places the window at each start covers, as differences
        np.add.at(steps, (places - length + 1).clip(0, last), 1)
        np.add.at(steps, places.clip(0, last) + 1, -1)
        starts = np.flatnonzero(np.cumsum(steps[:-1]))
        for part in range(0, len(starts), STARTS_AT_ONCE):
            some = starts[part:part + STARTS_AT_ONCE]
            for run in np.split(some, np.flatnonzero(np.diff(some) > length) + 1):
                counts = bit_counts(hashes[run[0]:run[-1] + length])
                windows, items = group.candidates(window_fingerprints(counts, run - run[0], length))
                for start, item in zip(run[windows].tolist(), items.tolist()):
                    weights, own = group.weights[item], Counter(hashes[start:start + length].tolist())
                    common = sum((weights & own).values())
                    found = common / (group.length + length - common)
                    if found >= similarity and found > best.get(group.ids[item], (0.0, 0))[0]:
                        best[group.ids[item]] = found, start


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``key, doc_id, item_id, similarity, first_word``: one row per row of ``docs`` and item that it contains.

    ``benchmark`` has ``item_id, text``. Items and texts that are null or have no words match
    nothing; an item shorter than a shingle is one shingle. Repeated rows are reported each. Ties
    between windows go to the first. Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text").distinct()
    slices = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / SLICE_CHARS) or 1
    rows = docs.select(row_key().alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = None
    for number in range(slices):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).collect()
        shared = spark.sparkContext.broadcast([(r["item_id"], r["text"].encode()) for r in own])  # about SLICE_CHARS
        part = rows.mapInArrow(_search(shared, similarity), "key bigint, doc_id bigint, item_id bigint, similarity double, first_word bigint")
        found = part if found is None else found.union(part)
    return found


def _search(shared, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(shared.value)
        for batch in batches:
            found = [(i, *match) for i, text in enumerate(byte_texts(batch)) for match in index.matches(text, similarity)]
            at, item, alike, start = zip(*found) if found else ((), (), (), ())
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key").take(rows), batch.column("doc_id").take(rows), pa.array(item, pa.int64()),
                                              pa.array(alike, pa.float64()), pa.array(start, pa.int64())],
                                             names=["key", "doc_id", "item_id", "similarity", "first_word"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    leaked = find_benchmark_items(docs, benchmark, similarity).select("key").distinct()
    return packed(docs).join(leaked, "key", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents: ``doc_id, item_id, similarity, first_word``."""
    found = find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "similarity", "first_word")
