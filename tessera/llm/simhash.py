"""Near-duplicate documents by SimHash fingerprints, compared on vertical bit planes.

1. Every document gets a 64-bit fingerprint of its word shingles.
2. Fingerprints are dealt into groups that agree on two of ``radius + 2`` bit blocks. Any two
   fingerprints within the radius leave at least two blocks untouched, so they meet in a group.
3. Within a group, fingerprints are stored as 64 bit planes. Carry-save counters add up the
   differing bits of one fingerprint to 64 others per machine word, and a block of comparisons is
   abandoned once every distance in it exceeds the radius.
4. Each group reports a spanning set of links, never all pairs, and the links' connected
   components are the near-duplicate groups.

Exact copies share a fingerprint and are compared once. A group of more than ``GROUP_PART``
fingerprints is split into parts that are compared pairwise in separate tasks, so no task holds
more than two parts and no comparison is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.text import byte_texts, packed, row_key
from tessera.runtime import cut_lineage
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
GROUP_PART = 2048
COUNTED_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased first. Fewer words than a shingle make one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        ones += _bits(hashes[start:start + COUNTED_AT_ONCE]).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key, doc_id, fingerprint`` (a signed bigint holding the 64 bits) of every row of ``docs``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in byte_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             names=["key", "doc_id", "fingerprint"])

    rows = docs.select(row_key().alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(add, "key bigint, doc_id bigint, fingerprint bigint")


def close_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all values that differ in at most ``radius`` bits."""
    n = len(values)
    lanes = -(-n // 64) * 64
    bits = np.zeros((lanes, 64), np.uint8)
    bits[:n] = _bits(values)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius  # counters begin here, so they overflow at radius + 1
    found_i, found_j = [], []
    for first in range(0, n, 256):
        own = (np.uint64(0) - bits[first:min(first + 256, n)].astype(np.uint64))[:, :, None]
        shape = (len(own), lanes // 64)
        counters = [np.full(shape, ~np.uint64(0) if start >> d & 1 else np.uint64(0)) for d in range(digits)]
        over = np.zeros(shape, np.uint64)
        for p in range(0, 64, 2):
            a, b = planes[p] ^ own[:, p], planes[p + 1] ^ own[:, p + 1]
            either = a ^ b
            carry = (a & b) | (either & counters[0])
            counters[0] ^= either
            for d in range(1, digits):
                carry, counters[d] = counters[d] & carry, counters[d] ^ carry
            over |= carry
            if p % 16 == 14 and (over == ~np.uint64(0)).all():
                break
        else:
            near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, :n]
            i, j = np.nonzero(near)
            i += first
            found_i.append(i[i < j])
            found_j.append(j[i < j])
    if not found_i:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_i), np.concatenate(found_j)


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (value, smallest value of its group) that connect whatever ``close_pairs`` connects."""
    values = np.unique(values)
    i, j = close_pairs(values, radius)
    root = np.arange(len(values))
    while True:
        lower = root.copy()
        np.minimum.at(lower, i, root[j])
        np.minimum.at(lower, j, root[i])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def _links_of_groups(radius: int):
    """Links within each run of equal group numbers. Short runs are compared together, which can only add true links."""

    def compare(group: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
        start = 0
        while start < len(group):
            end = edges[min(np.searchsorted(edges, start + GROUP_PART), len(edges) - 1)]
            a, b = spanning_links(values[start:end], radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
            start = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            group = np.append(group, batch.column("group").to_numpy())
            values = np.append(values, batch.column("fingerprint").to_numpy().view(np.uint64))
            whole = np.searchsorted(group, group[-1])  # the last group may go on in the next batch
            yield from compare(group[:whole], values[:whole])
            group, values = group[whole:], values[whole:]
        yield from compare(group, values)

    return run


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links that connect all values of column ``fingerprint`` within ``radius`` bits."""
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for b in np.concatenate(pair)) for pair in combinations(blocks, 2)]
    keys = [F.xxhash64(F.lit(t), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
            for t, m in enumerate(masks)]
    dealt = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("group"))
    shared = dealt.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_PART).alias("parts"),
                                        F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    met = (dealt.join(shared, "group")
           .select("fingerprint", "group", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
           .select(F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("group"), "fingerprint"))
    return (met.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_links_of_groups(radius), "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key, doc_id, fingerprint, component_id, representative`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all rows that links of at most ``radius``
    differing bits lead to (null if none of them has an id); ``representative`` is the key of that
    row. Null and empty texts have fingerprint 0 and link like any other. Repeated rows each get a
    row. Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    signed = cut_lineage(fingerprints(docs, shingle_words))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key")).alias("smallest")
    distinct = signed.groupBy("fingerprint").agg(smallest)
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "smallest"))
    groups = rooted.groupBy("root").agg(F.min("smallest").alias("first"))
    named = rooted.join(groups, "root").select("fingerprint", F.col("first.doc_id").alias("component_id"),
                                               F.col("first.key").alias("representative"))
    return signed.join(named, "fingerprint").select("key", "doc_id", "fingerprint", "component_id", "representative")


def drop_near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    A row without an id stays only if no row of its group has one. Of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, radius, shingle_words)
    kept = groups.filter("key = representative").select("key").distinct()
    return packed(docs).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, fingerprint`` (hex), ``component_id``."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
