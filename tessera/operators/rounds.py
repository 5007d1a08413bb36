"""Computations that follow links for many rounds, over pages and links held as arrays.

In a round every page may tell its targets a value, and every page merges what it hears (sum, smallest or
largest). Names would make each round slow, so pages are numbered once: a page has a ``block``, by hash, and a
place ``at`` in it. A block's links are NumPy arrays on one key of an RDD. A round is one shuffle, which carries a
value per block and page that is told something, merged before it is sent. Many rounds form one Spark job; their
values are checkpointed between jobs, so lineage stays short.

A block with very many links, such as those of a hub, has several parts on keys of their own. Each part keeps the
values of the whole block, hears the same and so stays equal to the others, but follows only its own links.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, ensure_checkpoint_dir

PAGES_PER_SQUARED_BLOCK = 20_000
PAGES_PER_BLOCK = 2_000_000
LINKS_PER_PART = 10_000_000
ROUNDS_PER_JOB = 10
LINKS, STATE = -2, -1  # stand for the sender where a part's links, or its own values, are passed on

Values = dict[str, np.ndarray]


@dataclass
class Rule:
    """What happens in a round.

    ``tell`` gives one value per page of a block, ``nothing`` for a page that is silent. A target hears the values
    merged by ``merge``, each times the link's weight if ``weighted``. ``hear`` returns the block's new values and
    numbers on the round, which are reported.
    """

    tell: Callable[[Values], np.ndarray]
    hear: Callable[[Values, np.ndarray], tuple[Values, tuple[float, ...]]]
    merge: np.ufunc
    nothing: float
    weighted: bool = False


def block_count(n_pages: int) -> int:
    """Blocks for ``n_pages``: few, as a page hears once from every block, but none too large for a task."""
    return max(1, math.ceil(math.sqrt(n_pages / PAGES_PER_SQUARED_BLOCK)), math.ceil(n_pages / PAGES_PER_BLOCK))


def _packed_links(key: tuple, links: pa.Table) -> pa.Table:
    """One row per block that the part's links lead to, its links in the order of their targets."""
    to, at, source, weight = (links[c].to_numpy() for c in ("to", "to_at", "at", "weight"))
    order = np.lexsort((source, at, to))
    to, at, source, weight = to[order], at[order], source[order], weight[order]
    rows = []
    for block in np.unique(to):
        a, b = np.searchsorted(to, [block, block + 1])
        targets, starts = np.unique(at[a:b], return_index=True)
        rows.append({"key": key[0].as_py(), "to": int(block), "targets": targets.astype("i4").tobytes(), "starts": starts.astype("i8").tobytes(),
                     "sources": source[a:b].astype("i4").tobytes(), "weights": weight[a:b].astype("f8").tobytes()})
    return pa.Table.from_pylist(rows, PACKED)


PACKED = pa.schema([("key", pa.int32()), ("to", pa.int32()), ("targets", pa.binary()), ("starts", pa.binary()),
                    ("sources", pa.binary()), ("weights", pa.binary())])


def _saved(values: RDD) -> RDD:
    """``values``, written to the checkpoint folder and kept in memory only until then."""
    values.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    values.count()
    return values.unpersist()


class LinkBlocks:
    """Numbered pages, and links between them for many rounds.

    ``links`` has ``src, dst, weight``; ``nodes`` (node) are all pages, with repeats or not. Numbered links are stored
    under ``path``. ``backward`` turns the links round for rules that follow them in reverse.
    """

    def __init__(self, links: DataFrame, nodes: DataFrame, path: str, both_ways: bool = False):
        spark = nodes.sparkSession
        ensure_checkpoint_dir(spark)
        nodes = cut_lineage(nodes.select("node").distinct())
        number = F.monotonically_increasing_id()
        pages = nodes.repartition(block_count(nodes.count()), "node").select("node", number.alias("id"))
        self.pages = cut_lineage(pages).select("node", F.shiftright("id", 33).cast("int").alias("block"),
                                               F.col("id").bitwiseAND((1 << 33) - 1).cast("int").alias("at"))
        counts = {r["block"]: r["count"] for r in self.pages.groupBy("block").count().collect()}
        self.sizes = [counts.get(b, 0) for b in range(max(counts, default=0) + 1)]
        (links.join(self.pages.select(F.col("node").alias("src"), "block", "at"), "src")
         .join(self.pages.select(F.col("node").alias("dst"), F.col("block").alias("to"), F.col("at").alias("to_at")), "dst")
         .select("block", "at", "to", "to_at", F.col("weight").cast("double").alias("weight")).write.parquet(path))
        numbered = spark.read.parquet(path)
        turned = numbered.select(F.col("to").alias("block"), F.col("to_at").alias("at"), F.col("block").alias("to"), F.col("at").alias("to_at"), "weight")
        self.forward = Links(numbered, self.sizes)
        self.backward = Links(turned, self.sizes) if both_ways else None

    def release(self) -> None:
        """Free the memory that holds the links, once all rounds are done."""
        for links in filter(None, (self.forward, self.backward)):
            links.arrays.unpersist()

    def labels(self) -> RDD:
        """``(block, values)`` with a number of its own for every page, as ``own``."""
        n = len(self.sizes)
        blocks = self.pages.sparkSession.sparkContext.parallelize(list(enumerate(self.sizes)), max(1, n))
        return blocks.map(lambda kv: (kv[0], {"own": np.arange(kv[1], dtype="i8") * n + kv[0]}))

    def values(self, table: DataFrame, **defaults: float | int | bool) -> RDD:
        """``(block, values)`` with an array per column named in ``defaults``, from ``table`` (node and those columns)."""
        names, sizes = list(defaults), self.sizes
        kinds = {n: np.asarray(d).dtype for n, d in defaults.items()}

        def packed(key: tuple, rows: pa.Table) -> pa.Table:
            block, at, row = key[0].as_py(), rows["at"].to_numpy(), {}
            for name in names:
                row[name] = np.full(sizes[block], defaults[name], kinds[name])
                row[name][at] = rows[name].to_numpy()
            return pa.table({"block": pa.array([block], pa.int32()), **{n: [v.tobytes()] for n, v in row.items()}})

        known = self.pages.join(table.select("node", *names), "node", "left").select(
            "block", "at", *(F.coalesce(n, F.lit(defaults[n])).alias(n) for n in names))
        found = known.groupBy("block").applyInArrow(packed, "block int, " + ", ".join(f"{n} binary" for n in names))
        return found.rdd.map(lambda r: (r["block"], {n: np.frombuffer(r[n], kinds[n]) for n in names}))

    def table(self, values: RDD, **columns: str) -> DataFrame:
        """``node`` and the named value ``columns`` (name and SQL type) of every page."""
        schema = "block int, at int, " + ", ".join(f"{n} {t}" for n, t in columns.items())
        names = list(columns)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    found = [np.frombuffer(row[n], row[f"{n}_kind"]) for n in names]
                    at = np.arange(len(found[0]), dtype="i4")
                    for a in range(0, len(at), 100_000):
                        part = slice(a, a + 100_000)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at[part]), row["block"], "i4")), pa.array(at[part]),
                                                          *(pa.array(v[part]) for v in found)], ["block", "at", *names])

        packed = values.map(lambda kv: (kv[0], *(x for n in names for x in (bytearray(kv[1][n].tobytes()), kv[1][n].dtype.str))))
        spark = self.pages.sparkSession
        arrays = spark.createDataFrame(packed, "block int, " + ", ".join(f"{n} binary, {n}_kind string" for n in names))
        return self.pages.join(arrays.mapInArrow(rows, schema), ["block", "at"]).select("node", *names)


class Links:
    """The links of all blocks in one direction, each part on its own key."""

    def __init__(self, numbered: DataFrame, sizes: list[int]):
        counts = {r["block"]: r["count"] for r in numbered.groupBy("block").count().collect()}
        parts = [max(1, math.ceil(counts.get(b, 0) / LINKS_PER_PART)) for b in range(len(sizes))]
        self.sizes, self.first = sizes, [0, *accumulate(parts)]
        self.n_keys = self.first[-1]
        of_block = [F.array(*map(F.lit, numbers))[F.col("block")] for numbers in (self.first, parts)]
        key = of_block[0] + F.pmod(F.hash("to", "to_at"), of_block[1])
        packed = numbered.withColumn("key", key.cast("int")).groupBy("key").applyInArrow(
            _packed_links, "key int, to int, targets binary, starts binary, sources binary, weights binary")
        self.arrays = packed.rdd.map(lambda r: (r["key"], (LINKS, r["to"], *(np.frombuffer(r[n], k) for n, k in (
            ("targets", "i4"), ("starts", "i8"), ("sources", "i4"), ("weights", "f8")))))).partitionBy(self.n_keys).persist(StorageLevel.MEMORY_AND_DISK)

    def _round(self, inbox: RDD, rule: Rule, hears: bool = True) -> RDD:
        first, sizes = self.first, self.sizes

        def act(item: tuple) -> Iterator[tuple]:
            key, letters = item
            letters = sorted(letters, key=lambda letter: letter[0])  # sums must not depend on the order of arrival
            n_links = sum(letter[0] == LINKS for letter in letters)
            links, (_, values, log), letters = letters[:n_links], letters[n_links], letters[n_links + 1:]
            block = bisect_right(first, key) - 1
            if hears:
                heard = None
                for _, told, news in letters:
                    if heard is None:
                        heard = np.full(sizes[block], rule.nothing, news.dtype)
                    at = np.flatnonzero(np.unpackbits(told, count=sizes[block]))
                    heard[at] = rule.merge(heard[at], news)
                if heard is None:
                    heard = np.full(sizes[block], rule.nothing)
                values, numbers = rule.hear(values, heard)
                log = [*log, numbers]
            yield key, (STATE, values, log)
            says = rule.tell(values)
            if (says == rule.nothing).all():
                return
            for _, to, targets, starts, sources, weights in links:
                news = rule.merge.reduceat(says[sources] * weights if rule.weighted else says[sources], starts)
                some = news != rule.nothing
                if some.any():
                    told = np.zeros(sizes[to], bool)
                    told[targets[some]] = True
                    for other in range(first[to], first[to + 1]):
                        yield other, (key, np.packbits(told), news[some])

        return self.arrays.union(inbox).groupByKey(self.n_keys).flatMap(act).partitionBy(self.n_keys)

    def run(self, values: RDD, rule: Rule, done: Callable[[list[tuple[float, ...]]], bool], limit: int | None = None,
            exact: bool = False, rounds_per_job: int = ROUNDS_PER_JOB) -> tuple[RDD, int]:
        """Follow ``rule`` from ``values`` until ``done`` holds for a round's reports (one per block), or for ``limit`` rounds.

        Returns the values and the number of that round. Rounds run several to a job; if those after the last one
        would still change values, ``exact`` goes back to it.
        """
        first = self.first
        start = values.flatMap(lambda kv: [(key, (STATE, kv[1], [])) for key in range(first[kv[0]], first[kv[0] + 1])])
        inbox, n_done = self._round(start.partitionBy(self.n_keys), rule, hears=False), 0
        while True:
            n = rounds_per_job if limit is None else min(rounds_per_job, limit - n_done)
            after = inbox
            for _ in range(n):
                after = self._round(after, rule)
            logs = _saved(after).filter(lambda kv: kv[1][0] == STATE and kv[0] in first).map(lambda kv: kv[1][2][-n:]).collect()
            ended = next((i for i, reports in enumerate(zip(*logs), start=1) if done(list(reports))), None)
            if ended or n_done + n == limit:
                if exact and ended and ended < n:
                    after = inbox
                    for _ in range(ended):
                        after = self._round(after, rule)
                    after = _saved(after)
                return self._values(after), n_done + (ended or n)
            inbox, n_done = after, n_done + n

    def _values(self, inbox: RDD) -> RDD:
        first = self.first
        return inbox.filter(lambda kv: kv[1][0] == STATE and kv[0] in first).map(lambda kv: (bisect_right(first, kv[0]) - 1, kv[1][1]))
