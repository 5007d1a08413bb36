"""Source divergence audit: how differently the sources of a language use its terms.

1. Tasks count terms before the shuffle; a language keeps the terms that enough of its documents hold.
2. A source's smoothed share of a term depends on its count alone, so all terms that it lacks have
   one share. The distance of two sources starts as if both lacked every term.
3. One correction is due where one source of a pair has a term, another where both have it. For the
   second, the kept terms are the rows of a frequent-pattern tree: the shares of the sources that
   have the term, in the order of the sources. Terms with equal beginnings share a path, and each node
   adds its corrections once per ancestor, times the terms that pass through it.

Spark sorts the rows over all tasks. A task only holds the path that is open, because rows that share a
path follow each other; a node that is cut between two tasks is added in two parts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts
from tessera.runtime import cut_lineage
from tessera.sources.tables import read_table

LEAST_DOCS = 30
SMOOTHING = 5  # added to every count
SCALE = 1_000_000_000  # shares are whole numbers of this part
TOP_TERMS = 50
TERMS_AT_ONCE = 400_000  # counted in a task before they are passed on
CORRECTIONS_AT_ONCE = 1 << 20
#: Letters and bytes above ASCII make terms, A-Z in lower case; all else separates them.
FOLDED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs`` of a task's documents; each group also has a row with an empty term."""
    n: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in n.items():
            terms = [b"", *found]
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                       pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(docs[lang, source].__getitem__, found)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
        n.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), byte_texts(batch)):
            terms = text.translate(FOLDED).split()
            n[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, n.values())) > TERMS_AT_ONCE:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang, term, n, sources``: each language's kept terms, with ``sources`` as (source, n) of those that have it.

    The empty term of a language lists all its sources.
    """
    text = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = text.mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint")
    # tasks have counted already, so one shuffle by term serves both groupings
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .filter((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``count`` of ``total`` occurrences, exact for any count."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, other, value``: what the terms that both have add to the distance of two sources.

    Rows are sorted (lang, path, terms). A path lists source, share, and share of the terms it lacks.
    """
    numbers: dict[tuple[str, str], int] = {}
    path: list[tuple[int, int, int]] = []  # open nodes: number of the source, share, share of lacking terms
    ending: list[int] = []  # terms whose rows end at each open node
    closed: list[np.ndarray] = []
    waiting = 0

    def close(depth: int) -> None:
        """Add the corrections of the open nodes from ``depth`` on, each with all nodes above it."""
        nonlocal waiting
        if len(path) > depth:
            source, share, lacking = np.array(path, np.int64).T
            through = np.cumsum(ending[:depth - 1 if depth else None:-1])[::-1]
            if depth:
                ending[depth - 1] += int(through[0])
            node, above = np.nonzero(np.arange(depth, len(path))[:, None] > np.arange(len(path)))
            times, node = through[node], node + depth
            value = (abs(share[node] - share[above]) - abs(share[node] - lacking[above])
                     - abs(lacking[node] - share[above]) + abs(lacking[node] - lacking[above])) * times
            closed.append(np.stack([source[node], source[above], value]))
            waiting += len(value)
            del path[depth:], ending[depth:]

    def added() -> Iterator[pa.RecordBatch]:
        nonlocal waiting
        if waiting:
            source, other, value = np.concatenate(closed, axis=1)
            order = np.lexsort((other, source))
            source, other, value = source[order], other[order], value[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(source) != 0) | (np.diff(other) != 0)]))
            names = list(numbers)
            pairs = [(*names[s], names[o][1]) for s, o in zip(source[first].tolist(), other[first].tolist())]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in zip(*pairs)), pa.array(np.add.reduceat(value, first))],
                                             names=["lang", "source", "other", "value"])
        closed.clear()
        waiting = 0

    for batch in batches:
        for lang, steps, terms in zip(*(batch.column(c).to_pylist() for c in ("lang", "path", "terms"))):
            steps = [(numbers.setdefault((lang, s["source"]), len(numbers)), s["share"], s["lacking"]) for s in steps]
            same = 0
            while same < min(len(path), len(steps)) and path[same] == steps[same]:
                same += 1
            close(same)
            path += steps[same:]
            ending += [0] * (len(path) - same)
            ending[-1] += terms
            if waiting > CORRECTIONS_AT_ONCE:
                yield from added()
    close(0)
    yield from added()


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: distances between sources, and what each source overuses.

    Part ``pair`` has each other source of the language as ``item`` and the summed difference of their shares
    as ``value``. Part ``term`` has the ``top_terms`` terms whose share in the source exceeds that in the
    language most, by that excess. Ranks fall with the value, ties in the order of the items.

    Null texts, languages and sources count as empty ones. Repeated rows count as often as they occur.
    Sources without kept terms have distances too; a language's only source has none. An empty table
    gives no rows. All arithmetic is in whole numbers.
    """
    counts = cut_lineage(term_counts(docs, least_docs))
    used = counts.filter("term <> ''").select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    totals = counts.filter("term <> ''").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.filter("term = ''").select("lang", F.inline("sources")).drop("n").join(totals, "lang", "left")
              .join(sizes, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"]))
    groups = cut_lineage(groups.withColumn("lacking", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)))
    shares = (used.join(groups, ["lang", "source"])
              .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
              .withColumn("excess", F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))))

    other = groups.select("lang", F.col("source").alias("other"), F.col("lacking").alias("other_lacking"))
    both_lack = F.abs(F.col("lacking") - F.col("other_lacking"))
    neither = (groups.join(other, "lang").filter("source <> other")
               .select("lang", "source", "other", (F.col("terms") * both_lack).alias("value")))
    one = (shares.groupBy("lang", "source", "share", "lacking").agg(F.count(F.lit(1)).alias("times"))
           .join(other, "lang").filter("source <> other")
           .groupBy("lang", "source", "other").agg(F.sum(F.col("times") * (F.abs(F.col("share") - F.col("other_lacking")) - both_lack)).alias("value")))
    rows = (shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "lacking"))).alias("path"))
            .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")))
    both = (rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_corrections, "lang string, source string, other string, value bigint"))
    one_way = one.union(both)
    pairs = (neither.union(one_way).union(one_way.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
             .groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.filter("excess > 0").select("lang", "source", F.col("term").alias("item"), F.col("excess").alias("value"))
    ranked = [part.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
              for name, part in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of each language, over all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
