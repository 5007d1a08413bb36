"""Page ranks that are kept up to date as links are added.

The rank that endless rounds of ``tessera.operators.graph.rank_step`` lead to solves

    rank(v) = 0.15 + 0.85 * sum of rank(u) / out_degree(u) over the links from ranked pages u to v,

and has a value for every page that a circle of links leads to. A stored table holds, per page, its
``rank`` and its ``residual``: by how much the right side exceeds the left. New links change the
residual only where their source pages link to, and bring ranks to pages that had none. From there
residuals are pushed: a page with a large one adds it to its rank and passes 0.85 of it on along its
links. Pages that no new link leads to are never touched.

Pushing ends once no residual exceeds ``precision * 0.15``. As ranks are what residuals of 0.15 on
every page would add up to, no rank is then off by more than that share of itself. Residuals that are left are
stored, so errors don't add up over many updates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import contributions
from tessera.operators.rounds import LinkBlocks, Rule, Values

PRECISION = 5e-6
RANKS = "node string, rank double, residual double"


def _quiet(blocks: list[tuple[float, ...]]) -> bool:
    return all(changed == 0 for changed, in blocks)


def _reach(values: Values, heard: np.ndarray) -> tuple[Values, tuple[float, ...]]:
    news = (heard > 0) & ~values["ranked"] & ~values["entering"]
    return values | {"entering": values["entering"] | news, "news": news}, (int(news.sum()),)


def _stay(values: Values, heard: np.ndarray) -> tuple[Values, tuple[float, ...]]:
    stays = values["entering"] & (heard > 0)
    return values | {"entering": stays}, (int((stays != values["entering"]).sum()),)


# Pages without a rank can only get one if a page with new links leads to them, past no ranked page. Of those, pages
# without a link from a ranked or remaining page are dropped until none is left to drop.
REACH = Rule(lambda v: v["news"].astype("i8"), _reach, np.maximum, nothing=0)
STAY = Rule(lambda v: (v["ranked"] | v["entering"]).astype("i8"), _stay, np.maximum, nothing=0)


def _push(limit: float, damping: float) -> Rule:
    """Residuals above ``limit`` are added to the rank and passed on along the links."""
    def moving(values: Values) -> np.ndarray:
        return np.where(np.abs(values["residual"]) > limit, values["residual"], 0.0)

    def hear(values: Values, heard: np.ndarray) -> tuple[Values, tuple[float, ...]]:
        moved = moving(values)
        values = values | {"rank": values["rank"] + moved, "residual": values["residual"] - moved + damping * heard}
        return values, (int(np.count_nonzero(moving(values))),)

    return Rule(moving, hear, np.add, nothing=0.0, weighted=True)


def updated_ranks(ranks: DataFrame, old_edges: DataFrame, edges: DataFrame, grown: DataFrame, work_dir: str,
                  precision: float = PRECISION, damping: float = 0.85) -> DataFrame:
    """``node, rank, residual`` after links were added, from the same table before.

    ``old_edges`` and ``edges`` (src, dst, out_degree) are the links before and after, ``grown``
    (node) the pages that got new ones. With empty ``ranks`` and ``old_edges`` and all pages grown, this
    is a first ranking. Links are stored under ``work_dir``.
    """
    edges.write.parquet(f"{work_dir}/links")
    edges = edges.sparkSession.read.parquet(f"{work_dir}/links")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).union(ranks.select("node"))
    pages = LinkBlocks(edges.select("src", "dst", (1 / F.col("out_degree")).alias("weight")), nodes, f"{work_dir}/numbered-links")
    known = ranks.join(grown, "node", "left_semi").select("node", "rank")

    def row(table: DataFrame, rank=0.0, residual=0.0, ranked=False, news=False) -> DataFrame:
        columns = {"rank": rank, "residual": residual, "ranked": ranked, "news": news}
        return table.select("node", *((F.lit(c) if isinstance(c, (bool, float)) else c).alias(n) for n, c in columns.items()))

    def passed_on(table: DataFrame, factor: float) -> DataFrame:
        return row(contributions(table, known).withColumnRenamed("dst", "node"), residual=F.col("contribution") * factor)

    rows = (row(ranks, F.col("rank"), F.col("residual"), ranked=True).union(row(grown, news=True))
            .union(passed_on(edges, damping)).union(passed_on(old_edges, -damping)))
    start = rows.groupBy("node").agg(F.sum("rank").alias("rank"), F.sum("residual").alias("residual"),
                                     F.max("ranked").alias("ranked"), F.max("news").alias("news"))
    values = pages.values(start, rank=0.0, residual=0.0, ranked=False, news=False)
    values, _ = pages.forward.run(values.mapValues(lambda v: v | {"entering": np.zeros(len(v["rank"]), bool)}), REACH, _quiet)
    values, _ = pages.forward.run(values, STAY, _quiet)
    values = values.mapValues(lambda v: {"rank": v["rank"], "residual": v["residual"] + np.where(v["entering"], 1.0 - damping, 0.0),
                                         "ranked": v["ranked"] | v["entering"]})
    values, _ = pages.forward.run(values, _push(precision * (1.0 - damping), damping), _quiet)
    pages.release()
    return pages.table(values, rank="double", residual="double", ranked="boolean").filter("ranked").drop("ranked")
