"""Strongly connected groups of a directed graph: pages that can all reach each other along links.

Every pass finds at least one whole group in each separate part of the graph that still has one:

1. Pages that no circle leads to, or that lead to none, can't be in a circle and leave the graph.
2. Forward: every page learns the smallest number of a page that leads to it.
3. Backward: from each page that learned its own number, links are followed in reverse among the pages that
   learned it. Those reached are its group; they leave the graph.

Each step runs in rounds over numbered pages (``tessera.operators.rounds``), and only pages whose knowledge changed send
it on. The rounds grow with the longest way that knowledge travels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.rounds import LinkBlocks, Rule, Values
from tessera.runtime import cut_lineage, new_dir

NO_PAGE = np.iinfo("i8").max
ROUNDS_PER_JOB = 5


def _left(values: Values, heard: np.ndarray) -> tuple[Values, tuple[float, ...]]:
    stays = values["left"] & (heard > 0)
    return values | {"left": stays}, (int((stays != values["left"]).sum()),)


def _learn(values: Values, heard: np.ndarray) -> tuple[Values, tuple[float, ...]]:
    news = values["left"] & (heard < values["first"])
    return values | {"first": np.where(news, heard, values["first"]), "news": news}, (int(news.sum()),)


def _lead_back(values: Values, heard: np.ndarray) -> tuple[Values, tuple[float, ...]]:
    news = values["left"] & ~values["reached"] & (heard == values["first"])
    return values | {"reached": values["reached"] | news, "news": news}, (int(news.sum()),)


STAY = Rule(lambda v: v["left"].astype("i8"), _left, np.maximum, nothing=0)
FORWARD = Rule(lambda v: np.where(v["news"], v["first"], NO_PAGE), _learn, np.minimum, nothing=NO_PAGE)
# A page's first is never larger than that of a page it links from, so the largest heard decides.
BACKWARD = Rule(lambda v: np.where(v["news"], v["first"], -1), _lead_back, np.maximum, nothing=-1)


def _quiet(blocks: list[tuple[float, ...]]) -> bool:
    return all(changed == 0 for changed, in blocks)


def _found(values: Values) -> Values:
    return values | {"group": np.where(values["reached"], values["first"], values["group"]), "left": values["left"] & ~values["reached"]}


def _starts(values: Values) -> Values:
    starts = values["left"] & (values["first"] == values["own"])
    return values | {"reached": starts, "news": starts}


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, first`` for every page in a group of two or more; ``first`` is the smallest page of the group.

    ``links`` has ``src`` and ``dst``. Repeated links, links of a page to itself and links with a null end add nothing.
    """
    links = links.select("src", "dst", F.lit(1.0).alias("weight")).filter("src <> dst")
    pages = LinkBlocks(links, links.select(F.explode(F.array("src", "dst")).alias("node")), new_dir(links.sparkSession, "link-circles"), both_ways=True)

    def follow(values, ways, rule):
        return ways.run(values, rule, _quiet, rounds_per_job=ROUNDS_PER_JOB)[0]

    values = pages.labels().mapValues(lambda v: v | {"left": np.ones(len(v["own"]), bool), "group": np.full(len(v["own"]), -1)})
    while True:
        values = follow(follow(values, pages.forward, STAY), pages.backward, STAY)
        if not values.filter(lambda kv: kv[1]["left"].any()).take(1):
            break
        values = follow(values.mapValues(lambda v: v | {"first": v["own"], "news": v["left"]}), pages.forward, FORWARD)
        values = follow(values.mapValues(_starts), pages.backward, BACKWARD).mapValues(_found)
    pages.release()
    groups = cut_lineage(pages.table(values, group="bigint").filter("group >= 0"))
    names = groups.groupBy("group").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return groups.join(names, "group").select("node", "first")
