"""Bring conversations into a legal turn order at the least cost and render them for chat training.

Legal conversations have an optional system turn, then user and assistant turns in alternation,
ending with the assistant. A turn that doesn't fit is merged into the one before it, given another
role, or preceded by empty turns; dynamic programming over the automaton of legal turns finds the
cheapest choice for the whole conversation.

No task has to hold a conversation. Turns are range-partitioned in order, so a long conversation
lies in several segments. For every segment the program gives the least cost from each state that
may be reached before it to each state after it. Those small tables, chained per conversation, fix
the states between segments, and every segment then renders its own turns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.runtime import new_dir
from tessera.sources.tables import read_table

MERGE, RELABEL, INSERT = 1, 2, 3
START = "start"
STATES = (START, "system", "user", "assistant")
#: Turns that may follow each state.
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
#: Names under which the roles occur.
ROLES = {"system": "system", "developer": "system", "user": "user", "human": "user", "prompter": "user",
         "assistant": "assistant", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
ROWS_AT_ONCE = 500
OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"


def _bridge(state: str, role: str) -> tuple[str, ...] | None:
    """The fewest turns to insert between a state and a role; None if nothing leads there."""
    reached = {state: ()}
    frontier = [state]
    for at in frontier:
        for following in NEXT[at]:
            if following == role:
                return reached[at]
            if following not in reached:
                reached[following] = reached[at] + (following,)
                frontier.append(following)
    return None


BRIDGES = {(s, r): _bridge(s, r) for s in STATES for r in STATES[1:]}
#: Turns to insert so that a conversation may end in a state.
ENDINGS = {START: (), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}


def _steps(role: str | None) -> list[tuple[str, str, int]]:
    """(state, next state, cost) of all ways to take a turn of this role."""
    known = ROLES.get((role or "").strip().lower())
    steps = []
    for state in STATES:
        for chosen in STATES[1:]:
            bridge = BRIDGES[state, chosen]
            if chosen == state:
                cost = MERGE
            elif bridge is None:
                continue
            else:
                cost = INSERT * len(bridge)
            steps.append((state, chosen, cost + RELABEL * (chosen != known)))
    return steps


def least_costs(roles: list[str | None], entry: str) -> tuple[dict[str, int], list[dict[str, str]]]:
    """Least cost to every state after the turns, and for each turn the state before it on that way."""
    costs, ways = {entry: 0}, []
    for role in roles:
        following: dict[str, tuple[int, int, str]] = {}
        for state, chosen, step in _steps(role):
            if state in costs:
                offer = (costs[state] + step, STATES.index(state), state)
                following[chosen] = min(following.get(chosen, offer), offer)
        costs = {s: c for s, (c, _, _) in following.items()}
        ways.append({s: before for s, (_, _, before) in following.items()})
    return costs, ways


def render(turns: list, entry: str, leave: str, last: bool) -> Iterator[tuple[int | None, str, str, str, str]]:
    """(turn, role, text, repair, rendered) of a segment's turns between two states.

    The rendered pieces of a conversation, joined in order, are the formatted conversation: a piece
    that opens a turn first closes the one before it.
    """
    _, ways = least_costs([t["role"] for t in turns], entry)
    states = [leave]
    for way in reversed(ways):
        states.append(way[states[-1]])
    states.reverse()

    def opened(before: str, role: str, text: str) -> str:
        return (CLOSE if before != START else "") + OPEN.format(role=role) + text

    def inserted(before: str, roles: tuple[str, ...]) -> Iterator[tuple[int | None, str, str, str, str]]:
        for role in roles:
            yield None, role, "", "inserted", opened(before, role, "")
            before = role

    for turn, before, role in zip(turns, states, states[1:]):
        text = turn["text"] or ""
        same = ROLES.get((turn["role"] or "").strip().lower()) == role
        if before == role:
            yield turn["turn"], role, text, "merged" if same else "merged and relabelled", "\n" + text
            continue
        bridge = BRIDGES[before, role]
        yield from inserted(before, bridge)
        yield turn["turn"], role, text, "kept" if same else "relabelled", opened(bridge[-1] if bridge else before, role, text)
    if last:
        yield from inserted(leave, ENDINGS[leave])
        if turns:
            yield None, "", "", "closed", CLOSE


def _rows(batches: Iterator[pa.RecordBatch], convert: Callable[[dict], Iterator[dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE).to_pylist()
            yield pa.RecordBatch.from_pylist([made for row in rows for made in convert(row)], schema=schema)


def _segment_costs(row: dict) -> Iterator[dict]:
    """From each state (in order) the costs to each state, -1 if out of reach."""
    tables = [least_costs(row["roles"], entry)[0] for entry in STATES]
    yield {"conv": row["conv"], "seg": row["seg"], "costs": [t.get(s, -1) for t in tables for s in STATES]}


def _chain(row: dict) -> Iterator[dict]:
    """The states around each segment on the cheapest way through the whole conversation."""
    best, ways = {0: 0}, []
    for segment in row["segments"]:
        offers: dict[int, tuple[int, int]] = {}
        for before, cost in best.items():
            for after in range(len(STATES)):
                step = segment["costs"][before * len(STATES) + after]
                if step >= 0:
                    offers[after] = min(offers.get(after, (cost + step, before)), (cost + step, before))
        best = {after: cost for after, (cost, _) in offers.items()}
        ways.append({after: before for after, (_, before) in offers.items()})
    leave = min(best, key=lambda state: (best[state] + INSERT * len(ENDINGS[STATES[state]]), state))
    last = True
    for segment, way in zip(reversed(row["segments"]), reversed(ways)):
        entry = way[leave]
        yield {"conv": row["conv"], "seg": segment["seg"], "entry": STATES[entry], "leave": STATES[leave], "last": last}
        leave, last = entry, False


def _rendered(row: dict) -> Iterator[dict]:
    pieces = render(row["turns"], row["entry"], row["leave"], row["last"])
    for i, (turn, role, text, repair, rendered) in enumerate(pieces):
        yield {"conv": row["conv"], "position": (row["seg"] << 33) + i, "turn": turn, "role": role, "text": text, "repair": repair, "rendered": rendered}


def _mapped(df: DataFrame, convert: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    return df.mapInArrow(lambda batches: _rows(batches, convert, arrow), schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, position, turn, role, text, repair, rendered``: the repaired turns of every conversation.

    ``turns`` has ``conv_id, turn, role, text``. Turns stand in order of ``turn``, nulls first, ties
    by role and text. Within a conversation ``position`` rises, and its ``rendered`` pieces joined
    in that order are the formatted text. ``repair`` says what was done to a turn; inserted turns
    have no number, and a last piece, ``closed``, ends the last turn. Null and empty texts give
    empty turns; unknown and null roles get the role that fits best. Turns without a conv_id form
    one conversation, repeated rows are turns of their own, and other columns aren't read.
    """
    spark = turns.sparkSession
    path = new_dir(spark, "chat-turns")
    order = ["conv", "turn", "role", "text"]
    (turns.select(F.col("conv_id").cast("bigint").alias("conv"), F.col("turn").cast("bigint").alias("turn"), "role", "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("seg", F.spark_partition_id().cast("bigint"))
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)

    def segments(*fields: str) -> DataFrame:
        return stored.groupBy("conv", "seg").agg(F.sort_array(F.collect_list(F.struct("place", *fields))).alias("turns"))

    costs = _mapped(segments("role").select("conv", "seg", F.col("turns.role").alias("roles")), _segment_costs,
                    "conv bigint, seg bigint, costs array<int>")
    chained = costs.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("seg", "costs"))).alias("segments"))
    states = _mapped(chained, _chain, "conv bigint, seg bigint, entry string, leave string, last boolean")
    whole = segments("turn", "role", "text").alias("t").join(
        states.alias("s"), F.col("t.conv").eqNullSafe(F.col("s.conv")) & (F.col("t.seg") == F.col("s.seg")))
    pieces = _mapped(whole.select("t.conv", "t.seg", "turns", "entry", "leave", "last"), _rendered,
                     "conv bigint, position bigint, turn bigint, role string, text string, repair string, rendered string")
    return pieces.withColumnRenamed("conv", "conv_id")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored conversations, repaired and rendered turn by turn."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
