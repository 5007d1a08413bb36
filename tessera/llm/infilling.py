"""Fill-in-the-middle rows: texts cut in three at token boundaries, with the middle moved to the end.

A token is a run of the letters A-Z and a-z, or any other single character. The character offsets of
all token boundaries form a learned index: straight lines predict the offset of a boundary from its
rank to within a fixed error, and one byte per boundary stores what the line misses. A cut is
predicted and then corrected, so it is exact, and the index takes an eighth of the plain offsets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import sized_batches
from tessera.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
REARRANGED_PERCENT = 90  # of the texts; the others stay plain
SUFFIX_FIRST_PERCENT = 20  # of the rearranged texts
MAX_ERROR = 126  # characters between a line and a boundary; with rounding it fits a signed byte
FIRST_REACH = 64  # boundaries tried at once when a line starts; doubled while they fit
CHARS_AT_ONCE = 1 << 20
BATCH_BYTES = 16 << 20


class BoundaryIndex:
    """Character offsets of token boundaries by rank, as lines and one-byte residuals."""

    def __init__(self, offsets: np.ndarray):
        firsts, slopes, at = [], [], 0
        while at < len(offsets):
            end, slope = _longest_line(offsets, at)
            firsts.append(at)
            slopes.append(slope)
            at = end
        self.first = np.array(firsts, np.int64)
        self.slope = np.array(slopes, np.float64)
        self.base = offsets[self.first]
        line = np.repeat(np.arange(len(firsts)), np.diff(self.first, append=len(offsets)))
        self.residual = (offsets - self._predicted(line, np.arange(len(offsets)))).astype(np.int8)

    def _predicted(self, line, rank):
        return self.base[line] + np.rint(self.slope[line] * (rank - self.first[line])).astype(np.int64)

    def __len__(self) -> int:
        return len(self.residual)

    def __getitem__(self, rank: int) -> int:
        """The exact offset of boundary ``rank``."""
        line = int(np.searchsorted(self.first, rank, "right")) - 1
        return int(self._predicted(line, rank)) + int(self.residual[rank])


def _longest_line(offsets: np.ndarray, at: int) -> tuple[int, float]:
    """Where a line from boundary ``at`` must end to stay within the error, and its slope.

    Each boundary allows a range of slopes; the line ends before the first one that leaves no slope.
    """
    low, high, end, reach = 0.0, np.inf, at + 1, FIRST_REACH
    while end < len(offsets):
        rise = offsets[end:end + reach] - offsets[at]
        run = np.arange(end - at, end - at + len(rise))
        lows = np.maximum(low, np.maximum.accumulate((rise - MAX_ERROR) / run))
        highs = np.minimum(high, np.minimum.accumulate((rise + MAX_ERROR) / run))
        fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(rise)
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        end += fits
        if fits < len(rise):
            break
        reach *= 2
    return end, (low + high) / 2 if end > at + 1 else 0.0


def token_boundaries(text: str) -> np.ndarray:
    """Offsets in code points where tokens start, and the end of the text."""
    found, after_letter = [], False
    for start in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[start:start + CHARS_AT_ONCE].encode("utf-32-le"), np.uint32)
        letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
        inside = letter & np.concatenate([[after_letter], letter[:-1]])
        found.append(np.flatnonzero(~inside) + start)
        after_letter = letter[-1]
    return np.concatenate([*found, [len(text)]]).astype(np.int64)


def rearrange(text: str, draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, length of prefix and middle in characters, and the rearranged text.

    ``draws`` are four random numbers: two cuts, whether to rearrange, and which form. The forms are
    ``plain`` (unchanged), ``psm`` (prefix, suffix, middle) and ``spm`` (suffix, prefix, middle).
    Empty texts and texts that contain a marker stay plain.
    """
    index = BoundaryIndex(token_boundaries(text))
    first, second, whether, form = draws
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= REARRANGED_PERCENT:
        return len(index) - 1, "plain", None, None, text
    a, b = (index[rank] for rank in sorted((first % len(index), second % len(index))))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if form % 100 < SUFFIX_FIRST_PERCENT:
        return len(index) - 1, "spm", a, b - a, suffix + prefix + middle
    return len(index) - 1, "psm", a, b - a, prefix + suffix + middle


def original_text(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``. No marker can arise where a part meets a marker."""
    return (F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1"))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``row, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``row`` holds the columns other than ``text``. The draws come from ``seed`` and ``doc_id`` alone, so
    reruns agree and repeated rows are cut alike; rows without an id share one draw. Null texts
    count as empty. Texts are cut whole, however long; an empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, BATCH_BYTES):
            results = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                drawn = hashlib.sha256(key.encode()).digest()
                results.append(rearrange(text or "", tuple(int.from_bytes(drawn[i:i + 4], "big") for i in (0, 4, 8, 12))))
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*results) if results else [[]] * 5, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=["row", "n", "form", "prefix_chars", "middle_chars", "output"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row"), key.alias("key"), "text")
    return rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, "
                                "middle_chars bigint, output string")


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every document for infilling; digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
