"""Remove passages that occur more than once in a corpus, word for word.

Every window of ``window`` consecutive words gets a Rabin-Karp hash, all hashes are counted in
Spark, and overlapping repeated windows merge into maximal stretches of words, which are cut out.

The hashes of all windows are as large as the corpus itself, so they travel once and nearly bare:

* A task hashes a batch of documents and deals the hashes into buckets, in document order. Which
  document a hash belongs to is said once per document and bucket, and its place not at all.
* A window that repeats within the batch is settled there. Only one hash speaks for it outside, so
  a passage that fills half of the corpus sends one hash per batch and no bucket outgrows others.
* Each bucket counts its hashes and answers with one flag per hash, in the order in which they
  came, and only to documents that have a repeated window in it. Answers travel packed by home, a
  group of documents of bounded size.
* Joined to its text, a document repeats the dealing and so knows which window each flag is for.

A wrong cut needs two windows with equal 64-bit hashes: about one in 10^19 / (number of windows)
windows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, rolling_hashes, row_key, word_hashes
from tessera.sources.tables import read_table

WINDOW_WORDS = 35
WINDOWS_PER_BATCH = 1_000_000
CHARS_PER_BUCKET = 20_000_000
SETTLED = -1  # bucket number of the answers for windows that repeat within their batch
ANSWERS = pa.schema([("home", pa.int32()), ("slot", pa.int32()), ("owners", pa.binary()), ("counts", pa.binary()), ("flags", pa.binary())])


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """True for every hash that occurs more than once."""
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _ask(window: int, buckets: int, per_batch: int):
    """Rows for the buckets (``owners`` and ``counts`` say whose the first hashes are) and settled flags."""
    schema = pa.schema([("slot", pa.int32()), ("key", pa.int64()), ("owners", pa.binary()), ("counts", pa.binary()), ("data", pa.binary())])

    def deal(keys: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        hashes = np.concatenate(parts)
        ends = np.cumsum([len(p) for p in parts])
        settled = _repeated(hashes)
        for key, start, end in zip(keys, ends - [len(p) for p in parts], ends):
            if settled[start:end].any():
                rows.append((key % buckets, key, None, None, settled[start:end].tobytes()))
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), [len(p) for p in parts])[~settled]
        asked, spoken = hashes[~settled], np.unique(hashes[settled])
        slot, spoken_slot = _bucket(asked, buckets), _bucket(spoken, buckets)
        order, spoken_order = (np.argsort(s, kind="stable") for s in (slot, spoken_slot))
        asked, owner, slot = asked[order], owner[order], slot[order]
        spoken, spoken_slot = spoken[spoken_order], spoken_slot[spoken_order]
        keys = np.array(keys, np.int64)
        used = np.union1d(slot, spoken_slot)  # a corpus may have far more buckets than a batch has windows
        cuts = [np.searchsorted(s, used, side).tolist() for s in (slot, spoken_slot) for side in ("left", "right")]
        for b, start, end, spoken_start, spoken_end in zip(used.tolist(), *cuts):
            own, counts = np.unique(owner[start:end], return_counts=True)
            data = np.append(asked[start:end], spoken[spoken_start:spoken_end])
            rows.append((b, None, keys[own].tobytes(), counts.astype(np.int32).tobytes(), data.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), byte_texts(batch)):
                hashes = rolling_hashes(word_hashes(text.split()), window)
                if len(hashes):
                    keys.append(key)
                    parts.append(hashes)
                    held += len(hashes)
                if held >= per_batch:
                    yield deal(keys, parts)
                    keys, parts, held = [], [], 0
        if held:
            yield deal(keys, parts)

    return run


def _answer(buckets: int):
    """Count one bucket's hashes; answers for the documents with a repeated one, packed by their home."""

    def run(table: pa.Table) -> pa.Table:
        slot = table.column("slot")[0].as_py()
        asked = table.filter(pc.is_null(table.column("key")))
        made = [(key % buckets, SETTLED, np.int64(key).tobytes(), np.int32(len(data)).tobytes(), data)
                for key, data in zip(*(table.filter(pc.is_valid(table.column("key"))).column(c).to_pylist() for c in ("key", "data")))]
        if asked.num_rows:
            owners, counts, data = (np.frombuffer(b"".join(asked.column(c).to_pylist()), kind)
                                    for c, kind in (("owners", np.int64), ("counts", np.int32), ("data", np.uint64)))
            # behind the hashes with owners, each row may have some that speak for settled windows
            sizes = np.array([len(x) for x in asked.column("data").to_pylist()]) // 8
            owned = np.array([np.frombuffer(x, np.int32).sum() for x in asked.column("counts").to_pylist()], np.int64)
            has_owner = np.repeat(np.tile([True, False], len(sizes)), np.stack([owned, sizes - owned], axis=1).ravel())
            found = _repeated(data)[has_owner]
            ends = np.cumsum(counts)
            seen = np.append(0, np.cumsum(found))
            some = np.flatnonzero(seen[ends] > seen[ends - counts])
            home = owners[some] % buckets
            order = np.argsort(home, kind="stable")
            some, home = some[order], home[order]
            for part in np.split(np.arange(len(some)), np.flatnonzero(np.diff(home)) + 1):
                if len(part):
                    docs = some[part]
                    n = counts[docs]
                    places = np.arange(n.sum()) + np.repeat(ends[docs] - np.cumsum(n), n)
                    made.append((int(home[part[0]]), slot, owners[docs].tobytes(), n.tobytes(), found[places].tobytes()))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*made), ANSWERS)] if made else [pa.array([], f.type) for f in ANSWERS], schema=ANSWERS)

    return run


def repeated_words(words: list[bytes], answers: list[tuple[int, np.ndarray]], window: int, buckets: int) -> np.ndarray:
    """True for every word that a repeated window covers; ``answers`` are (bucket, flags) pairs."""
    hashes = rolling_hashes(word_hashes(words), window)
    by_bucket = dict(answers)
    if len(by_bucket) < len(answers):  # two answers of one bucket: the whole row occurs twice
        found = np.ones(len(hashes), bool)
    else:
        found = by_bucket.pop(SETTLED, np.zeros(len(hashes), bool)).copy()
        places = np.flatnonzero(~found)
        slot = _bucket(hashes[places], buckets)
        order = np.argsort(slot, kind="stable")
        places, slot = places[order], slot[order]
        for b, flags in by_bucket.items():
            own = places[np.searchsorted(slot, b):np.searchsorted(slot, b, "right")]
            found[own] = flags[:len(own)]
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(found)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:-1]) > 0


def cut_words(text: bytes, cut: np.ndarray) -> bytes:
    """The text without the words marked in ``cut`` and the white space that follows each of them."""
    codes = np.frombuffer(text, np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    spans = np.diff(np.append(starts, len(codes)))
    return codes[starts[0]:][np.repeat(~cut, spans)].tobytes()


def _cut(window: int, buckets: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        by_key = defaultdict(list)
        for _, slot, keys, counts, flags in zip(*(c.to_pylist() for c in answers.columns)):
            end = 0
            flags = np.frombuffer(flags, bool)
            for key, n in zip(np.frombuffer(keys, np.int64).tolist(), np.frombuffer(counts, np.int32).tolist()):
                by_key[key].append((slot, flags[end:end + n]))
                end += n
        texts, n_words, n_removed = [], [], []
        for key, text in zip(docs.column("key").to_pylist(), docs.column("text").cast(pa.binary()).to_pylist()):
            words = (text or b"").split()
            removed = 0
            if key in by_key:
                cut = repeated_words(words, by_key[key], window, buckets)
                removed = int(cut.sum())
                text = cut_words(text, cut)
            texts.append(text or b"")
            n_words.append(len(words))
            n_removed.append(removed)
        return pa.table({"row": docs.column("row"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    return run


def cut_repeats(docs: DataFrame, window: int = WINDOW_WORDS, per_batch: int = WINDOWS_PER_BATCH) -> DataFrame:
    """``row, text, n_words, n_removed`` for every row of ``docs``; ``row`` holds its other columns.

    A word is cut if a window of ``window`` consecutive words that covers it also starts anywhere
    else in ``docs``, the same text included. Windows are judged on the texts as given, so every
    copy of a passage goes. The remaining text keeps its line breaks. Texts shorter than a window
    stay as they are; null becomes an empty text. Repeated rows are copies of each other. An empty
    table gives no rows. A task hashes ``per_batch`` windows at a time, which bounds its memory and
    changes no result.

    ``docs`` is read twice and has to give the same rows each time, as stored tables do.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / CHARS_PER_BUCKET))
    others = [F.col(c) for c in docs.columns if c != "text"]
    asked = docs.select(row_key().alias("key"), "text").mapInArrow(
        _ask(window, buckets, per_batch), "slot int, key bigint, owners binary, counts binary, data binary")
    answers = asked.groupBy("slot").applyInArrow(_answer(buckets), "home int, slot int, owners binary, counts binary, flags binary")
    key = row_key()
    rows = docs.select(F.pmod(key, F.lit(buckets)).cast("int").alias("home"), key.alias("key"), F.struct(*others).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    return (rows.groupBy("home").cogroup(answers.groupBy("home"))
            .applyInArrow(_cut(window, buckets), f"row {row_type}, text string, n_words bigint, n_removed bigint"))


def drop_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars``, if there, counted anew."""
    kept = cut_repeats(docs, window)
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(columns[c].alias(c) for c in docs.columns))


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, and a digest of the words that stay."""
    kept = cut_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = F.regexp_replace(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), r"^ | \z", "")
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
