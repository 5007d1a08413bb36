"""Infilling rows against a plain cut of the tokens. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import infilling


def plain_cut(doc_id, text):
    """Form, characters and output by cutting the list of tokens itself."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    return len(tokens), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("jumps", ["even", "uneven", "huge"])
def test_index_gives_every_offset_exactly(jumps):
    rng = np.random.default_rng(3)
    steps = {"even": np.full(20_000, 3), "uneven": rng.integers(1, 12, 20_000), "huge": rng.choice([1, 5000], 20_000)}[jumps]
    offsets = np.concatenate([[0], np.cumsum(steps)])
    index = infilling.BoundaryIndex(offsets)
    assert [index[rank] for rank in range(0, len(offsets), 7)] == offsets[::7].tolist()
    assert index[len(offsets) - 1] == offsets[-1]
    assert index.residual.dtype == np.int8
    assert jumps != "even" or len(index.first) == 1


def test_boundaries_cross_chunks(monkeypatch):
    monkeypatch.setattr(infilling, "CHARS_AT_ONCE", 5)
    text = "abcdefgh ij\U0001f600é\n\nKLMNOPQRSTUVW"
    starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)]
    assert infilling.token_boundaries(text).tolist() == [*starts, len(text)]


def test_rows_match_plain_cut_and_are_rebuilt(spark):
    rng = random.Random(5)
    texts = ["", None, "x", "<P> marks", "a<S>b", "<", "<S", "S>", "M>a<P", "\U0001f600  é\r\n", "long word " * 30_000]
    texts += ["".join(rng.choices("ab <>PSM\n\u0085é.", k=rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, 1, "kept") for i, t in enumerate(texts)] + [(None, "no id", 1, "kept"), (2, "x", 1, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, output string")
    got = infilling.fill_in_middle(docs).withColumn("restored", infilling.original_text(F.col("output"), F.col("form"))).collect()
    expected = {(i, t): plain_cut(i, t) for i, t, *_ in rows}
    assert len(got) == len(rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    by_id = {i: t for i, t, *_ in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected[r.row.doc_id, by_id[r.row.doc_id]]
        assert r.restored == (by_id[r.row.doc_id] or "")
        assert (r.row.n, r.row.output) == (1, "kept")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_stored_documents_are_rebuilt(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((r.doc_id, *(hashlib.sha256(t.encode()).hexdigest() for t in (plain_cut(*r)[4], r.text or ""))) for r in texts)
    got = sorted((r.doc_id, r.output_sha256, r.restored_sha256) for r in infilling.infilling_digests(spark, odd).collect())
    assert got == expected
