"""Very long, repetitive texts take memory in proportion to their length, and no more."""

from __future__ import annotations

import tracemalloc

from tessera.llm.decontamination import BenchmarkIndex


def test_repeated_words_against_an_item_that_repeats_them():
    item = " ".join(["far"] * 40 + [f"w{i}" for i in range(360)])
    index = BenchmarkIndex([(1, item.encode())])
    text = ("far " * 10_000 + item).encode()
    tracemalloc.start()
    found = index.matches(text, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(1, 1.0, 10_000)]
    assert peak < 30 << 20
