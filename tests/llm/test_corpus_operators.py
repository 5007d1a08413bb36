"""Corpus operators against brute force and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, decontamination, extraction, language, mixing, ngram_scores, simhash, substrings, toxicity

DOCS = "doc_id long, text string, lang string, source string, key string, row long, score double"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Copies, a shared passage, a very long text, repeated rows, nulls, and columns with clashing names."""
    shared = words(1, 50)
    texts = [(1, words(2, 80)), (2, words(2, 80)), (3, words(3, 30) + "\n" + shared), (4, shared + " " + words(4, 40)),
             (5, words(5, 20_000)), (6, None), (7, ""), (8, " \t\n"), (9, "one"), (None, words(6, 40)), (None, None),
             (10, words(7, 60)), (10, words(7, 60)), (11, "x " * 80)]
    rows = [(i, t, "en" if n % 2 else None, [None, "b", "a", ""][n % 4], "k", 5, 0.5) for n, (i, t) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus") / "docs")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("per_batch", [50, 1_000_000])
def test_repeated_passages_match_brute_force(docs, nothing, per_batch):
    rows = docs.select("doc_id", "text").collect()
    split = [(r.text or "").encode().split() for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for row, own in zip(rows, split):
        cut = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in cut)
        expected.append((row.doc_id, len(own), len(cut), hashlib.sha256(kept).hexdigest()))
    got = [(r.row.doc_id, r.n_words, r.n_removed, hashlib.sha256(" ".join(r.text.split()).encode()).hexdigest())
           for r in substrings.cut_repeats(docs, per_batch=per_batch).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert substrings.drop_repeats(docs).columns == docs.columns
    assert substrings.cut_repeats(nothing).count() == 0


def test_digest_keeps_a_last_word_that_is_a_line_separator(spark, tmp_path):
    texts = ["one two \u2028", " \u0085 ", "a\n", "\u2029", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in substrings.kept_words(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for i, t in enumerate(texts)}


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_planes_find_all_close_pairs(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 63, 700).astype(np.uint64)
    for bits in range(1, 8):  # near copies with that many flipped bits
        values[bits * 50:bits * 50 + 40] = values[:40] ^ np.uint64((1 << bits) - 1)
    i, j = simhash.close_pairs(values, radius)
    expected = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= radius, 1))
    assert sorted(zip(i, j)) == sorted(zip(*expected))


def test_near_duplicate_groups_match_brute_force(docs, nothing):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.fingerprint: None for r in rows}
    for start in prints:
        reached, frontier = {start}, [start]
        for at in frontier:
            new = [p for p in prints if p not in reached and ((at ^ p) & (1 << 64) - 1).bit_count() <= 3]
            reached.update(new)
            frontier += new
        prints[start] = min((r.doc_id for r in rows if r.fingerprint in reached and r.doc_id is not None), default=None)
    assert all(r.component_id == prints[r.fingerprint] for r in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 9, 10, 11]
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_mix_reaches_targets_and_repeats_itself(spark, docs, nothing):
    many = spark.createDataFrame([(i, words(i, 1 + i * 7 % 50), "en", s, "k", 1, 0.0) for i, s in enumerate(["a", "b", "c", None] * 60)], DOCS)
    rows = mixing.sample_to_targets(many).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.row.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    assert sum({r.row.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = mixing.sample_to_targets(many.repartition(7)).collect()
    assert sorted((r.row.doc_id, r.copies) for r in rows) == sorted((r.row.doc_id, r.copies) for r in again)
    assert mixing.sample_to_targets(docs).count() == docs.count()
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_benchmark_items_are_found_and_clean_texts_are_not(spark, docs, nothing):
    item, short = words(20, 40), "Alpha beta, gamma!"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, item)], "item_id long, text string")
    changed = item.split()
    changed[2] = "other"
    texts = [(1, words(21, 300) + " " + item.upper() + ". " + words(22, 10)), (2, " ".join(changed)), (3, words(23, 500)),
             (4, " ".join(item.split()[:20])), (5, "so alpha BETA gamma"), (6, None)]
    leaky = spark.createDataFrame([(i, t, "en", "a", "k", 1, 0.0) for i, t in texts], DOCS)
    found = {(r.doc_id, r.item_id): round(r.similarity, 3) for r in decontamination.find_benchmark_items(leaky, benchmark).collect()}
    assert found == {(1, 1): 1.0, (1, 5): 1.0, (2, 1): round(33 / 39, 3), (2, 5): round(33 / 39, 3), (5, 2): 1.0}
    assert {r.doc_id for r in decontamination.drop_contaminated(leaky, benchmark).collect()} == {3, 4, 6}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.find_benchmark_items(nothing, benchmark.limit(0)).count() == 0


def test_toxicity_learns_from_labels(spark, docs, nothing):
    # "grumblefoo" stands for an insult
    texts = [(i, words(i, 60) + (" grumblefoo" if i % 5 == 0 else "")) for i in range(300)]
    table = spark.createDataFrame([(i, t, "en", "a", "k", 1, 0.0) for i, t in texts], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_examples(table, labels)
    rows = toxicity.score_toxicity(table, model).collect()
    assert all((r.score >= 0.5) == (r.row.doc_id % 5 == 0) for r in rows)
    assert {r.doc_id for r in toxicity.drop_toxic(table, model).collect()} == {i for i in range(300) if i % 5}
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    unlabelled = toxicity.fit_examples(table, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {0.0}
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_toxicity_is_told_apart_when_half_of_the_labels_are_toxic(spark):
    # "grumblefoo" stands for an insult
    texts = [(i, words(i, 60) + (" grumblefoo" if i % 2 else "")) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_examples(table, labels)
    assert {r.doc_id for r in toxicity.drop_toxic(table, model).collect()} == set(range(0, 300, 2))


def test_toxicity_compares_whole_texts(spark):
    # "grumblefoo" stands for an insult; text 0 is labelled toxic without one
    texts = [(i, words(i, 60) + (" grumblefoo" if i % 5 == 1 else "")) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i == 0 or i % 5 == 1)) for i in range(200)], "doc_id long, toxic int")
    copies = spark.createDataFrame([(1000, texts[0][1] + " more"), (1002, texts[2][1] + " more")], "doc_id long, text string")
    found = {r.row.doc_id: r for r in toxicity.score_toxicity(copies, toxicity.fit_examples(table, labels)).collect()}
    assert [found[i].evidence[0].doc_id for i in (1000, 1002)] == [0, 2]
    assert found[1000].score >= 0.5 > found[1002].score


@pytest.mark.parametrize("frequent", [0, 1 / 16, 1])  # all terms bounded, some, none
def test_block_bounds_keep_nearest_examples_exact(monkeypatch, frequent):
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    rng = random.Random(3)
    examples = [Counter(rng.choices(range(300), [1 / (1 + i) for i in range(300)], k=rng.randint(1, 20))) for _ in range(700)]
    examples += examples[:50]  # repeated texts
    idf = np.linspace(1, 4, 300)
    index = toxicity.NearestExamples(
        np.arange(300), idf, np.arange(750), np.arange(750) % 2, np.array([len(e) for e in examples]),
        np.array([t for e in examples for t in e]), np.array([n for e in examples for n in e.values()]), 0.5, 0.1)

    def vector(found):
        weights = {t: (1 + log(n)) * idf[t] for t, n in found.items()}
        norm = sum(w * w for w in weights.values()) ** 0.5
        return {t: w / norm for t, w in weights.items()}

    for _ in range(60):
        query = Counter(rng.choices(range(300), k=rng.randint(1, 12)))
        own = vector(query)
        cosines = [sum(w * own.get(t, 0.0) for t, w in vector(e).items()) for e in examples]
        best = sorted((-round(c, 6), i) for i, c in enumerate(cosines) if c > 0)[:15]
        places, found = index.nearest(np.array(list(query)), np.array(list(query.values())))
        assert [i for _, i in best] == index.ids[places].tolist()
        assert found == pytest.approx([-c for c, _ in best], abs=1e-6)


def test_languages_are_told_apart(spark, docs, nothing):
    texts = [(i, words(i, 40, "abcde" if i % 2 else "vwxyz"), "low" if i % 2 else "high") for i in range(80)]
    table = spark.createDataFrame([(i, t, x if i < 60 else None, "a", "k", 1, 0.0) for i, t, x in texts], DOCS)
    model = language.fit_languages(table)
    rows = language.identify_languages(table, model).collect()
    assert all(r.lang_pred == ("low" if r.row.doc_id % 2 else "high") and 0.5 < r.score <= 1 for r in rows)
    for text in (None, "", "12 _!", "½ ² ①"):
        assert model.predict(text) == ("und", 0.0)
    assert language.identify_languages(docs, model).count() == docs.count()
    assert language.fit_languages(nothing).predict("abc") == ("und", 0.0)


def test_scores_match_counts(docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    texts = [[b""] + (r.text or "").encode().lower().split() for r in rows]
    pairs = Counter(p for t in texts for p in pairwise(t))
    before, single = Counter(w for t in texts for w in t[:-1]), Counter(w for t in texts for w in t[1:])
    total = sum(single.values())
    expected = sorted(sum(log((pairs[a, b] - 1) / (before[a] - 1)) if pairs[a, b] > 1 else log(0.4 * max(single[b] - 1, 0.5) / total)
                          for a, b in pairwise(t)) for t in texts)
    assert sorted(r.log_score for r in ngram_scores.score_documents(docs).collect()) == pytest.approx(expected)
    assert ngram_scores.score_documents(nothing).count() == 0
    in_batches = ngram_scores.score_documents(docs, batch_bytes=5_000).collect()  # the longest text fills one, the others share the rest
    assert sorted(r.log_score for r in in_batches) == pytest.approx(expected)


def test_word_pairs_travel_in_little_space(spark, tmp_path):
    texts = spark.createDataFrame([(i, words(i, 5_000)) for i in range(20)], "key long, text string").withColumn("batch", F.col("key") % 2)
    sent = ngram_scores.sent_hashes(texts, 3)
    sent.write.parquet(str(tmp_path / "sent"))
    size = sum(f.stat().st_size for f in (tmp_path / "sent").glob("*.parquet"))
    assert sent.count() == 6 and size < 10 * 100_000  # bytes for each of 100,000 words, nearly all in pairs of their own


def test_page_text_is_the_article(spark):
    page = ("<!DOCTYPE html><title>T</title><nav><a href='/'>Home</a></nav><div class='ad-box'>Buy</div><div class='post{n}'><h1>Head &amp; line</h1>"
            "<p>First <b>bold</b>\n  text that is long enough.<p>Second &eacute; text</div><section id=comments>Nice post, thanks</section><footer>f</footer>")
    pages = [(i, "http://A.example/x", page.replace("{n}", str(i))) for i in range(5)] + [(8, None, None), (9, "not a url", ""), (10, "http://a.example/y", "a < b > c")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r.row.page_id: r.text for r in extraction.extract_main_text(table).collect()}
    assert all(texts[i] == "Head & line\nFirst bold text that is long enough.\nSecond é text" for i in range(5))
    assert (texts[8], texts[9]) == ("", "") and texts[10] == "a < b > c"
    assert extraction.extract_main_text(table.limit(0)).count() == 0


def test_page_text_keeps_headline_and_lead_outside_the_body():
    page = ("<nav><a href='/'>Home</a></nav><article><h1>Headline</h1><p>Lead</p><div class=body><p>" + "First part. " * 20 + "<p>"
            + "Second part. " * 20 + "</div></article><ul><li><a href='/1'>Another page</a></ul>")
    assert extraction.vote(page).endswith(">article")
    assert extraction.main_text(page, extraction.vote(page)).split("\n")[:2] == ["Headline", "Lead"]
    assert "Another page" not in extraction.main_text(page, extraction.vote(page))


@pytest.mark.parametrize("wrapper", ["div id=content class='has-sidebar'", "main class='site-main no-sidebar'", "div class='elementor-widget-container'", "form action='/'"])
def test_page_text_keeps_articles_inside_layout_wrappers(wrapper):
    page = (f"<body><{wrapper}><article><h1>Headline</h1><p>" + "Some text. " * 30 + "</article><div class=sidebar>Latest news</div>"
            f"</{wrapper.split()[0]}><div id=comments>" + "Nice post. " * 90 + "</div>")
    assert extraction.main_text(page, extraction.vote(page)) == "Headline\n" + ("Some text. " * 30).strip()


def test_conversations_are_repaired_at_least_cost(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    roles = [rng.choice(["user", "assistant", "system", "tool", None]) for _ in range(400)]
    turns = [(1, i, r, f"t{i}") for i, r in enumerate(roles)] + [(2, 0, "human", "hi"), (2, 1, "user", None), (2, 2, "gpt", "yo"), (None, None, "assistant", "x")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.position >> 33 for r in rows if r.conv_id == 1}) > 1  # the long one lies in several segments
    price = {"kept": 0, "closed": 0, "merged": 1, "merged and relabelled": 3, "relabelled": 2, "inserted": 3}
    costs, _ = chat.least_costs(roles, chat.START)
    assert sum(price[r.repair] for r in rows if r.conv_id == 1) == min(c + 3 * len(chat.ENDINGS[s]) for s, c in costs.items())
    rendered = {c: "".join(r.rendered for r in sorted(rows, key=lambda r: r.position) if r.conv_id == c) for c in (1, 2, None)}
    assert rendered[2] == "<|im_start|>user\nhi\n<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"
    assert all(re.fullmatch("s?(ua)+", "".join(re.findall(r"<\|im_start\|>(.)", t))) for t in rendered.values())
