"""License scans against a plain search of word lists and worked cases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def accepts(markup: str, text: str) -> list[tuple[int, int]]:
    """First word and number of words of every match of one template."""
    return [(word, n) for _, word, n in licenses.find_wording(text.encode(), [licenses.Template("x", markup)])[2][0]]


def test_mandatory_words_must_match_exactly():
    assert accepts("all of this", "Yes: ALL, of\nthis. all of that. all of") == [(1, 3)]
    assert accepts("version 2", "version 20 version-2") == [(2, 2)]
    assert accepts("a a b", "a a a b") == [(1, 3)]


def test_optional_regions_may_be_left_out_and_nest():
    markup = "use <<beginOptional>>it <<beginOptional>>very<<endOptional>> well<<endOptional>> here"
    assert [bool(accepts(markup, t)) for t in ("use here", "use it well here", "use it very well here", "use it here", "use very here")] == [1, 1, 1, 0, 0]
    assert accepts("use <<beginOptional>>a<<endOptional>><<beginOptional>>b<<endOptional>> c", "use c use b c use a b c") == [(0, 2), (2, 3), (5, 4)]


def test_replaceable_regions_take_other_words():
    markup = 'by <<var;name="who";original="<names>";match=".+">> only'
    most = licenses.REPLACEABLE_WORDS
    assert accepts(markup, "by only") == [(0, 2)]
    assert accepts(markup, "by " + "x " * most + "only") == [(0, most + 2)]
    assert accepts(markup, "by " + "x " * (most + 1) + "only") == []


@pytest.mark.parametrize("markup", ["", "<<beginOptional>>a<<endOptional>> b", "a <<beginOptional>> b", "<<var;name=\"a\">> b"])
def test_templates_without_fixed_start_or_end_are_refused(markup):
    with pytest.raises(ValueError):
        licenses.Template("x", markup)


def test_full_license_text_is_found_with_other_holders():
    text = next(markup for label, markup in licenses.TEMPLATES if markup.startswith("Permission is hereby"))
    text = re.sub("<<(begin|end)Optional>>", "", text)
    changed = re.sub("<<var.*?>>", "ANN EXAMPLE AND FRIENDS", text)  # an invented name
    templates = [licenses.Template(*t) for t in licenses.TEMPLATES]
    n, covered, (found,) = licenses.find_wording(changed.encode(), templates)
    assert [label for label, *_ in found] == ["mit"] and covered == n
    assert licenses.find_wording(changed.replace("without limitation", "with limitation").encode(), templates)[2] == [[]]


def test_places_match_plain_search(spark):
    rng = random.Random(8)
    pieces = ["under", "the", "MIT", "License", "Apache", "version", "2", "20", "CC", "BY-NC", "cc by nc", "under the MIT license", "é", "all rights reserved"]
    texts = [None, "", " .,\n", "CC BY-NC " * 20_000] + [rng.choice(" -\n").join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, phrases string, n_words int")
    for r in licenses.scan_licenses(docs).collect():
        words = split(texts[r.row.doc_id])
        expected = [(label, i, len(p)) for label, phrase in licenses.PHRASES for p in [split(phrase)] for i in range(len(words)) if words[i:i + len(p)] == p]
        assert r.n_words == len(words) and [tuple(p) for p in r.phrases] == expected
        inside = {i for p in [*r.phrases, *r.notices] for i in range(p.word, p.word + p.n_words)}
        assert r.n_covered == len(inside)
        assert (r.row.phrases, r.row.n_words) == ("kept", 7)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_stored_documents(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    phrases = [(label, " " + " ".join(split(p)) + " ") for label, p in licenses.PHRASES]
    expected = []
    for doc_id, text in texts:
        joined = " " + " ".join(split(text)) + " "
        places = [(joined[:m.start()].count(" "), label) for label, p in phrases for m in re.finditer(f"(?={p})", joined)]
        words = [w for w, _ in places]
        expected.append((doc_id, len(split(text)), len(places), min(words, default=None), max(words, default=None), ",".join(sorted({x for _, x in places}))))
    got = licenses.document_licenses(spark, odd).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(expected, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
    assert {"mit", "apache-2", "cc-by-nc", "gpl-3"} <= {x for r in got for x in r.labels.split(",")}
