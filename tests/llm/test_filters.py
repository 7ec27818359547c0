"""Quality, toxicity and URL filters: brute-force statistics and held-out accuracy on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from made_docs import ODD, documents, sentence

from trendlake.llm.quality import fit_quality, good_documents, judge_quality, repeated_words
from trendlake.llm.toxicity import score_toxicity, segments
from trendlake.llm.trees import fit_forest
from trendlake.llm.url_filter import judge_urls


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=40))
def test_repeated_words_equal_a_search_of_all_windows(words):
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    covered = {k + shift for k, window in enumerate(windows) if windows.count(window) > 1 for shift in range(5)}
    assert repeated_words(words) == len(covered)


def test_trees_keep_their_constraints_and_learn():
    chance = np.random.default_rng(1)
    x = chance.random((3000, 3))
    y = ((x[:, 0] - x[:, 1] + 0.3 * chance.random(3000)) > 0.1).astype(int)
    forest = fit_forest(x[:2000], y[:2000], np.array([1, -1, 0]))
    assert ((forest.probability(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.9
    raised, lowered = x + [0.2, 0, 0], x + [0, 0.2, 0]
    assert (forest.probability(raised) >= forest.probability(x) - 1e-12).all()
    assert (forest.probability(lowered) <= forest.probability(x) + 1e-12).all()


def test_quality_limits_and_model(spark):
    chance = random.Random(6)
    # Made-up texts: plain sentences are good, shouting with symbols is bad.
    texts = [(k, sentence(chance, 60) if k % 2 else sentence(chance, 60).upper().replace(" ", " # ")) for k in range(400)]
    texts += [(500, "again and again and again " * 20), *ODD]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    forest = fit_quality(docs, labels)
    found = {row.doc_id: row for row in judge_quality(docs, forest).collect()}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
    assert found[500].base_failed and not found[500].kept
    assert np.mean([found[k].kept == bool(k % 2) for k in range(300, 400)]) > 0.95
    good = good_documents(docs, forest)
    assert good.columns == docs.columns
    assert {row.doc_id for row in good.collect()} == {doc_id for doc_id, row in found.items() if row.kept}
    assert judge_quality(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0))).count() == 0


def best_segments(scores: list[int]) -> set[tuple[int, int]]:
    """Maximal segments by definition: the best, shortest one, then the same on both sides of it."""
    best = None
    for first in range(len(scores)):
        for last in range(first, len(scores)):
            rank = (-sum(scores[first : last + 1]), last - first)
            if rank[0] < 0 and (best is None or rank < best[0]):
                best = (rank, first, last)
    if not best:
        return set()
    _, first, last = best
    right = {(a + last + 1, b + last + 1) for a, b in best_segments(scores[last + 1 :])}
    return {(first, last)} | best_segments(scores[:first]) | right


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([-2, 3, 5, 8]), max_size=14))
def test_segments_equal_their_definition(scores):
    found = segments([(at, float(score)) for at, score in enumerate(scores) if score > 0], 2.0)
    assert all(score == sum(scores[first : last + 1]) for first, last, score in found)
    assert sum(score for *_, score in found) == sum(sum(scores[a : b + 1]) for a, b in best_segments(scores))


def test_toxicity_is_found_in_held_out_documents(spark):
    chance = random.Random(8)
    # Made-up stand-ins for toxic words.
    rude = [f"rude{k}" for k in range(12)]
    texts = []
    for k in range(900):
        words = sentence(chance, 80, 300).split()
        if k % 3 == 0:
            words[30:30] = chance.choices(rude, k=8)
        texts.append((k, " ".join(words)))
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(900)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, texts + ODD)
    found = score_toxicity(docs, labels).collect()
    assert len(found) == len(texts) + len(ODD)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found)
    held = [row for row in found if row.held_out and row.doc_id is not None and row.doc_id < 900]
    assert len(held) > 100 and np.mean([row.predicted == (row.doc_id % 3 == 0) for row in held]) > 0.97
    assert {row.predicted for row in found if row.doc_id in (901, 902)} == {0}
    assert score_toxicity(docs, labels.limit(0)).count() == len(found)


def test_url_rules_and_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["https://A.Example.NET/en/x?q=1", "http://example.net/de/#a", "http://badexample.net", "ftp://host.org?x=/y", "no scheme", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: row for row in judge_urls(pages, rules).collect()}
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(7)] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "/de/", "net/"), ("badexample.net", "", None),
        ("host.org", "", None), ("", "", None), ("", "", None), ("", "", None),
    ]
    assert (found[0].verdict, found[1].verdict) == ("allow", "block")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_url_model_judges_addresses_it_has_not_seen(spark):
    chance = random.Random(10)

    def made(spam: bool) -> str:
        return f"http://{'casino' if spam else 'school'}{chance.randrange(10**6)}.org/{'win' if spam else 'read'}/{chance.randrange(999)}"

    labelled = spark.createDataFrame([(made(k % 2 == 0), "block" if k % 2 == 0 else "allow") for k in range(200)], "url string, verdict string")
    pages = spark.createDataFrame([(k, made(k % 2 == 0)) for k in range(200, 400)], "page_id long, url string")
    found = judge_urls(pages, {}, labelled).collect()
    assert np.mean([(row.verdict == "block") == (row.page_id % 2 == 0) for row in found]) > 0.97
