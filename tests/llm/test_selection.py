"""Importance resampling, exact vector search and spelling variants against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_docs import ODD, documents, sentence
from pyspark.sql import functions as F

from trendlake.llm import importance, metric_search, spelling
from trendlake.llm.importance import resample, text_features
from trendlake.llm.metric_search import most_similar
from trendlake.llm.spelling import codes_without_one, rarest_grams, spelling_variants


def plain_features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def buckets_of(text: str | None) -> Counter:
    return Counter(crc32(feature.encode()) % 10_000 for feature in plain_features(text))


@pytest.mark.parametrize("part", [3, 1 << 20])
def test_features_of_long_and_mixed_texts(monkeypatch, part):
    monkeypatch.setattr(importance, "PART", part)
    text = "Ärger, don't STOP at 42 日本語 x\x00y — ÉTÉ; " * 50
    n_words, counts = text_features(text.encode(), 2, 10_000)
    assert counts == buckets_of(text)
    assert 2 * n_words - 1 == counts.total()
    triples = text_features(text.encode(), 3, 10_000)[1]
    assert triples.total() == 3 * n_words - 3


def test_resampling_equals_its_definition(spark):
    chance = random.Random(12)
    texts = [(k, sentence(chance, chance.choice([5, 19, 20, 60]), 200)) for k in range(120)] + ODD
    targets = [(k, sentence(chance, 40, 50)) for k in range(10)] + [(99, None)]
    source, target = (sum((buckets_of(text) for _, text in table), Counter()) for table in (texts, targets))
    gain = {
        b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (target.total() + 10_000))))
        for b in source
    }
    expected, able = Counter(), []
    for doc_id, text in texts:
        counts = buckets_of(text)
        weight = sum(gain[b] * n for b, n in counts.items()) // max(counts.total(), 1)
        drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        expected[doc_id, counts.total(), weight, score] += 1
        if counts.total() >= 39:
            able.append((-score, doc_id))
    found = resample(documents(spark, texts), documents(spark, targets)).collect()
    assert Counter(tuple(row)[:4] for row in found) == expected
    ranked = sorted((row.rank, row.doc_id) for row in found if row.rank)
    assert ranked == [(k, doc_id) for k, (_, doc_id) in enumerate(sorted(able)[: 25 * len(able) // 100], 1)]
    assert resample(documents(spark, texts).limit(0), documents(spark, targets).limit(0)).count() == 0


def plain_search(vectors: list[tuple], count: int) -> list[tuple]:
    """All integer inner products of the queries, best first."""
    whole = {}
    for vec_id, vector in vectors:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = [math.floor(64 * x) for x in vector]
    found = []
    for query in (vec_id for vec_id in whole if vec_id % 20 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(whole[query], other)), vec_id) for vec_id, other in whole.items() if vec_id != query)
        found += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(ranked[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize(("page", "components"), [(512, 8_000_000), (8, 200)])
def test_search_finds_what_comparing_everything_finds(spark, monkeypatch, page, components):
    monkeypatch.setattr(metric_search, "PAGE", page)
    monkeypatch.setattr(metric_search, "TREE_COMPONENTS", components)
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(5, 6))
    vectors = [(k, (centres[k % 5] + 0.2 * chance.normal(size=6)).tolist()) for k in range(400)]
    vectors += [(k, vectors[7][1]) for k in range(400, 600)]  # many equal vectors, so that ids decide
    vectors += [(600, None), (620, [1.0, None]), (640, [math.nan] * 6), (641, [math.inf] * 6), (660, []), (680, [0.5]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*row, "x", 1) for row in vectors], "vec_id long, embedding array<double>, tile string, asks int")
    found = most_similar(table.repartition(3), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(vectors, 20)
    assert most_similar(table.limit(0), F.lit(True)).count() == 0


def test_search_keeps_scores_exact_beyond_doubles(spark):
    vectors = [(0, [2.0**24 + 1, 3.0]), (1, [2.0**24 + 3, 1.0]), (2, [2.0**24 + 3, 2.0]), (3, [-1.0, 5.0])]
    found = most_similar(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(vectors, 20)


def one_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(longer) == len(shorter):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))


@settings(max_examples=300, deadline=None)
@given(st.text("ab", min_size=5, max_size=9), st.data())
def test_variants_share_a_list_whatever_grams_are_frequent(word, data):
    at = data.draw(st.integers(0, len(word)))
    kept = data.draw(st.integers(at, min(at + 1, len(word))))
    other = word[:at] + data.draw(st.text("ab", max_size=1)) + word[kept:]
    grams = {f"^{w}$"[k : k + size] for w in (word, other) for size in (2, 3, 4, 5) for k in range(len(w))}
    frequent = {gram: data.draw(st.integers(1, 3)) for gram in sorted(grams) if data.draw(st.booleans())}
    if len(other) >= 5 and (one_apart(word, other) or word == other):
        assert set(rarest_grams(word, frequent, 5)) & set(rarest_grams(other, frequent, 5))


def test_codes_leave_one_character_out():
    code, without = codes_without_one("straße")
    assert without == [codes_without_one("straße"[:k] + "straße"[k + 1 :])[0] for k in range(6)]
    assert code not in without


@pytest.mark.parametrize("lists", [20, 20_000])
def test_spelling_variants_equal_their_definition(spark, monkeypatch, lists):
    monkeypatch.setattr(spelling, "LISTS", lists)
    chance = random.Random(5)
    words = ["".join(chance.choices("abÉ", k=chance.choice([4, 5, 6, 7]))) for _ in range(400)]
    often = [1 / (k + 1) for k in range(400)]
    texts = [(k, ", ".join(w.upper() if chance.random() < 0.1 and "É" not in w else w for w in chance.choices(words, often, k=900))) for k in range(12)]
    texts += [(50, "x" * 3000 + " " + "x" * 2999), (51, "x" * 3000), (52, "x" * 3000 + " " + "x" * 2999), (53, "x" * 2999), *ODD]
    counts = Counter(word for _, text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    found = [tuple(row) for row in spelling_variants(documents(spark, texts)).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(form.values()) and any(form[f] for f in form.values() if f)
    assert spelling_variants(documents(spark, texts).limit(0)).count() == 0
