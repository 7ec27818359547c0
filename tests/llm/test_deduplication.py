"""Exact, near and passage deduplication against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from made_docs import ODD, documents, sentence

from trendlake.llm.components import connected_components
from trendlake.llm.exact_dedup import DigestIndex, exact_duplicates, live_digests
from trendlake.llm.near_dedup import band_rows, missed_share, near_duplicates
from trendlake.llm.substring_dedup import WINDOW, repeated_passages


def digest(value) -> bytes:
    return hashlib.sha256(str(value).encode()).digest()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=400))
def test_index_behaves_like_a_dictionary_under_insertion_and_deletion(changes):
    index, expected = DigestIndex(buckets=2), {}
    for at, (insert, value) in enumerate(changes):
        if insert:
            index.put(digest(value), at)
            expected[digest(value)] = at
        else:
            assert index.remove(digest(value)) == (expected.pop(digest(value), None) is not None)
    assert dict(index.items()) == expected
    assert index.count == len(expected)


def test_index_grows_from_its_stored_digests():
    index = DigestIndex(buckets=2)
    for value in range(5000):
        index.put(digest(value), value)
    assert all(index.get(digest(value)) == value for value in range(5000))
    assert index.get(digest("absent")) is None


def test_exact_duplicates_keep_the_longest_text_then_the_least_id(spark):
    texts = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, "a  b"), (5, "a b"), (6, "é x"), (7, "éx"), *ODD]
    found = exact_duplicates(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    keep = {hashlib.sha256(text.encode()).digest(): (min(rows)[2], len(rows)) for text, rows in groups.items()}
    for row in found:
        assert (row.keep_id, row.group_size) == keep[bytes(row.digest)]
    assert Counter(bytes(row.digest) for row in found if row.kept) == dict.fromkeys(keep, 1)


def test_live_digests_leave_with_their_last_copy(spark):
    changes = [(digest(1), 1), (digest(1), 1), (digest(1), -1), (digest(2), -1), (digest(2), 1), (digest(3), 1)]
    table = spark.createDataFrame(changes, "digest binary, change int").repartition(3)
    assert {bytes(row.digest): row.copies for row in live_digests(table).collect()} == {digest(1): 1, digest(3): 1}


def test_components_of_chains_cycles_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (5, 5)] + [(200, k) for k in range(201, 260)]
    random.Random(1).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = dict.fromkeys(range(1, 41), 1) | dict.fromkeys((100, 101, 102), 100) | dict.fromkeys(range(200, 260), 200)
    assert found == expected


def linked_components(texts, size: int, percent: int) -> dict[int, int]:
    """Component of each document by comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets[doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {doc_id: low if c == high else c for doc_id, c in component.items()}
    return component


def test_near_duplicates_equal_the_comparison_of_all_pairs(spark):
    chance, texts = random.Random(5), []
    for group in range(12):
        words = sentence(chance, 150).split()
        for copy in range(12 if group == 0 else 3):
            changed = list(words)
            for at in chance.sample(range(150), 1 + copy % 3):
                changed[at] = f"New{group}x{copy}x{at}"
            texts.append((group * 20 + copy, " ".join(changed).upper() if copy % 2 else "  ".join(changed)))
    texts += [row for row in dict.fromkeys(ODD) if row[0] is not None] + [(950, "ONE"), (951, "one  TWO")]
    found = {row.doc_id: row for row in near_duplicates(documents(spark, texts), size=3, percent=85).collect()}
    expected = linked_components(texts, 3, 85)
    assert {doc_id: row.component_id for doc_id, row in found.items()} == expected
    assert all(row.kept == (doc_id == row.component_id) for doc_id, row in found.items())
    assert found[901].n_shingles == 0 and found[904].n_shingles == 1


def test_two_large_groups_are_joined_by_their_only_link(spark):
    chance = random.Random(8)
    shared, endings = sentence(chance, 400), [sentence(chance, 50).split() for _ in range(2)]
    texts = []
    for side, ending in enumerate(endings):
        for copy in range(70):
            words = [*shared.split(), *ending]
            for at in chance.sample(range(450), 2):
                words[at] = f"new{side}x{copy}x{at}"
            texts.append((side * 100 + copy, " ".join(words)))
        texts.append((side * 100 + 70, " ".join([shared, *ending[:30]])))
    expected = linked_components(texts, 3, 85)
    assert set(expected.values()) == {0}
    assert set(linked_components([row for row in texts if row[0] != 70], 3, 85).values()) == {0, 100}
    found = near_duplicates(documents(spark, texts), size=3, percent=85)
    assert {row.doc_id: row.component_id for row in found.collect()} == expected


def test_links_just_above_a_low_threshold_are_found(spark):
    chance, texts = random.Random(6), []
    for pair in range(60):
        shared = sentence(chance, 210)
        texts += [(2 * pair + side, f"{shared} {sentence(chance, 90)}") for side in range(2)]
    found = near_duplicates(documents(spark, texts), size=3, percent=50)
    assert {row.doc_id: row.component_id for row in found.collect()} == {k: k - k % 2 for k in range(120)}
    assert all(missed_share(band_rows(percent), percent) < 1e-5 for percent in range(20, 101))


def test_near_duplicates_of_odd_and_empty_tables(spark):
    found = near_duplicates(documents(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert [row.kept for row in found if row.doc_id is None] == [True]
    assert near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def without_repeats(texts) -> dict[int, str]:
    """What is left of each text when words of windows that start earlier are removed."""
    seen, left = set(), {}
    for doc_id, text in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - WINDOW + 1):
            window = tuple(words[start : start + WINDOW])
            if window in seen:
                gone.update(range(start, start + WINDOW))
            seen.add(window)
        left[doc_id] = " ".join(word for at, word in enumerate(words) if at not in gone)
    return left


def test_repeated_passages_equal_a_search_of_all_windows(spark):
    chance = random.Random(9)
    passages = [sentence(chance, length) for length in (19, 20, 21, 60)]
    texts = [(k, " ".join([sentence(chance, 30), chance.choice(passages), sentence(chance, 5), chance.choice(passages)])) for k in range(40)]
    texts += [(50, "same " * 70), (51, "same " * 25), *[row for row in dict.fromkeys(ODD) if row[0] is not None]]
    found = repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id: row.kept_text for row in found} == without_repeats(texts)
    for row in found:
        assert row.n_words - sum(one.length for one in row.repeats) == len(row.kept_text.split())


def test_repeated_passages_of_odd_and_empty_tables(spark):
    assert repeated_passages(documents(spark, ODD)).count() == len(ODD)
    assert repeated_passages(documents(spark, ODD).limit(0)).count() == 0
