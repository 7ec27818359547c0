"""Pairs of tags against a count over all pairs of every video."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from trendlake.operators.movements import tag_pairs
from trendlake.plans.queries import clean_rows


def counted(rows, min_videos=2):
    """The same pairs, from a set of tags for each video."""
    tags = defaultdict(set)
    for video, listed in rows:
        tags[video] |= {tag.strip('"') for tag in listed or [] if tag and tag.strip('"')}
    tags = {video: found for video, found in tags.items() if found}
    single = Counter(tag for found in tags.values() for tag in found)
    both = Counter(pair for found in tags.values() for pair in combinations(sorted(found), 2))
    return {(*pair, n, single[pair[0]], single[pair[1]], n * len(tags) / (single[pair[0]] * single[pair[1]]))
            for pair, n in both.items() if n >= min_videos}


def test_pairs_count_videos_once_and_include_rows_with_broken_ids(spark):
    rows = [("v", ['"a"', "b"]), ("v", ["b", "c", ""]), ("w", ["a", "c", None]), ("#NAME?", ["a", "b", "x", "y"]),
            ("#NAME?", ["x", "y"]), ("u", ["é", "Z", "a"]), ("t", ["Z", "é"]), ("s", None), ("r", [])]
    clean = spark.createDataFrame(rows, "video_id string, tags_array array<string>")
    found = {tuple(row) for row in tag_pairs(clean).collect()}
    assert found == counted(rows)
    assert ("a", "b", 2, 4, 2, 2 * 5 / 8) in found
    assert tag_pairs(clean.limit(0)).count() == 0


def test_pairs_of_the_feed(spark, data_root):
    for folder in ("sf0.001", "odd"):
        clean = clean_rows(spark, f"{data_root}/{folder}").select("video_id", "tags_array")
        expected = counted(clean.collect())
        assert {tuple(row) for row in tag_pairs(clean).collect()} == expected
