"""Groups of spelling variants: words that differ in one character, found by an index of variable-length grams.

A gram grows, character by character, until it is rare or as long as the
shortest word; so common letter sequences get long grams and every list of
words stays short.  One wrong character can change only the grams that cover
it.  A word therefore needs to be listed under one gram more than any single
change affects, and under its rarest ones: each of its variants meets it in
one of these lists, where the words are compared.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.running import checkpointed
from trendlake.llm.words import text_bytes

LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
#: A text is read in parts of this many characters, up to the end of a word.
PART = re.compile(f"(?s).{{1,1000000}}[{LETTERS}]*")
#: Distinct words or grams that a task counts before it passes them on.
HELD = 500_000
#: A gram is frequent if more than this part of all grams of its length are the same.
LISTS = 20_000
#: Modulus and factor of word codes.
PRIME, FACTOR = (1 << 61) - 1, 0x1F3D5B79A2C4E6


def counted(counts: Counter, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of all words of the texts that are long and frequent enough; A-Z are lower-cased."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for data in text_bytes(batch["text"]):
                for part in PART.findall(data.lower().decode(errors="replace")):
                    counts.update(WORD.findall(part))
                if len(counts) > HELD:
                    yield counted(counts, "word")
                    counts.clear()
        yield counted(counts, "word")

    words = docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The frequent grams of 2 to ``longest`` characters with their counts: at most ``LISTS`` of each length."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for word in batch["word"].to_pylist():
                marked = f"^{word}$"
                for size in range(2, longest + 1):
                    counts.update(marked[at : at + size] for at in range(len(marked) - size + 1))
                if len(counts) > HELD:
                    yield counted(counts, "gram")
                    counts.clear()
        yield counted(counts, "gram")

    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram: row.n for row in grams.where(F.col("n") * LISTS > total).collect()}


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The grams to list a word under, rarest first: one more than a change of one character can affect."""
    marked = f"^{word}$"
    grams, affected = [], [0] * (len(marked) + 1)
    for start in range(len(marked) - 1):
        end = start + 2
        while end < min(start + longest, len(marked)) and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
        affected[start] += 1
        affected[end] -= 1
    most = covering = affected[0]
    for change in affected[1:-2]:
        covering += change
        most = max(most, covering)
    grams.sort(key=lambda gram: (frequent.get(gram, 0), gram))
    return list(dict.fromkeys(grams[: most + 1]))


def codes_without_one(word: str) -> tuple[int, list[int]]:
    """A code of the word, and those of the word without each of its characters."""
    before = [0]
    for letter in word:
        before.append((before[-1] * FACTOR + ord(letter)) % PRIME)
    codes, after, power = [0] * len(word), 0, 1
    for at in range(len(word) - 1, -1, -1):
        codes[at] = (before[at] * power + after) % PRIME
        after = (after + ord(word[at]) * power) % PRIME
        power = power * FACTOR % PRIME
    return before[-1], codes


def near_words(longer: list[dict], shorter: dict[int, list[dict]]) -> Iterator[tuple[dict, dict]]:
    """Pairs of words that differ in one character: both of ``longer``, which have one length, or one and a ``shorter`` one.

    ``shorter`` are words that have one character less, by their codes.
    """
    alike = defaultdict(list)
    for one in longer:
        word = one["word"]
        for at, code in enumerate(one["codes"]):
            for other in alike[at, code]:
                if word[:at] == other["word"][:at] and word[at + 1 :] == other["word"][at + 1 :]:
                    yield one, other
            alike[at, code].append(one)
            # Of equal letters in a row, any one can be left out.
            if at == 0 or word[at] != word[at - 1]:
                for other in shorter.get(code, ()):
                    if word[:at] + word[at + 1 :] == other["word"]:
                        yield one, other


def compare_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words listed by gram and length: how many near words each meets, and the most frequent of them."""
    rows = (row for batch in batches for row in batch.to_pylist())
    shorter, last, found = {}, None, []
    for (gram, length), group in groupby(rows, key=lambda row: (row["gram"], row["length"])):
        if last != (gram, length - 1):
            shorter = {}
        words, near = [], defaultdict(lambda: [0, None])
        by_code = defaultdict(list)
        for row in group:
            code, row["codes"] = codes_without_one(row["word"])
            by_code[code].append(row)
            words.append(row)
        for pair in near_words(words, shorter):
            # Two words may meet in several lists; the first that they share counts.
            if next(shared for shared in pair[0]["grams"] if shared in pair[1]["grams"]) == gram:
                for one, other in (pair, pair[::-1]):
                    known = near[one["word"]]
                    known[0] += 1
                    known[1] = min(known[1] or (0, ""), (-other["n"], other["word"]))
        found += [(word, n_near, -n, form) for word, (n_near, (n, form)) in near.items()]
        shorter, last = by_code, (gram, length)
        if len(found) > 10_000:
            yield near_rows(found)
            found = []
    yield near_rows(found)


def near_rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [()] * 4
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["word", "n_near", "form_n", "form"])


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word that the forms lead to from each ``word``, or the word itself.

    Every turn doubles the steps taken.  A form is at least twice as frequent
    as its word, so that a few turns suffice.
    """
    links = checkpointed(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if not moved.where("next is not null").take(1):
            break
        links = moved.drop("next")
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row for each ``word`` of the texts with ``least_length`` letters (2 or more) and ``least_count`` occurrences (``n``).

    ``n_near`` counts the other such words that differ by one inserted, deleted
    or replaced character.  ``form`` is the most frequent of them (the first by
    code point among equals) and ``form_n`` its count, if it occurs ``ratio``
    (2 or more) times as often as the word; both are null otherwise.  ``root``
    is where the forms lead to, the word itself if it has none.  Null and empty
    texts have no words; repeated rows count as often as they occur.
    """
    words = checkpointed(word_counts(docs, least_length, least_count))
    frequent = frequent_grams(words, least_length)

    def list_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [rarest_grams(word, frequent, least_length) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(grams, pa.list_(pa.string()))], ["word", "n", "grams"])

    listed = words.mapInArrow(list_words, "word string, n long, grams array<string>")
    listed = listed.select("word", "n", "grams", F.length("word").alias("length"), F.explode("grams").alias("gram"))
    lists = listed.repartition("gram").sortWithinPartitions("gram", "length")
    near = lists.mapInArrow(compare_lists, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    near = words.join(near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "word", "left")
    more = -F.col("best.n") >= ratio * F.col("n")
    forms = checkpointed(
        near.select(
            "word", F.when(more, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(more, -F.col("best.n")).alias("form_n"),
        )
    )
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
