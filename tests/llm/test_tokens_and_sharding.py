"""Token counts, packing, sharding and source mixing: brute-force versions and round trips."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_docs import ODD, documents, sentence
from pyspark.sql import functions as F

from trendlake.llm.mixing import mix_sources, mixed_documents, permuted, source_targets
from trendlake.llm.packing import WordIds, pack_documents
from trendlake.llm.sharding import assign_shards
from trendlake.llm.token_counts import WORD_START, PieceCounter, count_tokens, sentencepiece_vocabulary


def greedy_count(pieces: set[str], word: str) -> int:
    """Pieces of a word by taking the longest that fits, again and again; 1 if it cannot be spelled."""
    text, count = WORD_START + word, 0
    while text:
        fits = [piece for piece in pieces if piece and text.startswith(piece)]
        if not fits:
            return 1
        text, count = text[len(max(fits, key=len)) :], count + 1
    return count


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abc" + WORD_START, max_size=5), max_size=25), st.lists(st.text("abc", min_size=1, max_size=12), max_size=10))
def test_piece_counts_equal_greedy_longest_match(pieces, words):
    counter = PieceCounter(pieces)
    assert [counter[word.encode()] for word in words] == [greedy_count(pieces, word) for word in words]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_characters_without_a_piece_count_by_their_bytes():
    from sentencepiece import SentencePieceProcessor

    file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    counter, model = PieceCounter(sentencepiece_vocabulary(file)), SentencePieceProcessor(model_file=file)
    for word in ("今天天气很好我们一起去公园散步然后回家吃饭看书休息睡觉", "🦩", "🦩🦩", "한국어문장", "x🪿"):
        assert counter[word.encode()] == len(model.encode(word)) > 1


def test_bytes_spell_what_other_pieces_do_not():
    counter = PieceCounter([WORD_START, "a", "é", *(bytes([k]) for k in range(256))])
    assert [counter[word.encode()] for word in ("a", "é", "ê", "aêé")] == [2, 2, 3, 5]


def test_token_counts_of_odd_rows(spark):
    found = count_tokens(documents(spark, ODD), [WORD_START, "o", "n", "e", f"{WORD_START}one"])
    assert Counter(map(tuple, found.collect())) == Counter(
        [(901, 0, 0), (902, 0, 0), (903, 0, 0), (904, 1, 1), (905, 2, 2), (905, 2, 2), (None, 3, 5)]
    )
    assert count_tokens(documents(spark, ODD).limit(0), ["a"]).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_words_have_the_ids_that_the_tokenizer_gives_them():
    settings = Path(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").read_text()
    known, letters = WordIds(settings), [chr(code) for code in range(0xA1, 0x180)]
    words = [a + b + "x1" for a in letters for b in "AÉŽ'9ª"] + ["<|endoftext|>", "a<|endoftext|>b", "L'ÉTÉ's", "e\u0301", "字" * 5000, "long" * 9000]
    for word in words:
        ids = known.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(known.of([word.encode()]), "<u4").tolist() == ids
    assert max(map(len, known)) <= 64


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_packed_pieces_give_back_the_ids_of_every_document(spark):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    chance, tokenizer = random.Random(2), Tokenizer.from_file(file)
    signs = ["Don't", "naïve", "ﬁne", "<s>", "</s>", "x=1;", "42,000", "日本語", "a b", "<|endoftext|>", "é"]
    texts = [(k, sentence(chance, chance.choice([3, 40, 900, 5000])) + " " + " ".join(chance.choices(signs, k=9))) for k in range(30)]
    texts += list(dict.fromkeys(ODD))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents(spark, texts), file).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        pieces[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in texts:
        parts = sorted(pieces[doc_id])
        assert sum((ids for _, ids in parts), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [start for start, _ in parts] == np.cumsum([0, *[len(ids) for _, ids in parts]])[:-1].tolist()
    for parts in sequences.values():
        parts.sort()
        end = sum(length for _, length in parts)
        assert [offset for offset, _ in parts] == np.cumsum([0, *[length for _, length in parts]])[:-1].tolist()
        assert end <= 4096 and end & (end - 1) == 0


def test_shards_are_equal_and_slots_have_no_gaps(spark):
    texts = [(k, "text " * (k % 5)) for k in range(500)] + [(7, "hot")] * 300 + ODD
    found = assign_shards(documents(spark, texts)).collect()
    assert Counter(row.doc_id for row in found) == Counter(doc_id for doc_id, _ in texts)
    shards = defaultdict(list)
    for row in found:
        shards[row.shard].append(row.slot)
    assert len(shards) == 16 and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert assign_shards(documents(spark, texts).limit(0)).count() == 0


def test_a_new_shard_moves_few_documents(spark):
    docs = documents(spark, [(k, "text") for k in range(3000)])
    before, after = ({row.doc_id: row.shard for row in assign_shards(docs, shards).collect()} for shards in (15, 16))
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.35 * len(before)


def test_permutation_visits_every_block_once(spark):
    for size in (1, 2, 3, 100, 257):
        places = spark.range(size).select(permuted("id", F.lit(size).cast("long"), F.lit(5).cast("long")))
        assert sorted(row[0] for row in places.collect()) == list(range(size))


def test_targets_share_by_weight_up_to_the_limit():
    assert source_targets({"a": 100, "b": 100, "c": 100}, 1.5, 2) == pytest.approx({"a": 200, "b": 250 / 3, "c": 500 / 3})
    assert source_targets({None: 10, "a": 0}, 1.5, 2) == {"a": 0.0, None: 15.0}


def test_mix_comes_near_its_targets_and_takes_no_word_too_often(spark):
    chance = random.Random(3)
    texts = [(k, sentence(chance, chance.randrange(5, 900))) for k in range(300)] + ODD
    docs = documents(spark, texts, lambda i: None if i is None or i % 5 == 0 else "abc"[i % 3])
    rows, spans = mix_sources(docs)
    rows, spans = rows.collect(), spans.collect()
    by_row, taken, uses = {row.row: row for row in rows}, Counter(), Counter()
    assert len(rows) == len(texts)
    for span in spans:
        taken[by_row[span.row].source] += span.length
        uses.update((span.row, at) for at in range(span.first, span.first + span.length))
    assert max(uses.values()) <= 2
    assert all(at < by_row[row].size for row, at in uses)
    for source, target in {row.source: row.target for row in rows}.items():
        assert abs(taken[source] - target) <= 128
    again = Counter()
    for span in mix_sources(docs.repartition(5))[1].collect():
        again[span.shard] += span.length
    assert again == Counter({shard: sum(s.length for s in spans if s.shard == shard) for shard in {s.shard for s in spans}})


def test_mixed_documents_hold_the_words_taken(spark):
    chance = random.Random(4)
    docs = documents(spark, [(k, sentence(chance, 200)) for k in range(40)] + ODD)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {row.doc_id: (row.text or "").split() for row in docs.collect()}
    for row in mixed.collect():
        assert set(row.text.split()) <= set(texts[row.doc_id])
    assert mixed_documents(docs.limit(0)).count() == 0
