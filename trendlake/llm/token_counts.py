"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match-first tokenization restarts at every piece and rereads
what a failed longer match had covered.  The automaton here reads each byte of
a word once: a trie of the vocabulary whose nodes carry a failure link and the
number of pieces that following it completes.  Counting therefore needs no
pieces to be built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import text_bytes

#: Stands before the first character of a word, so that pieces that start a word differ from the others.
WORD_START = "▁"
#: Words whose counts a task remembers; beyond that it starts anew.
REMEMBERED = 500_000


class PieceCounter(dict):
    """Maps a word (bytes) to its number of pieces, which it computes at the first request.

    ``pieces`` is the vocabulary, with :data:`WORD_START` before pieces that
    start a word.  Pieces for single bytes are given as bytes; with all 256 of
    them every word can be spelled.  A word that the vocabulary cannot spell
    counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[str | bytes]):
        super().__init__()
        self.next: dict[int, int] = {}
        ends = {0: False}
        nodes = 1
        for piece in filter(None, pieces):
            node = 0
            for byte in piece if isinstance(piece, bytes) else piece.encode():
                edge = node << 8 | byte
                if edge not in self.next:
                    self.next[edge] = nodes
                    ends[nodes] = False
                    nodes += 1
                node = self.next[edge]
            ends[node] = True
        self._link(ends)

    def _link(self, ends: dict[int, bool]) -> None:
        """Set each node's failure link (-1: none) and the pieces completed by following it."""
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.next.items():
            children.setdefault(edge >> 8, []).append((edge & 255, node))
        self.fail, self.done = [-1] * len(ends), [0] * len(ends)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children.get(parent, ()):
                waiting.append(node)
                if ends[node]:
                    self.fail[node], self.done[node] = 0, 1
                    continue
                link, done = self.fail[parent], self.done[parent]
                while link >= 0 and (link << 8 | byte) not in self.next:
                    done += self.done[link]
                    link = self.fail[link]
                if link >= 0:
                    self.fail[node], self.done[node] = self.next[link << 8 | byte], done

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self._count(WORD_START.encode() + word)
        return count

    def _count(self, text: bytes) -> int:
        node = count = 0
        for byte in text:
            while (after := self.next.get(node << 8 | byte)) is None:
                if self.fail[node] < 0:
                    return 1
                count += self.done[node]
                node = self.fail[node]
            node = after
        while node:
            if self.fail[node] < 0:
                return 1
            count += self.done[node]
            node = self.fail[node]
        return count


def sentencepiece_vocabulary(path: str) -> list[str | bytes]:
    """The pieces of a SentencePiece model file, without control and unknown symbols; those for single bytes as bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_unused)
    used = [k for k in range(model.get_piece_size()) if not any(test(k) for test in special)]
    # A byte's piece is written like <0x0A>.
    return [bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k) for k in used]


def count_tokens(docs: DataFrame, pieces: list[str | bytes]) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are separated by ASCII white space and counted over the whole text.
    A null, empty or blank text has no words and no tokens.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for batch in batches:
            n_words, n_tokens = [], []
            for data in text_bytes(batch["text"]):
                words = data.split()
                n_words.append(len(words))
                n_tokens.append(sum(map(counter.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
