"""Packing of tokenized documents into training sequences with bounded memory.

Each task keeps a fixed number of open windows.  A document's ids go to the
window they fit best; when none has room, the fullest window is filled up with
their head and emitted, and the tail is placed anew.  At the end of a
partition the leftovers of all open windows are merged into full sequences, and
the last remainder is cut at powers of two.  So no sequence needs padding, and
nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from trendlake.llm.words import text_bytes

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Words whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 1_500_000
#: Longer words, in bytes, are looked up each time, so that the remembered ones stay small.
LONG_WORD = 64
#: Latin characters that composition leaves as they are and that become one lower-case character.
LATIN = "!-~\u00a1-\u012f\u0131-\u017f"
FLUSH_BYTES = 16 << 20
ID_BYTES = 4


def latin_pattern(settings: dict) -> regex.Pattern | None:
    """How a tokenizer cuts lower-cased Latin words, if all it does to the parts is to spell them by bytes."""
    normal = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
    cutting = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    if normal != ["NFC", "Replace", "Lowercase"] or [step["type"] for step in cutting] != ["Split", "ByteLevel"]:
        return None
    return regex.compile(cutting[0]["pattern"]["Regex"])


class WordIds(dict):
    """Maps a word (bytes) to its token ids, as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and joins nothing across it, so a text's
    ids are those of its words in order.  Latin words are cut here and go
    straight to the tokenizer's model, which is twice as fast.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        # Spark runs one task for each core; threads of its own only slow the tokenizer down.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self.pattern = latin_pattern(settings)
        special = "|".join(regex.escape(token["content"]) for token in settings["added_tokens"])
        self.latin = re.compile(f"(?!.*(?:{special}))[{LATIN}]+" if special else f"[{LATIN}]+").fullmatch
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xA1, 0x180)}
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if len(word) > LONG_WORD:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
            self.parts.clear()
        if self.pattern and self.latin(text):
            ids = b"".join(map(self._part, self.pattern.findall(text.lower())))
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part if part.isascii() else part.translate(self.spelling)
            ids = self.parts[part] = array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
        return ids

    def of(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.__getitem__, words))


#: The ids a worker process has looked up, by tokenizer file; they serve all tasks it runs.
_KNOWN: dict[str, WordIds] = {}


class Packer:
    """Places pieces (document, start, ids, tokens of the document) into windows of ``size`` ids."""

    def __init__(self, size: int, windows: int):
        self.size, self.windows = size, windows
        self.open: list[list] = []  # each: ids used, then its pieces
        self.full: list[list[tuple]] = []

    def add(self, doc: int | None, ids: bytes, end: bytes) -> None:
        ids += end
        total, start = len(ids) // ID_BYTES, 0
        while start < total:
            start += self._place(doc, start, ids, total)

    def _place(self, doc: int | None, start: int, ids: bytes, total: int) -> int:
        """Place as much of a document's ids from ``start`` on as goes into one window; returns how many."""
        count = total - start
        if count >= self.size:
            self.full.append([(doc, start, ids[start * ID_BYTES : (start + self.size) * ID_BYTES], total)])
            return self.size
        fitting = [window for window in self.open if window[0] + count <= self.size]
        if fitting:
            window = max(fitting, key=lambda w: w[0])
        elif len(self.open) < self.windows:
            self.open.append(window := [0])
        else:
            window = max(self.open, key=lambda w: w[0])
            count = self.size - window[0]
        window[0] += count
        window.append((doc, start, ids[start * ID_BYTES : (start + count) * ID_BYTES], total))
        if window[0] == self.size:
            self.open.remove(window)
            self.full.append(window[1:])
        return count

    def close(self) -> None:
        """Merge the open windows into full ones, and cut the remainder at powers of two."""
        pieces = [piece for window in sorted(self.open, key=lambda w: -w[0]) for piece in window[1:]]
        left = sum(len(ids) for _, _, ids, _ in pieces) // ID_BYTES
        self.open = []
        sequence, room = [], 0
        for doc, start, ids, total in pieces:
            while ids:
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    sequence = []
                    self.full.append(sequence)
                part, ids = ids[: room * ID_BYTES], ids[room * ID_BYTES :]
                count = len(part) // ID_BYTES
                sequence.append((doc, start, part, total))
                start, room, left = start + count, room - count, left - count


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, size: int = 4096, windows: int = 32) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``size`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence.  Every document ends with ``end_id``, so a null or empty text is
    that one id.  Sequences hold ``size`` ids, or a power of two at the end of
    a partition.  The tokenizer must drop white space.
    """
    tokenizer_json = Path(tokenizer_file).read_text()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_json not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[tokenizer_json] = WordIds(tokenizer_json)
        known, packer = _KNOWN[tokenizer_json], Packer(size, windows)
        sequence_id, waiting = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for doc, data in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), strict=True):
                ids = known.of(data.split())
                packer.add(doc, ids, end)
                waiting += len(ids)
                if waiting > FLUSH_BYTES:
                    yield rows(packer.full, sequence_id)
                    sequence_id, waiting, packer.full = sequence_id + len(packer.full), 0, []
        packer.close()
        yield rows(packer.full, sequence_id)

    def rows(sequences: list[list[tuple]], first_id: int) -> pa.RecordBatch:
        out: list[tuple] = []
        for number, pieces in enumerate(sequences, first_id):
            offset = 0
            for doc, start, ids, total in pieces:
                length = len(ids) // ID_BYTES
                out.append((doc, start, length, ids, total, number, offset))
                offset += length
        columns = list(zip(*out, strict=True)) or [()] * 7
        kinds = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
