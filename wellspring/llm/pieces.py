"""SentencePiece BPE encoding and decoding with a prefix table.

Merging pairs by priority gives every prefix of a text exactly one last piece.
An automaton lists the pieces that end at each character; the last piece of the
prefix is the one that is compatible with the last piece of what stands before
it. The ids follow by walking back from the end, in time linear in the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as S
from sentencepiece import sentencepiece_model_pb2 as model_format

from wellspring.llm.buffers import documents, per_document

T = TypeVar("T")
SPACE = "▁"
_NORMAL, _BYTE = 1, 6
# Encoded spellings to remember per worker. Beyond them a new table is begun, and
# the full one is kept for as long: what recurs moves over, the rest is forgotten.
REMEMBERED = 300_000
# Pairs of pieces to remember the compatibility of; beyond them all are forgotten.
PAIRS = 2_000_000
# Marks a character that no piece holds; it is written as bytes.
_BYTES = -1


class Remembered:
    """What ``make`` gives for a text's parts, looked up where it is known."""

    def __init__(self, make: Callable[[str], T]) -> None:
        self.make = make
        self.new: dict[str, T] = {}
        self.old: dict[str, T] = {}

    def of(self, parts: list[str]) -> list[T]:
        if len(self.new) > REMEMBERED:
            self.new, self.old = {}, self.new
        new, old, out = self.new, self.old, []
        for part in parts:
            entry = new.get(part)
            if entry is None:
                entry = old.get(part)
                if entry is None:
                    entry = self.make(part)
                if len(part) < 64:
                    new[part] = entry
            out.append(entry)
        return out


_UNIT = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback, a space put
    before the text and no other normalisation."""

    def __init__(self, model: bytes) -> None:
        read = model_format.ModelProto()
        read.ParseFromString(model)
        rules = read.normalizer_spec
        if (read.trainer_spec.model_type != 2 or not read.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces):
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        self.piece = [p.piece for p in read.pieces]
        self.length = [len(p.piece) for p in read.pieces]
        self.score = [p.score for p in read.pieces]
        self.id = {p.piece: i for i, p in enumerate(read.pieces) if p.type == _NORMAL}
        self.byte_id = {int(p.piece[3:5], 16): i for i, p in enumerate(read.pieces) if p.type == _BYTE}
        byte = {i: b for b, i in self.byte_id.items()}
        # What each id stands for in a decoded text, and its number as text.
        self.spelling = [bytes([byte[i]]) if i in byte else p.replace(SPACE, " ").encode()
                         for i, p in enumerate(self.piece)]
        self.number = [str(i) for i in range(len(self.piece))]
        # Runs of spaces merge last and by themselves, so they are kept apart.
        self.runs = {len(p): i for p, i in self.id.items() if not p.strip(SPACE)}
        if any(SPACE in p[1:] for p in self.id if p.strip(SPACE)):
            raise ValueError("pieces may hold a space only at their start")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            # A piece that merging its own characters doesn't give is never reached.
            if len(piece) == 1 or piece.strip(SPACE) and self.merged(list(piece)) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.numbers = Remembered(lambda unit: np.array(self.unit(unit), "<i4").tobytes())
        self.written = Remembered(self.entry)

    def merged(self, parts: list[str]) -> list[str]:
        """Merge neighbours, highest score first and leftmost among equals."""
        while True:
            best, at = float("-inf"), -1
            for i in range(len(parts) - 1):
                found = self.id.get(parts[i] + parts[i + 1])
                if found is not None and self.score[found] > best:
                    best, at = self.score[found], i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two pieces stay as they are when their text is merged.
        At a text's start or behind a character written as bytes, ``left`` is
        ``_BYTES`` and the right piece is tested alone."""
        apart = [self.piece[i] for i in (left, right) if i != _BYTES]
        return self.merged(list("".join(apart))) == apart

    def word(self, text: str) -> list[int]:
        """Ids of a text whose only space, if any, is its first character."""
        last = [_BYTES] * (len(text) + 1)
        pairs, done = self.pairs, -1
        for end, (length, piece) in self.automaton.iter(text):
            if end == done:
                continue
            before = last[end + 1 - length]
            pair = before << 20 | piece
            fits = pairs.get(pair)
            if fits is None:
                if len(pairs) >= PAIRS:
                    pairs.clear()
                fits = pairs[pair] = self.compatible(before, piece)
            if fits:
                last[end + 1] = piece
                done = end
        ids: list[int] = []
        end = len(text)
        while end:
            piece = last[end]
            if piece == _BYTES:
                ids += [self.byte_id[b] for b in reversed(text[end - 1].encode())]
                end -= 1
            else:
                ids.append(piece)
                end -= self.length[piece]
        ids.reverse()
        return ids

    @lru_cache(maxsize=4096)
    def spaces(self, count: int) -> tuple[int, ...]:
        """Ids of a run of spaces. All its merges have one score, so the leftmost
        neighbours that fit always go first; left of the next space none are left."""
        runs: list[int] = []
        for _ in range(count):
            size = 1
            while runs and runs[-1] + size in self.runs:
                size += runs.pop()
            runs.append(size)
        return tuple(self.runs[n] for n in runs)

    def unit(self, text: str) -> list[int]:
        """Ids of a run of spaces and the word behind it."""
        word = text.lstrip(SPACE)
        count = len(text) - len(word)
        if not count:
            return self.word(word)
        ids = self.word(SPACE + word)
        if count == 1:
            return ids
        if ids[0] == self.runs[1]:
            return [*self.spaces(count), *ids[1:]]
        return [*self.spaces(count - 1), *ids]

    def units(self, text: str) -> list[str]:
        """Parts of a text that merge independently: no piece holds a space
        behind another character, and none holds a line break."""
        return _UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.numbers.of(self.units(text))), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids: bytes are read as UTF-8, spaces restored and the one
        put before the text taken away."""
        return self.spelled(ids).decode("utf-8", "replace").removeprefix(" ")

    def spelled(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.spelling[i] for i in ids])

    def entry(self, unit: str) -> tuple[str, str, int]:
        """A unit's ids as written, its decoded text and the number of ids."""
        ids = self.unit(unit)
        return ",".join([self.number[i] for i in ids]), self.spelled(ids).decode("utf-8", "replace"), len(ids)

    def digests(self, text: str) -> tuple[int, str, str]:
        """``(ids, sha256 of the ids, sha256 of the decoded text)``."""
        found = self.written.of(self.units(text))
        numbers, spelled, counts = zip(*found, strict=True) if found else ((), (), ())
        return (sum(counts), hashlib.sha256(",".join(numbers).encode()).hexdigest(),
                hashlib.sha256("".join(spelled).removeprefix(" ").encode()).hexdigest())


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per model and worker, so that its tables outlive a batch."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file, by default the one in the folder ``TOKENIZER_DIR`` names. It
    is read once where the job starts and travels with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, carry: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of every whole text. Null reads as empty and has none."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        coded = [_codec(model).encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *coded])))]

    return per_document(docs, [S.StructField("ids", S.ArrayType(S.IntegerType()))], compute, carry or ["doc_id"])


FIELDS = [S.StructField("n_tokens", S.LongType()), S.StructField("ids_sha256", S.StringType()),
          S.StructField("decoded_sha256", S.StringType())]


def encoded_digests(docs: DataFrame, model: bytes, carry: list[str] | None = None) -> DataFrame:
    """Encode and decode every whole text; return counts and digests of both.
    Null reads as empty, which has no ids."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [_codec(model).digests(t.as_py() or "") for t in texts]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return per_document(docs, FIELDS, compute, carry or ["doc_id"])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encoded_digests(documents(spark, folder), read_model())
