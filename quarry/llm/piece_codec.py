"""Encoding texts as SentencePiece BPE pieces, with seeded merge dropout, and decoding them.

The pieces of a word grow by merging neighbours, best piece first, from an agenda
of candidate merges.  With dropout a keyed hash of the seed, the word and the
candidate decides which merges are skipped, so each seed cuts words differently,
yet the same way on every machine.  Decoding gives back the exact text, whatever
was skipped.

New words are cut together: those of one length form a matrix, of which each row
makes its best merge per step.  Very long words get an agenda (a heap) of their own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

SPACE = "▁"
#: A word with the spaces before it; line ends and real U+2581 signs stand alone.
UNIT = re.compile(rf"[\n{SPACE}]| *[^ \n{SPACE}]+| +")
#: Texts fall into so many groups by their content; each group of a seed has cuts of its own.
VARIANTS = 4
DROPOUT = 0.1
LONGEST_IN_MATRIX = 32
#: Texts of so many characters are cut up at a time.
CHUNK_CHARS = 3_000_000
NEVER = np.iinfo(np.int32).max


def dropped(key, left, right, limit: int):
    """Whether a keyed hash skips the merge of two pieces; for numbers and for arrays of ``uint64``."""
    wrap = (lambda x: x & 0xFFFFFFFFFFFFFFFF) if isinstance(key, int) else (lambda x: x)
    a, b, c = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
    if not isinstance(key, int):
        a, b, c, shift = (np.uint64(x) for x in (a, b, c, 32))
    else:
        shift = 32
    x = wrap(key * a + left * b + right * c)
    x = wrap((x ^ x >> shift) * a)
    return x >> shift < limit


class PieceCodec:
    """Encoder and decoder for the pieces of a SentencePiece BPE model."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0, most_words: int = 800_000):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.ids, self.rank, self.plain, self.byte_ids = {}, {}, [], [0] * 256
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.plain.append(bytes([int(piece[3:5], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                self.plain.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, -pieces.get_score(i)
                self.plain.append(piece.replace(SPACE, " ").encode())
        self.limit, self.seed, self.most_words = int(dropout * 2 ** 32), seed, most_words
        self.known: list[dict[str, bytes]] = [{} for _ in range(VARIANTS if dropout else 1)]
        self.by_rank = np.array(sorted(self.ids.values(), key=lambda i: -pieces.get_score(i)), dtype=np.int32)
        place = dict(zip(self.by_rank.tolist(), range(len(self.by_rank))))
        self.char_ids = -1 - np.arange(0x110000, dtype=np.int32)
        pairs = {}
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for at in range(1, len(piece)):
                left, right = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = place[i]
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int32)

    def cut(self, word: str, key: int = 0) -> list[str]:
        """The pieces of one word by its agenda; spaces are already U+2581."""
        parts: list[str | None] = list(word)
        size, rank, ids = len(parts), self.rank, self.ids
        after, before = [*range(1, size), -1], [*range(-1, size - 1)]
        agenda = []

        def propose(i: int, j: int) -> None:
            left, right = parts[i], parts[j]
            if left + right in rank and left in ids and right in ids:
                heappush(agenda, (rank[left + right], i, left, right))

        for i in range(size - 1):
            propose(i, i + 1)
        while agenda:
            _, i, left, right = heappop(agenda)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            if self.limit and dropped(key, ids[left], ids[right], self.limit):
                continue
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
                propose(i, after[j])
            if before[i] >= 0:
                propose(before[i], i)
        return [p for p in parts if p is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The rank of each merge that is possible and not skipped, else ``NEVER``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        fine = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        if self.limit:
            fine &= ~dropped(keys, left.astype(np.uint64), right.astype(np.uint64), self.limit)
        return np.where(fine, self.pair_ranks[at], NEVER)

    def cut_alike(self, words: list[str], keys: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
        """Words of one length with their pieces, one row a word, in blocks of words with equally many pieces.

        A character without a piece is ``-1 -`` its code point."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)
        parts, rows = self.char_ids[np.where(points == 32, ord(SPACE), points)], np.arange(len(words))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:], keys[:, None])
        while len(rows):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            rank = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NEVER)
            ended = rank == NEVER
            if ended.any():
                yield [words[r] for r in rows[ended].tolist()], parts[ended]
            going = np.flatnonzero(~ended)
            rows, keys, best, rank, parts, ranks = (x[going] for x in (rows, keys, best, rank, parts, ranks))
            if not len(rows):
                break
            each, column = np.arange(len(rows)), np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, column + (column > best[:, None]), 1)
            parts[each, best] = self.by_rank[rank]
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= best[:, None]), 1)
            for shift in (1, 0):
                some = np.flatnonzero((best >= shift) & (best - shift < ranks.shape[1]))
                at = best[some] - shift
                ranks[some, at] = self._ranks(parts[some, at], parts[some, at + 1], keys[some])

    def _bytes_of(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()]

    def _learn(self, units: set[str], variant: int) -> None:
        known, lengths = self.known[variant], {}
        for unit in units:
            if unit == SPACE:
                known[unit] = np.array(self._bytes_of(unit), dtype=np.int32).tobytes()
            else:
                lengths.setdefault(min(len(unit), LONGEST_IN_MATRIX + 1), []).append(unit)
        salt = self.seed * VARIANTS + variant & 0xFFFFFFFF
        for length, words in lengths.items():
            keys = [zlib.crc32(w.encode(), salt) for w in words]
            if length > LONGEST_IN_MATRIX:
                cuts = (([w], np.array([[self.ids.get(p, -1 - ord(p[0])) for p in self.cut(w.replace(" ", SPACE), k)]],
                                       dtype=np.int32)) for w, k in zip(words, keys))
            else:
                cuts = self.cut_alike(words, np.array(keys, dtype=np.uint64))
            for alike, ids in cuts:
                held, size = ids.tobytes(), 4 * ids.shape[1]
                known.update(zip(alike, (held[i:i + size] for i in range(0, len(held), size))))
                for row in np.flatnonzero(ids.min(1) < 0).tolist():
                    known[alike[row]] = np.array(
                        [i for p in ids[row].tolist() for i in ([p] if p >= 0 else self._bytes_of(chr(-1 - p)))], dtype=np.int32).tobytes()

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        """Piece ids of each text (null for null); as usual for these models, a space is put before a text."""
        at = 0
        while at < len(texts):
            units, size = [], 0
            while at + len(units) < len(texts) and size < CHUNK_CHARS:
                text = texts[at + len(units)]
                units.append(UNIT.findall(" " + text) if text else text if text is None else [])
                size += len(text or "")
            variants = [zlib.crc32(t.encode()) % len(self.known) if t else 0 for t in texts[at:at + len(units)]]
            for variant, known in enumerate(self.known):
                used = set().union(*(u for u, v in zip(units, variants) if u and v == variant))
                if len(known) > self.most_words // len(self.known):  # words in use just now are the common ones
                    known = self.known[variant] = {w: known[w] for w in used & known.keys()}
                self._learn(used - known.keys(), variant)
            for u, v in zip(units, variants):
                yield None if u is None else np.frombuffer(b"".join(map(self.known[v].__getitem__, u)), dtype=np.int32)
            at += len(units)

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def forget_words(self) -> None:
        """Drop the cuts of known words.  A worker lives on after its task, and later jobs need its memory."""
        for known in self.known:
            known.clear()

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.plain.__getitem__, ids.tolist()))[1:].decode()


_codecs: dict[tuple, PieceCodec] = {}


def _codec(model: bytes, dropout: float, seed: int) -> PieceCodec:
    """One codec per worker process and setting."""
    key = (zlib.crc32(model), dropout, seed)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model, dropout, seed)
    return _codecs[key]


class Pieces:
    """Column functions that encode and decode with one model.

    ``model_file`` is a SentencePiece BPE model with byte fallback, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""

    def __init__(self, spark: SparkSession, model_file: str | None = None, dropout: float = DROPOUT, seed: int = 0):
        ship_package(spark)
        with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
            model = spark.sparkContext.broadcast(f.read())

        def encoded(batches: Iterator[pd.Series]) -> Iterator[list[tuple[str | None, np.ndarray | None]]]:
            """Texts with their pieces, in parts of bounded size."""
            codec, part, size = _codec(model.value, dropout, seed), [], 0
            for texts in batches:
                texts = [t if isinstance(t, str) else None for t in texts]
                for text, ids in zip(texts, codec.encode_all(texts)):
                    part.append((text, ids))
                    size += len(text or "")
                    if size >= CHUNK_CHARS:
                        yield part
                        part, size = [], 0
                yield part
                part, size = [], 0
            codec.forget_words()

        @F.pandas_udf("array<int>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in encoded(batches):
                yield pd.Series([ids for _, ids in part], dtype=object)

        @F.pandas_udf("piece_ids array<int>, lossless boolean")
        def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = _codec(model.value, dropout, seed)
            for part in encoded(batches):
                yield pd.DataFrame([(ids, ids is None or codec.decode(ids) == text) for text, ids in part],
                                   columns=["piece_ids", "lossless"])

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                codec = _codec(model.value, dropout, seed)
                yield pd.Series([None if r is None else codec.decode(r) for r in rows], dtype=object)

        self._encode, self._decode, self._checked = encode, decode, checked

    def encode(self, text: Column | str) -> Column:
        """Piece ids of each text; a null text has none (null), an empty one an empty array."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)

    def checked(self, text: Column | str) -> Column:
        """A struct of the piece ids and whether decoding them gives back the text."""
        return self._checked(text)


def encoded_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, the piece ids of the whole text, their number, and whether decoding them gave back the text."""
    coded = docs.select("doc_id", Pieces(docs.sparkSession, seed=seed).checked("text").alias("coded"))
    return coded.select("doc_id", "coded.piece_ids", F.coalesce(F.size("coded.piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
                        "coded.lossless")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as pieces, cut with dropout."""
    return encoded_documents(read_table(spark, base_dir, "documents"))
