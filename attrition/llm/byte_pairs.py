"""Byte-level byte-pair encoding of whole texts to token ids, and back.

A text is cut into pre-tokens by the vocabulary's split pattern. Inside each
one, the neighbouring tokens whose joined bytes have the lowest rank merge
first, the leftmost of them where ranks tie, until no neighbours join to a known
token. ``RankQueue`` finds the next merge without a search, so a pre-token of a
million bytes, such as a text without spaces, takes time in proportion to it.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.batches import row_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 900_000
LONGEST_CACHED = 64
BYTES_AT_ONCE = 4 << 20
_WORD_BITS = 256


class RankQueue:
    """Places waiting for their merge: a bucket per rank, below a two-level bitmap of the ranks in use.

    A set bit of ``upper`` stands for a word of ``lower`` that isn't 0, and a set
    bit there for a bucket that isn't empty. Finding the first set bit of each
    gives the lowest rank. A bucket yields its leftmost place first.
    """

    def __init__(self, n_ranks: int):
        self.upper = 0
        self.lower = [0] * (n_ranks // _WORD_BITS + 1)
        self.buckets: defaultdict[int, list[int]] = defaultdict(list)

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            word, bit = divmod(rank, _WORD_BITS)
            self.lower[word] |= 1 << bit
            self.upper |= 1 << word
        heappush(bucket, place)

    def pop(self) -> tuple[int, int]:
        """The lowest rank and its leftmost place."""
        word = (self.upper & -self.upper).bit_length() - 1
        bits = self.lower[word]
        rank = word * _WORD_BITS + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        place = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.lower[word] = bits = bits & (bits - 1)
            if not bits:
                self.upper &= self.upper - 1
        return rank, place


class BytePairCodec:
    """Encodes and decodes with one table of ranks, which are the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.queue = RankQueue(len(self.tokens))
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """``path`` holds a base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token.

        Tokens form a linked list by the places where they begin. ``wanted`` holds
        the rank at which each would merge with the next one; a queue entry of
        another rank is stale, as one of its two tokens has changed since.
        """
        ranks, queue, end = self.ranks, self.queue, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        following = [*range(1, end + 1), end]
        before = [*range(-1, end)]
        wanted = [-1] * (end + 1)

        def offer(place: int) -> None:
            middle = following[place]
            rank = ranks.get(piece[place : following[middle]], -1) if middle < end else -1
            wanted[place] = rank
            if rank >= 0:
                queue.push(rank, place)

        for place in range(end):
            offer(place)
        while queue.upper:
            rank, place = queue.pop()
            if wanted[place] != rank:
                continue
            gone = following[place]
            following[place] = after = following[gone]
            before[after] = place
            wanted[gone] = -1
            offer(place)
            if place:
                offer(before[place])
        ids, place = [], 0
        while place < end:
            ids.append(ranks[piece[place : following[place]]])
            place = following[place]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text. Pre-tokens seen before are looked up."""
        known, pieces = self.known, self.split(text)
        if len(known) > CACHED_PIECES:
            known.clear()
        new = set(pieces).difference(known)
        for piece in new:
            known[piece] = np.array(self.merge(piece.encode()), "<i4").tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<i4")
        for piece in new:
            if len(piece) > LONGEST_CACHED:
                del known[piece]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def _worker_codec(path: str) -> BytePairCodec:
    """One codec per Python worker, so that later tasks find the pre-tokens of earlier ones."""
    return BytePairCodec.from_file(path)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs`` (doc_id, text).

    ``ranks_path`` is a rank file that every executor can open. A null text is an
    empty one and has no ids. Repeated rows give repeated results.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(ranks_path)
        for batch in batches:
            for rows in row_slices(batch, "text", BYTES_AT_ONCE):
                ids = [codec.encode(text or "") for text in rows.column("text").to_pylist()]
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to (doc_id, ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(ranks_path)
        for batch in batches:
            for rows in row_slices(batch, "ids", BYTES_AT_ONCE):
                texts = [codec.decode(ids.values.to_numpy()) for ids in rows.column("ids")]
                columns = [rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
