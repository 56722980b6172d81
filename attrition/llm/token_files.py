"""Texts as one long stream of token ids, in compressed blocks that decode on their own.

The stream holds the documents in ascending doc_id order, each closed by an end
id. Its file format is a folder with two Parquet tables:

* ``blocks``: shard, block, first (place of the block's first id in its shard),
  doc_ids, lengths (ids per document), payload (see ``range_coder``) and crc32
  of the ids. A block holds whole documents. Its place and lane states are the
  checkpoint from which any task can decode it without the others.
* ``frequencies``: token and count, the one table that all blocks share.

Shards follow each other in doc_id order.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.batches import row_slices
from attrition.llm.range_coder import FrequencyTable, decode, encode
from attrition.llm.storage import save, shared_folder

END_ID = 1
TOKENS_PER_BLOCK = 1 << 17
CACHED_WORDS = 400_000
BYTES_AT_ONCE = 4 << 20
_ASCII_PIECES = re.compile(r"[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")
_TOKENS = "shard int, block int, first long, doc_ids array<long>, lengths array<int>, ids binary, counts binary"
_BLOCKS = "shard int, block int, first long, doc_ids array<long>, lengths array<int>, payload binary, crc32 long"


class WordTokenizer:
    """Token ids of whole texts, remembering those of words it has seen.

    For tokenizers that lower-case and whose tokens never reach across a space or
    line break and don't depend on what is beyond one. Arrow splits the texts and
    lists their distinct words, so that each is looked up once per call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode new pieces, those of letters alone many at a time, told apart by the tokens that end a word."""
        plain = [w for w in pieces if w.isalpha()]
        other = [w for w in pieces if not w.isalpha()]
        groups = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(group) or ends[-1] != len(ids):
                other += group
                continue
            raw, begin = ids.tobytes(), 0
            for word, end in zip(group, (4 * ends).tolist(), strict=True):
                self.known[word] = raw[begin:end]
                begin = end
        self.known.update(zip(other, [ids.tobytes() for ids in self._ids(other)], strict=True))

    def _learn(self, words: list[str]) -> None:
        """Encode new words, most of them from the pieces that the tokenizer would split them into."""
        split = {w: pieces for w in words if len(pieces := _pieces(w)) > 1}
        new = {piece for pieces in split.values() for piece in pieces}.union(w for w in words if w not in split)
        self._learn_pieces(list(new.difference(self.known)))
        for word, pieces in split.items():
            self.known[word] = b"".join([self.known[piece] for piece in pieces])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers. A null text has none."""
        texts = texts.fill_null("")
        # Names of special tokens in other letters aren't those tokens, so such texts keep their capitals.
        special = pc.match_substring(texts, "<|")
        plain = pc.replace_substring(pc.ascii_lower(pc.if_else(special, "", texts)), "\n", " ")
        split = pc.split_pattern(plain, " ")
        coded = split.flatten().dictionary_encode()
        words, known = coded.dictionary.to_pylist(), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
            known[""] = b""
        missing = [w for w in words if w not in known]
        if missing:
            self._learn(missing)
        found = [known[w] for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool, begins = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        ids = pool[np.repeat(begins[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        encoded = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            encoded[i] = self._ids([texts[i].as_py()])[0].tobytes()
        return encoded


def _pieces(word: str) -> list[str]:
    """Parts of a word that are encoded each on their own: runs of letters, single digits, runs of other signs.

    This holds for ASCII without apostrophes, which begin endings such as 's. Of
    other words only a final point or comma is split off, if a letter still stands
    before it once the word is normalized: a dotted capital I ends in a dot above
    in lower case, and the mark would join that.
    """
    if word.isascii() and "'" not in word:
        return _ASCII_PIECES.findall(word)
    marked = word[-1] in ".," and "'" not in word and unicodedata.normalize("NFC", word[-2:-1].lower())[-1:].isalpha()
    return [word[:-1], word[-1]] if marked else [word]


@cache
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def _tokenized(path: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = _worker_tokenizer(path), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, parts, block, first = [], [], 0, 0
        counts = np.zeros(max(tokenizer.size, END_ID + 1), np.int64)

        def flush(last: bool = False):
            nonlocal counts
            lengths, ids = [len(p) // 4 for p in parts], b"".join(parts)
            counts += np.bincount(np.frombuffer(ids, "<u4"), minlength=len(counts))
            row = [[shard], [block], [first], [doc_ids], [lengths], [ids], [counts.tobytes() if last else None]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            arrays = [pa.array(v, t) for v, t in zip(row, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["shard", "block", "first", "doc_ids", "lengths", "ids", "counts"])

        held = 0
        for batch in batches:
            for rows in row_slices(batch, "text", BYTES_AT_ONCE):
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), tokenizer.encode(rows.column("text")), strict=True):
                    if held >= TOKENS_PER_BLOCK:
                        yield flush()
                        doc_ids, parts, block, first, held = [], [], block + 1, first + held, 0
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
        if parts:
            yield flush(last=True)

    return tokenize


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the shards' counts, which stand in the last block of each."""
    rows = [np.frombuffer(counts.as_py(), np.int64) for batch in batches for counts in batch.column("counts")]
    counts = np.sum(rows, 0) if rows else np.zeros(0, np.int64)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token", "count"])


def _table(frequencies: DataFrame) -> FrequencyTable:
    """Its rows are bounded by the vocabulary."""
    rows = frequencies.toArrow()
    tokens = rows.column("token").to_numpy()
    counts = np.zeros(int(tokens.max(initial=END_ID)) + 1, np.int64)
    counts[tokens] = rows.column("count").to_numpy()
    counts[END_ID] = max(1, counts[END_ID])
    return FrequencyTable(counts)


@dataclass(frozen=True)
class TokenFiles:
    """A written token stream."""

    spark: SparkSession
    path: str

    def blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCKS).parquet(f"{self.path}/blocks")

    def documents(self) -> DataFrame:
        """Per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

        Every block is decoded and held against its checksum; a mismatch raises.
        """
        blocks = self.blocks()
        # One row per shard, of which there are as many as tasks wrote the stream.
        sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).collect()
        starts, total = {}, 0
        for shard, size in sorted(sizes):
            starts[shard], total = total, total + size
        table = self.spark.sparkContext.broadcast(_table(self.spark.read.parquet(f"{self.path}/frequencies")))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = np.array(row["lengths"], np.int64)
                    ids = decode(row["payload"], int(lengths.sum()), table.value).astype("<u4").tobytes()
                    if zlib.crc32(ids) != row["crc32"]:
                        raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
                    ends = np.cumsum(lengths)
                    sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths, strict=True)]
                    begins = starts[row["shard"]] + row["first"] + ends - lengths
                    columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(begins), pa.array(lengths), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

        return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str | None = None) -> TokenFiles:
    """Encode all texts of ``docs`` (doc_id, text) to a new folder, by default in the shared folder.

    ``tokenizer_path`` is a tokenizers file that every executor can open. A null
    text counts as empty and leaves just its end id. Rows without a doc_id come
    first; rows with the same doc_id stand together, in the order of a hash of
    their texts.
    """
    spark = docs.sparkSession
    path = path or f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tokens = save(ordered.mapInArrow(_tokenized(tokenizer_path), _TOKENS), "token-ids")
    counts = tokens.where("counts is not null").select("counts").mapInArrow(_count, "token long, count long").groupBy("token")
    frequencies = counts.agg(F.sum("count").alias("count"))
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [x.as_py() for x in batch.column("ids")]
            payload = [encode(np.frombuffer(x, "<u4"), table.value) for x in raw]
            kept = [batch.column(i) for i in range(5)]
            sums = pa.array([zlib.crc32(x) for x in raw], pa.int64())
            yield pa.RecordBatch.from_arrays([*kept, pa.array(payload, pa.binary()), sums], names=[*batch.schema.names[:5], "payload", "crc32"])

    tokens.mapInArrow(compress, _BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    return TokenFiles(spark, path)
