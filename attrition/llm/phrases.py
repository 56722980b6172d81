"""Finding phrases: words that stand together far more often than their counts suggest.

Texts repeat themselves, so phrases aren't counted in the texts but in a
dictionary of their parts. A prefix-free parsing cuts every run of words at
trigger pairs, which are two neighbouring words whose joint hash is a multiple
of CHUNK_WORDS. A chunk goes from one trigger pair to the end of the next, so
equal passages fall into equal chunks wherever they stand. The dictionary holds
each distinct chunk with its number of occurrences. A phrase of up to three words
lies whole in the chunk in which it begins. Those that begin in a chunk's closing
trigger pair belong to the next chunk, so each occurrence is counted once.

Phrases are counted by length. One of n words is counted only if both its parts
of n - 1 words may be frequent, by a bitmap of hashes that lets every frequent
part pass and turns away nearly all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm import shingles
from attrition.llm.ranking import first_per_group
from attrition.llm.storage import save

CHUNK_WORDS = 16
LONGEST = 3
OVERLAP = LONGEST - 1
BITS_PER_PHRASE = 16
MOST_BITS = 1 << 29

# A-Z in lower case, a tab as a space, and every mark or line break that ends a run of words as a line feed.
_PLAIN = np.array([*bytes(range(256)).lower()], np.uint8)
_PLAIN[0x09] = 0x20
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A
_BITMAP_BITS = 1 << 15


@dataclass
class Words:
    """The words of many texts: hash, byte range, and which of them follow the one before in the same run."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        data = _PLAIN[data]
        hashes, firsts, starts, stops = shingles.words(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
        joined = np.zeros(len(hashes) + 1, bool)
        joined[1:-1] = (breaks[starts[1:]] == breaks[stops[:-1]]) & (text[1:] == text[:-1])
        return cls(data, hashes, starts, stops, text, joined)

    def phrase_hashes(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on, whether or not they are joined."""
        total = np.zeros(len(self.hashes), np.uint64)
        for i in range(n):
            total[: len(total) - i] = shingles.mix(total[: len(total) - i] + self.hashes[i:])
        return total

    def strings(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from each ``first`` word to its ``last``, with one space between words."""
        begins, sizes = self.starts[first], self.stops[last] - self.starts[first]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])]
        extra = np.concatenate([[False], (data[1:] == 0x20) & (data[:-1] == 0x20)]) if len(data) else np.zeros(0, bool)
        if extra.any():
            bounds -= np.concatenate([[0], np.cumsum(extra)])[bounds]
            data = data[~extra]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in shingles.text_chunks(batch.column("text")):
            words = Words.of(data, offsets)
            trigger = (words.phrase_hashes(2) % np.uint64(CHUNK_WORDS) == 0) & words.joined[1:]
            begins = np.flatnonzero(trigger | ~words.joined[:-1])
            # A chunk that meets another one within its run shares the trigger pair with it.
            following = np.append(begins[1:], len(words.hashes))
            shared = words.joined[following]
            chunks = words.strings(begins, following - 1 + OVERLAP * shared)
            langs = batch.column("lang").take(pa.array(row + words.text[begins]))
            yield pa.RecordBatch.from_arrays([langs, chunks, pa.array(shared)], names=["lang", "chunk", "shared"])


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of ``docs`` (lang, text): lang, chunk, shared, n.

    ``shared`` tells that the chunk's last two words begin the next one too. ``n``
    is the number of occurrences.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))
    chunks = texts.mapInArrow(_chunks, "lang string, chunk string, shared boolean")
    return chunks.groupBy("lang", "chunk", "shared").agg(F.count("*").alias("n"))


def _phrases(n: int, frequent):
    """Phrases of ``n`` words in the chunks, those with a part that can't be frequent left out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in shingles.text_chunks(batch.column("chunk")):
                words = Words.of(data, offsets)
                rows = batch.slice(row, len(offsets) - 1)
                own = np.bincount(words.text, minlength=rows.num_rows) - OVERLAP * rows.column("shared").to_numpy(zero_copy_only=False)
                ends = np.searchsorted(words.text, np.arange(rows.num_rows), "right")
                place = np.arange(len(words.hashes))
                begin = np.searchsorted(words.text, words.text)
                keep = (place - begin < own[words.text]) & (place + n <= ends[words.text])
                if frequent is not None:
                    maybe = np.append(frequent.value.has(words.phrase_hashes(n - 1)), False)
                    keep &= maybe[:-1] & maybe[1:]
                first = np.flatnonzero(keep)
                owner = pa.array(words.text[first])
                columns = [rows.column("lang").take(owner), words.strings(first, first + n - 1), rows.column("n").take(owner)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    return find


@dataclass
class PhraseBitmap:
    """Which hashes may belong to a frequent phrase."""

    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes % np.uint64(8 * len(self.bits))).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    @classmethod
    def of(cls, phrases: DataFrame, n: int) -> PhraseBitmap:
        """Of phrases of ``n`` words, all languages together. MOST_BITS bounds its size, whatever the number of phrases."""
        wanted = max(_BITMAP_BITS, BITS_PER_PHRASE * phrases.count())
        size = min(MOST_BITS, 1 << (wanted - 1).bit_length())

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, data, offsets in shingles.text_chunks(batch.column("phrase")):
                    words = Words.of(data, offsets)
                    first = np.searchsorted(words.text, np.arange(len(offsets) - 1))
                    found = words.phrase_hashes(n)[first] % np.uint64(size)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["place"])

        found = phrases.select("phrase").mapInArrow(places, "place long")
        part, bit = F.expr(f"place div {_BITMAP_BITS}"), F.expr(f"place % {_BITMAP_BITS}")
        bits = np.zeros(size // 8, np.uint8)
        for i, chunk in found.groupBy(part).agg(F.bitmap_construct_agg(bit)).collect():
            bits[i * _BITMAP_BITS // 8 :][: len(chunk)] = np.frombuffer(chunk, np.uint8)
        return cls(bits)


def frequent_phrases(dictionary: DataFrame, least: int) -> list[DataFrame]:
    """For one, two and three words: lang, phrase and f, its number of occurrences, where that is ``least`` or more."""
    counted, frequent = [], None
    for n in range(1, LONGEST + 1):
        found = dictionary.mapInArrow(_phrases(n, frequent), "lang string, phrase string, n long")
        totals = found.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
        counted.append(save(totals, f"phrases-{n}"))
        if n < LONGEST:
            frequent = dictionary.sparkSession.sparkContext.broadcast(PhraseBitmap.of(counted[-1], n))
    return counted


def _product(a: str, b: str) -> Column:
    """Exact for counts below 10 ** 16, also times a million."""
    return F.col(a).cast("decimal(16,0)") * F.col(b).cast("decimal(16,0)")


def score_phrases(counted: list[DataFrame]) -> DataFrame:
    """Phrases of two words or more: lang, phrase, a (occurrences), l and r (those of its parts), score.

    A phrase is cut where that gives the lowest score, or at the first such place.
    """
    scored = None
    for n in range(2, LONGEST + 1):
        phrases = counted[n - 1].withColumnRenamed("f", "a")
        for k in range(1, n):
            left = F.substring_index("phrase", " ", k)
            right = F.substring_index("phrase", " ", k - n)
            for side, part, size in ((f"l{k}", left, k), (f"r{k}", right, n - k)):
                counts = counted[size - 1].select("lang", F.col("phrase").alias("part"), F.col("f").alias(side))
                phrases = phrases.withColumn("part", part).join(counts, ["lang", "part"]).drop("part")
        cuts = []
        for k in range(1, n):
            score = F.call_function("div", _product("a", "a") * F.lit(1_000_000).cast("decimal(7,0)"), _product(f"l{k}", f"r{k}"))
            cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        cut = F.array_min(F.array(*cuts)).alias("cut")
        found = phrases.select("lang", "phrase", "a", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        scored = found if scored is None else scored.unionByName(found)
    return scored


def mine_phrases(docs: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two and three words by score.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score, a million times a * a / (l * r). ``docs`` has lang and text. A
    phrase needs ``least`` occurrences, and goes if a longer frequent phrase that
    holds it has ``absorbed_percent`` of them. A null language is ``und``; null
    and empty texts have no words; repeated rows count each time.
    """
    dictionary = save(parse(docs), "phrase-chunks")
    words = F.size(F.split("chunk", " ")) - F.when(F.col("shared"), OVERLAP).otherwise(0)
    sizes = dictionary.groupBy("lang").agg(F.sum(words * F.col("n")).alias("n"))
    counted = frequent_phrases(dictionary, least)
    parts = F.array(F.substring_index("phrase", " ", LONGEST - 1), F.substring_index("phrase", " ", 1 - LONGEST))
    longer = counted[-1].select("lang", F.explode(parts).alias("phrase"), "f")
    longest = longer.groupBy("lang", "phrase").agg(F.max("f").alias("within"))
    kept = score_phrases(counted).join(longest, ["lang", "phrase"], "left")
    kept = kept.where(F.expr(f"within is null or 100 * within < {absorbed_percent} * a")).drop("within")
    ranked = first_per_group(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
