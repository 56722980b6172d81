"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
the product of their vectors, shifted by two, one and no places, so that order
counts. The sum over a text's runs is its profile, the sum over a language's
training texts is the language's, and a text gets the language whose profile
has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.shingles import text_chunks

DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 1000
UNKNOWN = "und"
_SYMBOLS = 128
# Bounds of one step: bytes and number of texts, and different letter runs looked at together.
_CHUNK_BYTES, _CHUNK_TEXTS, _RUNS_AT_ONCE = 1 << 19, 1 << 10, 1 << 13


@cache
def _letter_codes() -> np.ndarray:
    """Symbol of every code point: 0 for what isn't a letter, else one for its lower-case form."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % (_SYMBOLS - 27)
    return codes


@cache
def _letter_vectors() -> np.ndarray:
    """Per place in a run of three, the shifted vectors; what isn't a letter has one too, as the edge of a word."""
    vectors = np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (_SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(vectors, 2 - place, axis=1) for place in range(3)])


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``text_chunks`` of few enough texts to hold all their profiles."""
    for begin in range(0, len(column), _CHUNK_TEXTS):
        for first, data, offsets in text_chunks(column.slice(begin, _CHUNK_TEXTS), _CHUNK_BYTES):
            yield begin + first, data, offsets


def profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One profile of length 1 per UTF-8 text; all zeros for a text without letters."""
    n_texts = len(offsets) - 1
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.searchsorted(heads, offsets)
    # A word edge before, between and after the texts keeps their letters apart.
    codes = np.zeros(len(points) + n_texts + 1, np.int64)
    owner = np.repeat(np.arange(n_texts), np.diff(bounds))
    at = np.arange(len(points)) + owner + 1
    codes[at] = _letter_codes()[points]
    middle = codes[at] > 0
    at, owner = at[middle], owner[middle]
    runs = (codes[at - 1] * _SYMBOLS + codes[at]) * _SYMBOLS + codes[at + 1]
    seen = np.zeros(_SYMBOLS**3, bool)
    seen[runs] = True
    used = np.flatnonzero(seen)
    column = np.zeros(_SYMBOLS**3, np.int32)
    column[used] = np.arange(len(used))
    column = column[runs]
    first, second, third = _letter_vectors()
    bundled = np.zeros((n_texts, DIMENSIONS), np.float32)
    for begin in range(0, len(used), _RUNS_AT_ONCE):
        part = used[begin : begin + _RUNS_AT_ONCE]
        here = (column >= begin) & (column < begin + len(part))
        counts = np.bincount(owner[here] * len(part) + column[here] - begin, minlength=n_texts * len(part))
        bound = first[part // _SYMBOLS**2] * second[part // _SYMBOLS % _SYMBOLS] * third[part % _SYMBOLS]
        bundled += counts.reshape(n_texts, len(part)).astype(np.float32) @ bound
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages in ascending order and their profiles, from ``docs`` (doc_id, text, lang).

    At most about ``texts_per_language`` texts of each language are used, chosen
    by a hash of their doc_id. Rows without a text or language are ignored.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = dict(docs.groupBy("lang").count().collect())
    if not counts:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1_000_000

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sums = np.array(batch.column("lang").to_pylist()), {}
            for first, data, offsets in _chunks(batch.column("text")):
                found = profiles(data, offsets)
                here = langs[first : first + len(found)]
                for lang in set(here):
                    sums[lang] = sums.get(lang, 0) + found[here == lang].sum(0, dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                names=["lang", "total"],
            )

    rows = docs.where(draw < F.element_at(share, F.col("lang"))).mapInArrow(total, "lang string, total array<double>").collect()
    langs = sorted({row.lang for row in rows})
    # Sums are rounded so that the order in which tasks end can't change them.
    sums = np.round([np.sum(sorted(row.total for row in rows if row.lang == lang), axis=0) for lang in langs], 6)
    return langs, (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def identify(docs: DataFrame, langs: list[str], learned: np.ndarray, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns, lang_pred and score (the cosine, 0 to 1) of each text of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((np.array([*langs, UNKNOWN], object), learned))
    kept = list(keep)
    source = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("string").alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = model.value
        for batch in batches:
            best, score = np.full(batch.num_rows, len(known)), np.zeros(batch.num_rows)
            for first, data, offsets in _chunks(batch.column("text")):
                if len(known):
                    found = profiles(data, offsets)
                    cosines, rows = found @ known.T, slice(first, first + len(found))
                    best[rows] = np.where(found.any(1), cosines.argmax(1), len(known))
                    score[rows] = np.where(found.any(1), np.clip(cosines.max(1), 0, 1), 0)
            columns = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(score)], names=[*kept, "lang_pred", "score"]
            )

    return source.mapInArrow(classify, f"{schema}, lang_pred string, score double")
