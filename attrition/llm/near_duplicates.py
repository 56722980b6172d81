"""Near-duplicate grouping of texts with SetSketch registers.

Two texts are linked when the Jaccard similarity of their distinct five-word
shingles is at least 75 %. Every text gets a SetSketch: per register the
smallest of exponentially distributed shingle hashes, stored as a truncated
logarithm. Sketches of two parts of a text merge by taking the larger
registers, and equal registers are as likely as the texts are similar. So:

1. texts with the same shingle set form one class, and only one member of each
   class goes on;
2. classes that agree on all registers of some band share a bucket;
3. in each bucket every class is paired with the bucket's most central class
   (the one whose buckets are largest in total), not with all others;
4. a pair's similarity is estimated by maximum likelihood from how many
   registers are larger, smaller and equal, given both set sizes; pairs far
   below the threshold go;
5. the other pairs are confirmed on the full shingle sets, and confirmed links
   give connected components;
6. classes that still share a bucket across components are compared exactly:
   sorted from rare to common, two shingle sets this similar must share one of
   their first few shingles, so joining on those finds every missing link.
   The smaller set needs fewer of them than the larger one, so texts that have
   most of their wording in common, like form letters, don't meet there unless
   they are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.shingles import distinct_shingles, mix, shingle_sets, text_chunks
from attrition.llm.storage import save

SIMILAR_PERCENT = 75
# 28 bands of 4 registers: a pair at 75 % misses every band about twice in 100,000.
BANDS, BAND_REGISTERS = 28, 4
REGISTERS = BANDS * BAND_REGISTERS
# Register r stores floor(1 - log_BASE(minimum)) of hashes with rate RATE.
BASE, RATE = 1.001, 50.0
# Estimates have a standard deviation of about 0.04; pairs go four of these below the threshold.
ESTIMATE_MARGIN = 0.17
FREQUENCY_SLOTS = 1 << 18

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash long, registers binary"


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers (one row per set) of the sets that begin at ``starts``."""
    lowest = np.empty((len(starts), REGISTERS), np.uint64)
    product = np.empty_like(hashes)
    for i, factor in enumerate(_MULTIPLIERS):
        np.multiply(hashes, factor, out=product)
        lowest[:, i] = np.minimum.reduceat(product, starts)
    uniform = (lowest.astype(np.float64) + 0.5) / 2.0**64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 2.0**-53)) / RATE
    levels = np.floor(1 - np.log(exponential) / np.log(BASE))
    return np.clip(levels, 0, 65535).astype(">u2")


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, data, offsets in text_chunks(batch.column(1)):
            found, bounds = distinct_shingles(data, offsets)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            sketches = np.full(len(sizes), None, object)
            marks = np.zeros(len(sizes), np.int64)
            if len(filled):
                starts = bounds[:-1][filled]
                for row, sketch in zip(filled, registers(found, starts), strict=True):
                    sketches[row] = sketch.tobytes()
                marks[filled] = np.add.reduceat(mix(found ^ np.uint64(0x5DEECE66D)), starts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(sizes)), pa.array(sizes), pa.array(marks), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "registers"],
            )


def sketch_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash and registers of each text; none for a text without words."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_sketch_batches, _SKETCH_SCHEMA)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch pairs whose set sizes are known."""
    larger, smaller = (left > right).sum(1), (left < right).sum(1)
    equal = left.shape[1] - larger - smaller
    u = n_left / (n_left + n_right)
    v = 1 - u

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-12, 1 - 1e-12) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j):
        p, q = chance(u - v * j), chance(v - u * j)
        return larger * np.log(p) + smaller * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u2").astype(np.int32).reshape(-1, REGISTERS)
            for c in ("left", "right")
        )
        near = estimate_similarity(left, right, *(batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")))
        yield batch.select(["a", "b"]).filter(pa.array(near >= SIMILAR_PERCENT / 100 - ESTIMATE_MARGIN))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 128):  # bounds the memory that the sets take
            part = batch.slice(first, 128)
            keep = []
            for x, y in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return save(both.mapInArrow(_confirmed, "a long, b long"), "similar-pairs")


def _shingle_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            found, _ = distinct_shingles(data, offsets)
            counts += np.bincount((found % np.uint64(FREQUENCY_SLOTS)).view(np.int64), minlength=FREQUENCY_SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """(id, size, place, shingle): of each set, as many of its rarest shingles as similar sets can't all lack.

    Rarity is read off a table of hashed counts of fixed size. It orders all
    shingles alike, which is what the search relies on; a collision only makes
    a rare shingle look common.
    """
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    table = texts.mapInArrow(_shingle_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    frequency = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, data, offsets in text_chunks(batch.column("text")):
                found, bounds = distinct_shingles(data, offsets)
                common = frequency.value[(found % np.uint64(FREQUENCY_SLOTS)).view(np.int64)]
                picked, sizes = [], np.diff(bounds)
                for begin, size in zip(bounds[:-1], sizes, strict=True):
                    # Sets with a shared part of at least SIMILAR_PERCENT of the larger one.
                    prefix = size - -(-size * SIMILAR_PERCENT // 100) + 1 if size else 0
                    order = np.argsort(common[begin : begin + size], kind="stable")[:prefix]
                    picked.append(found[begin : begin + size][order])
                lengths = [len(x) for x in picked]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids[first : first + len(sizes)], lengths)),
                        pa.array(np.repeat(sizes, lengths)),
                        pa.array(np.concatenate([np.arange(n) for n in lengths])),
                        pa.array(np.concatenate(picked).view(np.int64)),
                    ],
                    names=["id", "size", "place", "shingle"],
                )

    return texts.mapInArrow(rarest, "id long, size long, place long, shingle long")


def shingle_meetings(rare: DataFrame) -> DataFrame:
    """Rows of ``rare`` (shingle, id, size, place, component) joined with those of larger texts in other groups.

    A set shares at least 2 * SIMILAR_PERCENT / (100 + SIMILAR_PERCENT) of its
    shingles with a similar one that isn't smaller, so the first one they share
    stands early in the smaller set. For each shingle, the texts outside its
    largest group meet the others; texts of one group never meet each other.
    """
    rare = rare.withColumn("early", (100 + SIMILAR_PERCENT) * F.col("place") <= (100 - SIMILAR_PERCENT) * F.col("size"))
    largest = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.max("early").alias("early")).groupBy("shingle")
    largest = largest.agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups"), F.max("early").alias("met")
    )
    largest = save(largest.where("groups > 1 and met").select("shingle", "main"), "shared-shingles")
    open_rows = save(rare.join(largest, "shingle"), "open-shingles")
    smaller = open_rows.where("early").drop("early")
    larger = open_rows.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "size", "place", "component", "main")])
    outside = smaller.where("component <> main").join(larger, "shingle")
    inside = smaller.where("component = main").join(larger.where("component_b <> main_b"), "shingle")
    return outside.unionByName(inside).where("component <> component_b and size <= size_b")


def _crossing_pairs(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of texts in different groups that may be similar going by the first rare shingle they share.

    All shingles that two sets share stand at or after that one, so its places
    bound how many there can be.
    """
    rare = _rare_shingles(texts).join(groups, "id", "left")
    rare = save(rare.select("shingle", "id", "size", "place", F.coalesce("component", "id").alias("component")), "rare-shingles")
    most_shared = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    return (
        shingle_meetings(rare)
        .where((100 + SIMILAR_PERCENT) * most_shared >= SIMILAR_PERCENT * (F.col("size") + F.col("size_b")))
        .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that the document reaches over
    links, ``kept`` marks the document that carries it. Texts that are null,
    empty or white space have no shingles and stand alone. Rows with the same
    doc_id count as one document. A row without a doc_id can't be named in a
    group: it gets a null component and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = save(sketch_texts(docs), "sketches")
    named = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = save(
        named.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id"), F.min("registers").alias("registers")),
        "classes",
    )
    width = 2 * BAND_REGISTERS
    bands = nodes.select(
        "id",
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + i * width, width)) for i in range(BANDS)])
        ).alias("bucket"),
    )
    shared = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = save(bands.join(shared, "bucket"), "buckets")
    central = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    weighted = save(shared.select("bucket", "id").join(central, "id"), "weighted-buckets")
    pivots = weighted.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
    pivots = pivots.select("bucket", (-F.col("top.id")).alias("pivot"))
    stars = (
        weighted.join(pivots, "bucket")
        .where("id <> pivot")
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        .distinct()
    )
    sized = nodes.select("id", "n_shingles", "registers")
    near = (
        stars.join(sized.toDF("a", "n_a", "left"), "a")
        .join(sized.toDF("b", "n_b", "right"), "b")
        .where(100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b"))
        .select("a", "b", "n_a", "n_b", "left", "right")
        .mapInArrow(_promising, "a long, b long")
    )
    sharing = save(shared.select(F.col("id").alias("doc_id")).distinct(), "sharing-ids")
    texts = save(docs.join(sharing, "doc_id", "left_semi"), "sharing-texts")
    links = _confirm(save(near, "near-pairs"), texts)
    groups = save(connected_components(links), "groups")

    placed = shared.select("bucket", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = save(placed, "placed-buckets")
    split = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    unsettled = placed.join(split.select("bucket"), "bucket", "left_semi").select(F.col("id").alias("doc_id")).distinct()
    unsettled = texts.join(save(unsettled, "unsettled-ids"), "doc_id", "left_semi")
    links = links.unionByName(_confirm(save(_crossing_pairs(unsettled, groups), "crossing-pairs"), texts))
    groups = save(connected_components(links), "groups")

    classes = nodes.select("set_hash", "n_shingles", "id").join(groups, "id", "left")
    classes = save(
        classes.select("set_hash", "n_shingles", F.coalesce("component", "id").alias("component_id")), "class-components"
    )
    placed = sketches.select("doc_id", "n_shingles", "set_hash").join(classes, ["set_hash", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, same columns.

    Rows that repeat a kept doc_id go too; rows without a doc_id stay.
    """
    kept = near_duplicate_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(save(kept, "kept-ids"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
