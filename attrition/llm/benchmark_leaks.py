"""Finding test items inside long training texts.

An item is contained in a document when at least 75 % of its distinct
five-word shingles occur there. MinHash compares sets of like size well, but a
test item is tiny beside a long document. So items are partitioned by size, and
for a partition with items of up to ``u`` shingles every document is read as
overlapping windows of ``2u`` shingles, one of which holds any such item whole.
An item and that window then agree on each MinHash value with a chance of 0.19
or more. Agreement on any one value makes a candidate, and candidates are
confirmed on the full shingle sets of item and document.

Documents are scanned where they lie, without a shuffle. Items travel to the
executors in blocks of bounded size, one scan per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.shingles import shingle_sets, shingles, text_chunks

CONTAINED_PERCENT = 75
ITEMS_PER_BLOCK = 20_000
# (1 - 0.19) ** 48: an item at the threshold goes unseen about once in 25,000 times.
HASHES = 48
SMALLEST_PARTITION = 8

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class _Lookup:
    """Hash values and the items they stand for, with a bit table that turns most others away."""

    values: np.ndarray
    items: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.values, kind="stable")
        self.values, self.items = self.values[order], self.items[order]

    @cached_property
    def known(self) -> np.ndarray:
        """Made where it is first used, so that it never travels with the items."""
        table = np.zeros(1 << (64 * len(self.values) + 1).bit_length(), bool)
        table[(self.values & np.uint64(len(table) - 1)).view(np.int64)] = True
        return table

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values & np.uint64(len(self.known) - 1)).view(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` and the items found there."""
        at = np.flatnonzero(self.known[self._slots(values)])
        first, last = (np.searchsorted(self.values, values[at], side) for side in ("left", "right"))
        n = last - first
        return np.repeat(at, n), self.items[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]


class ItemIndex:
    """The items of one block, partitioned by size."""

    def __init__(self, ids: list, texts: list):
        self.ids = np.array([-1 if i is None else i for i in ids], np.int64)
        self.known_id = np.array([i is not None for i in ids], bool)
        self.sets = shingle_sets(pa.array(texts, pa.string()))
        sizes = np.array([len(x) for x in self.sets])
        tiny = np.flatnonzero((sizes > 0) & (sizes <= SMALLEST_PARTITION))
        # Sets this small are looked up whole.
        self.tiny = _Lookup(np.concatenate([np.empty(0, np.uint64), *[self.sets[i] for i in tiny]]), np.repeat(tiny, sizes[tiny]))
        self.partitions: dict[int, list[_Lookup]] = {}
        upper = 2 * SMALLEST_PARTITION
        while (sizes > upper // 2).any():
            members = np.flatnonzero((sizes > upper // 2) & (sizes <= upper))
            if len(members):
                self.partitions[upper] = [
                    _Lookup(np.array([(self.sets[i] * factor).min() for i in members]), members) for factor in _MULTIPLIERS
                ]
            upper *= 2

    def candidates(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (document, item) pairs, as rows, that agree on a value."""
        counts = np.diff(bounds)
        at, items = self.tiny.find(found)
        pairs = [np.stack([np.searchsorted(bounds, at, "right") - 1, items], 1)]
        for upper, lookups in self.partitions.items():
            steps = -(-counts // upper)
            owner = np.repeat(np.arange(len(counts)), steps)
            if not len(owner):
                continue
            starts = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)) * upper
            joined = np.flatnonzero(owner[1:] == owner[:-1])
            product = np.empty_like(found)
            for factor, lookup in zip(_MULTIPLIERS, lookups, strict=True):
                np.multiply(found, factor, out=product)
                lowest = np.minimum.reduceat(product, starts)
                windows = lowest.copy()
                windows[joined] = np.minimum(lowest[joined], lowest[joined + 1])
                at, items = lookup.find(windows)
                pairs.append(np.stack([owner[at], items], 1))
        return np.unique(np.concatenate(pairs), axis=0)

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) for each item that a text of the column contains."""
        for first, data, offsets in text_chunks(column):
            found, bounds = shingles(data, offsets)
            document, own = -1, None
            for row, item in self.candidates(found, bounds):
                if row != document:
                    document, own = row, np.unique(found[bounds[row] : bounds[row + 1]])
                shared = len(np.intersect1d(own, self.sets[item], assume_unique=True))
                if 100 * shared >= CONTAINED_PERCENT * len(self.sets[item]):
                    yield first + int(row), int(item), shared


def _blocks(items: DataFrame) -> Iterator[ItemIndex]:
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    n = -(-items.count() // ITEMS_PER_BLOCK)
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        yield ItemIndex([r[0] for r in rows], [r[1] for r in rows])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and contained item: doc_id, item_id, n_shared, n_item, containment.

    Null, empty and blank texts contain nothing and are contained in nothing.
    An item with fewer than five words is found only in a text with the same
    words and no others. Repeated rows of either table give repeated results.
    """
    schema = "doc_id long, item_id long, n_shared long, n_item long, containment double"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            for batch in batches:
                index, ids = shared.value, batch.column("doc_id")
                hits = np.array(list(index.leaks(batch.column("text"))), np.int64).reshape(-1, 3)
                sizes = np.array([len(index.sets[i]) for i in hits[:, 1]], np.int64)
                items = pa.array(index.ids[hits[:, 1]], mask=~index.known_id[hits[:, 1]])
                columns = [ids.take(pa.array(hits[:, 0])), items, pa.array(hits[:, 2]), pa.array(sizes)]
                share = pa.array(hits[:, 2] / np.maximum(sizes, 1))
                yield pa.RecordBatch.from_arrays([*columns, share], names=["doc_id", "item_id", "n_shared", "n_item", "containment"])

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text contains none of the items."""
    for index in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches, shared=shared):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in shared.value.leaks(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
