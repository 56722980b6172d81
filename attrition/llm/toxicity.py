"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read as overlapping windows of words. Each word enters as the vector
of its hash and the sum of the vectors of its hashed four-byte strings, which
lets unseen forms of a known word count. Attention pools the states of a window
into one score, and a text scores as high as its highest window. Training needs
labels of whole texts only: its gradient flows through that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm import shingles
from attrition.llm.recurrent import Adam, Both, Gru, sigmoid

WINDOW, STRIDE = 48, 36
WORD_SLOTS, STRING_SLOTS, VECTOR, STATE = 1 << 14, 1 << 13, 12, 12
TEXTS_PER_CLASS, LEAST_STEPS, TEXTS_PER_STEP, WINDOWS_PER_TEXT = 1500, 240, 48, 8
TOXIC_FROM = 0.7


class Windows:
    """The words of some texts, each once, and the windows in which they stand."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        hashes, firsts, starts, stops = shingles.words(data, offsets)
        words, at, place = np.unique(hashes, return_index=True, return_inverse=True)
        self.words = (words % np.uint64(WORD_SLOTS)).view(np.int64)
        codes = np.concatenate([shingles._BYTE_CODE[data], np.zeros(4, np.uint64)])
        self.lengths = np.maximum(stops[at] - starts[at] - 3, 1)
        self.begins = np.cumsum(self.lengths) - self.lengths
        begin = np.repeat(starts[at] - self.begins, self.lengths) + np.arange(self.lengths.sum())
        string = np.zeros(len(begin), np.uint64)
        for i in range(4):
            string = string * np.uint64(0x9E3779B97F4A7C15) + codes[begin + i]
        self.strings = (shingles.mix(string) % np.uint64(STRING_SLOTS)).view(np.int64)
        counts = np.diff(firsts)
        windows = np.maximum(1, -(-(counts - (WINDOW - STRIDE)) // STRIDE))
        self.text = np.repeat(np.arange(len(counts)), windows)
        begin = (np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
        places = begin + np.arange(WINDOW)[:, None]
        self.mask = places < counts[self.text]
        # The last row stands for padding.
        place = np.append(place, len(words))
        self.places = np.where(self.mask, place[np.where(self.mask, firsts[self.text] + places, len(place) - 1)], len(words))

    def strings_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the four-byte strings of some words stand, and where each word's begin among them."""
        lengths = self.lengths[rows]
        begins = np.cumsum(lengths) - lengths
        return np.repeat(self.begins[rows] - begins, lengths) + np.arange(lengths.sum()), begins


class ToxicityModel:
    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.recurrent = Both(Gru, 2 * VECTOR, STATE, rng)
        self.params = self.recurrent.params | {
            "words": rng.normal(0, 0.02, (WORD_SLOTS, VECTOR)).astype(np.float32),
            "strings": rng.normal(0, 0.02, (STRING_SLOTS, VECTOR)).astype(np.float32),
            "attend": np.zeros(2 * STATE, np.float32),
            "decide": rng.normal(0, 0.1, 2 * STATE).astype(np.float32),
            "prior": np.full(1, -1, np.float32),
        }

    def inputs(self, w: Windows, rows: np.ndarray) -> np.ndarray:
        """The vectors of the distinct words ``rows``; zeros for padding, whose row is the last."""
        out = np.zeros((len(rows), 2 * VECTOR), np.float32)
        real = np.flatnonzero(rows < len(w.words))
        if len(real):
            at, begins = w.strings_of(rows[real])
            out[real, :VECTOR] = self.params["words"][w.words[rows[real]]]
            out[real, VECTOR:] = np.add.reduceat(self.params["strings"][w.strings[at]], begins)
        return out

    def windows(self, x: np.ndarray, places: np.ndarray, mask: np.ndarray, traces=None):
        """Scores before the sigmoid, with what their gradient needs."""
        states = self.recurrent.forward(x, places, mask[:, :, None].astype(np.float32), traces)
        weight = np.where(mask, states @ self.params["attend"], -1e9)
        weight = np.exp(weight - weight.max(0)) * mask
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(0)
        return pooled @ self.params["decide"] + self.params["prior"][0], states, weight, pooled

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One score per text, of its highest window."""
        w = Windows(data, offsets)
        x, found = self.inputs(w, np.arange(len(w.words) + 1)), []
        for i in range(0, len(w.text), 2048):
            found.append(self.windows(x, w.places[:, i : i + 2048], w.mask[:, i : i + 2048])[0])
        best = np.maximum.reduceat(np.concatenate(found), np.flatnonzero(np.diff(w.text, prepend=-1)))
        return sigmoid(best.astype(np.float64))

    def _picked(self, w: Windows, pick: np.ndarray):
        """The words of some windows, their inputs, places among them, and the mask."""
        rows, local = np.unique(w.places[:, pick], return_inverse=True)
        return rows, self.inputs(w, rows), local.reshape(WINDOW, -1), w.mask[:, pick]

    def _learn(self, w: Windows, pick: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        rows, x, local, mask = self._picked(w, pick)
        traces = ([], [])
        logits, states, weight, pooled = self.windows(x, local, mask, traces)
        error = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_pooled = error[:, None] * self.params["decide"]
        d_weight = (states * d_pooled).sum(2)
        d_logit = weight * (d_weight - (weight * d_weight).sum(0))
        d_states = weight[:, :, None] * d_pooled + d_logit[:, :, None] * self.params["attend"]
        d_x, grads = self.recurrent.backward(d_states, x, local, mask[:, :, None].astype(np.float32), traces)
        grads |= {"decide": pooled.T @ error, "prior": error.sum(keepdims=True), "attend": np.einsum("tb,tbs->s", d_logit, states)}
        grads |= {"words": np.zeros_like(self.params["words"]), "strings": np.zeros_like(self.params["strings"])}
        real = rows < len(w.words)
        rows, d_x = rows[real], d_x[real]
        np.add.at(grads["words"], w.words[rows], d_x[:, :VECTOR])
        at, _ = w.strings_of(rows)
        np.add.at(grads["strings"], w.strings[at], np.repeat(d_x[:, VECTOR:], w.lengths[rows], axis=0))
        return grads

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 4) -> None:
        """Learn from whole texts. Of a long text, WINDOWS_PER_TEXT random windows are read per epoch."""
        rng, adam = np.random.default_rng(seed), Adam(self.params, tables=("words", "strings"))
        encoded = [t.encode() for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])])
        w = Windows(np.frombuffer(b"".join(encoded), np.uint8), offsets)
        first = np.searchsorted(w.text, np.arange(len(texts) + 1))
        steps = -(-len(texts) // TEXTS_PER_STEP)
        for epoch in range(max(4, -(-LEAST_STEPS // steps))):
            for batch in np.array_split(rng.permutation(len(texts)), steps):
                pick = [rng.permutation(np.arange(first[i], first[i + 1]))[:WINDOWS_PER_TEXT] for i in batch]
                owner = np.repeat(np.arange(len(batch)), [len(p) for p in pick])
                pick = np.concatenate(pick)
                if epoch:  # at first every window learns its text's label
                    level = self.windows(*self._picked(w, pick)[1:])[0]
                    order = np.lexsort((-level, owner))
                    pick, owner = (a[order][np.flatnonzero(np.diff(owner[order], prepend=-1))] for a in (pick, owner))
                adam.step(self._learn(w, pick, labels[batch][owner]))


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """A model of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1), from at most about ``texts_per_class`` texts of each label.

    The texts are chosen by a hash of their doc_id, before the join, so that no
    other text is moved. Rows without text or label are ignored. A document
    with both labels is toxic, and of several texts with one doc_id the least counts.
    """
    labels = labels.where("toxic in (0, 1)")
    counts = dict(labels.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, texts_per_class / max(counts.get(1, 0), 1)).otherwise(texts_per_class / max(counts.get(0, 0), 1))
    chosen = labels.where(draw < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted(texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect())
    model = ToxicityModel()
    if rows:
        labels = np.array([row.toxic for row in rows])
        model.fit([row.text for row in rows], labels)
        if 0 < labels.sum() < len(labels):
            # The sample has more toxic texts than the table; scores follow the table.
            model.params["prior"] += np.float32(np.log(counts[1] / counts[0]) - np.log(labels.sum() / (1 - labels).sum()))
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns, score (0 to 1) and predicted (1 from TOXIC_FROM on) of each text of ``docs``.

    Texts without words get the score of an empty window.
    """
    shared, kept = docs.sparkSession.sparkContext.broadcast(model), list(keep)
    source = docs.select(*[c.alias(name) for name, c in keep.items()], F.col("text").cast("string").alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(data, offsets) for _, data, offsets in shingles.text_chunks(batch.column("text"))]
            found = np.concatenate([np.zeros(0), *found])
            columns = [*[batch.column(name) for name in kept], pa.array(found), pa.array((found >= TOXIC_FROM).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score", "predicted"])

    return source.mapInArrow(rate, f"{schema}, score double, predicted int")
