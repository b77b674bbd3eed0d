"""A text quality classifier: attention-based multiple-instance learning over passages."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.llm.blocks import TextBlock, groups_in_rows, runs, span_hashes, text_blocks

PASSAGE_WORDS = 64
#: The classifier learns from at most this many labelled documents, drawn by a hash of doc_id.
MOST_LABELLED = 3_000
WIDTH, STEPS, RATE, DECAY = 16, 300, 0.02, 1e-4

#: Kinds of bytes that are counted apart: each of these alone, then ranges, then all others.
ALONE = b" \n.,!?'\"-|#*$%&<>@/:;()[]{}=_+\\"
RANGES = ((97, 122), (65, 90), (48, 57), (128, 191), (192, 255))
_KIND = np.full(256, len(ALONE) + len(RANGES))
for _k, (_low, _high) in enumerate(RANGES):
    _KIND[_low:_high + 1] = len(ALONE) + _k
_KIND[[*ALONE]] = np.arange(len(ALONE))
KINDS = len(ALONE) + len(RANGES) + 1
FEATURES = KINDS + 4


def passage_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 64 words, and each row's bounds among the passages.

    They are the shares of each kind of byte, of words that equal the one before and of distinct words,
    word length and passage length.  A row without words has one passage.
    """
    starts, ends, rows = block.words()
    counts = np.diff(rows)
    passages = np.concatenate([[0], np.cumsum(np.maximum(1, -(-counts // PASSAGE_WORDS)))])
    row = runs(rows)
    word = np.arange(len(starts)) - rows[row]
    passage = passages[row] + word // PASSAGE_WORDS
    begins = np.repeat(block.bounds[:-1], np.diff(passages))
    opens = (word % PASSAGE_WORDS == 0) & (word > 0)
    begins[passage[opens]] = starts[opens]
    size = np.diff(np.append(begins, len(block.data)))
    total = passages[-1]
    owner = np.repeat(np.arange(total), size)
    kinds = np.bincount(owner * KINDS + _KIND[block.data], minlength=total * KINDS).reshape(total, KINDS)
    hashes = span_hashes(block.data, starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    first, _, _ = groups_in_rows(hashes, passage)
    words = np.maximum(np.bincount(passage, minlength=total), 1)
    return np.column_stack([
        np.sqrt(kinds / np.maximum(size, 1)[:, None]), np.bincount(passage, again, total) / words,
        np.bincount(passage[first], minlength=total) / words, np.log1p(np.bincount(passage, ends - starts, total) / words),
        np.log1p(words)]).astype(np.float32), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Encodes passages, weighs them by gated attention and scores the weighted sum."""

    def __init__(self, features: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = features.mean(0), features.std(0) + 0.01
        self.weights = {"encode": draw(0, FEATURES ** -0.5, (FEATURES, WIDTH)), "bias": np.zeros(WIDTH),
                        "content": draw(0, WIDTH ** -0.5, (WIDTH, WIDTH)), "gate": draw(0, WIDTH ** -0.5, (WIDTH, WIDTH)),
                        "attend": draw(0, WIDTH ** -0.5, WIDTH), "score": np.zeros(WIDTH), "level": np.zeros(1)}

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, runs(bounds)
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["bias"])
        content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        raw = (content * gate) @ w["attend"]
        share = np.exp(raw - np.maximum.reduceat(raw, bounds[:-1])[bag])
        share /= np.add.reduceat(share, bounds[:-1])[bag]
        whole = np.add.reduceat(share[:, None] * h, bounds[:-1])
        return {"x": x, "h": h, "content": content, "gate": gate, "share": share, "whole": whole, "bag": bag,
                "score": _sigmoid(whole @ w["score"] + w["level"])}

    def gradients(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(features, bounds)
        error = cost * (f["score"] - labels)
        at_whole = np.outer(error, w["score"])[f["bag"]]
        value = (f["h"] * at_whole).sum(1)
        at_raw = f["share"] * (value - np.add.reduceat(f["share"] * value, bounds[:-1])[f["bag"]])
        at_content = np.outer(at_raw, w["attend"]) * f["gate"] * (1 - f["content"] ** 2)
        at_gate = np.outer(at_raw, w["attend"]) * f["content"] * f["gate"] * (1 - f["gate"])
        at_h = (at_whole * f["share"][:, None] + at_content @ w["content"].T + at_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ at_h, "bias": at_h.sum(0), "content": f["h"].T @ at_content,
                "gate": f["h"].T @ at_gate, "attend": (f["content"] * f["gate"]).T @ at_raw,
                "score": f["whole"].T @ error, "level": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> PassageAttention:
        """Adam on the log loss, the two labels weighing alike."""
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            for k, g in self.gradients(features, bounds, labels, cost).items():
                g = g + DECAY * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] -= RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def fit_quality(documents: DataFrame, labels: DataFrame) -> PassageAttention | None:
    """A classifier learned from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    One task fits it, on the passages of at most ``MOST_LABELLED`` documents.  Returns None if no
    labelled document is found.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found, bounds = passage_features(block)
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(block.first, block.rows),
                    pa.array([found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])])], ["quality", "passages"])

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(frames):
            rows = pd.concat(frames)
            bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["passages"]]
            bounds, found = np.cumsum([0, *map(len, bags)]), np.concatenate(bags)
            model = PassageAttention(found).fit(found, bounds, rows["quality"].to_numpy(float))
            yield pd.DataFrame({"model": [pickle.dumps(model)]})

    sample = (labels.where("quality is not null").select("doc_id", F.col("quality").cast("double"))
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
              .join(documents.select("doc_id", "text"), "doc_id"))
    found = (sample.select("text", "quality").mapInArrow(features, "quality double, passages binary")
             .coalesce(1).mapInPandas(fit, "model binary").first())
    return pickle.loads(found["model"]) if found else None


def score_quality(documents: DataFrame, model: PassageAttention | None) -> DataFrame:
    """(doc_id, score, predicted) for each row of ``documents`` (doc_id, text); 1 is good text.

    Every passage of the text counts.  Null and empty texts are scored as an empty passage.  Without a
    model, every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                scores = model.forward(*passage_features(block))["score"] if model else np.full(block.rows, 0.5)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), pa.array(scores.astype(float)),
                    pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")


def keep_good(documents: DataFrame, model: PassageAttention | None) -> DataFrame:
    """The rows of ``documents`` whose text scores 0.5 or more, with all columns and without a shuffle."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                good = model.forward(*passage_features(block))["score"] >= 0.5 if model else np.ones(block.rows, bool)
                yield batch.slice(block.first, block.rows).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)
