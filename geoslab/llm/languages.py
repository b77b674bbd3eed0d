"""Identify the language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.llm.blocks import TextBlock, span_hashes, text_blocks

GRAMS = (2, 3)
BITS = 14
SMOOTHING = 0.5
UNKNOWN = "und"

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*b"abcdefghijklmnopqrstuvwxyz"]] = True


def gram_slots(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(slots, rows) of the character n-grams of a block in lower case, one pair for each length."""
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    row = np.searchsorted(block.bounds, at, "right") - 1
    at, row = np.append(at, len(block.data)), np.append(row, -1)
    for n in GRAMS:
        if len(at) > n:
            inside = np.flatnonzero((row[:-n] == row[n - 1:-1]))
            hashes = span_hashes(block.data, at[inside], at[inside + n])
            yield (hashes >> np.uint64(64 - BITS)).astype(np.int64), row[inside]


def has_letters(block: TextBlock) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(_ASCII_LETTER[block.data])])[block.bounds]
    found = np.diff(total) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, block.text(row).decode("utf-8", "replace")))
    return found


def gram_counts(documents: DataFrame) -> DataFrame:
    """(lang, slot, n): how often n-grams of each slot occur in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            names = sorted(set(langs))
            number = np.array([names.index(x) for x in langs])
            for block in text_blocks(batch.column(1)):
                for slots, rows in gram_slots(block.lowered()):
                    lang = number[block.first + rows]
                    sums = np.bincount((lang << BITS) + slots, minlength=len(names) << BITS).reshape(len(names), -1)
                    for k in np.unique(lang):
                        totals[names[k]] = totals.get(names[k], 0) + sums[k]
        for lang, sums in totals.items():
            slots = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(sums[slots])],
                                             ["lang", "slot", "n"])

    return (documents.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")))


def fit_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``documents`` (text, lang) and their matrix of log-probabilities, slots by languages.

    The counts are of all texts; the matrix has 16384 rows whatever their number.
    """
    counts = gram_counts(documents).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(langs)), SMOOTHING)
    np.add.at(table, (counts["slot"].to_numpy(int), counts["lang"].map(langs.index).to_numpy(int)), counts["n"].to_numpy(float))
    return langs, np.log(table / table.sum(0)).astype(np.float32) if langs else table.astype(np.float32)


def identify_languages(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``documents`` (doc_id, text).

    ``score`` is the probability of the language among those learned, all equally likely beforehand.
    Texts that are null or have no letter, and all texts if nothing was learned, are ``und`` with score 0.
    """
    langs, table = model
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                low = block.lowered()
                sums = np.zeros((block.rows, max(1, len(langs))))
                for slots, rows in gram_slots(low) if langs else ():
                    for k in range(len(langs)):
                        sums[:, k] += np.bincount(rows, table[:, k][slots], block.rows)
                best = sums.argmax(1)
                chance = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                known = has_letters(low) & bool(langs)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows),
                    pa.array([langs[k] if yes else UNKNOWN for k, yes in zip(best, known)], pa.string()),
                    pa.array(np.where(known, chance, 0.0))], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")
