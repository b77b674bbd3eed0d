"""Join documents whose sets of word shingles overlap."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.llm.blocks import band_keys, list_column, minima, shingle_hashes, span_hashes, text_blocks
from geoslab.llm.tiles import crowded_tiles, links_in_tiles, placements
from geoslab.operators.components import connected_components
from geoslab.session import materialize

WORDS = 5
PERCENT = 75
#: With 27 bands of 3 values, a pair at the threshold shares no tile with a chance of 4 in 10 million.
BANDS, BAND_ROWS = 27, 3
BATCH_BYTES = 1 << 24


def _shingles(column: pa.Array, words: int):
    for block in text_blocks(column):
        low = block.lowered()
        starts, ends, bounds = low.words()
        yield block, *shingle_hashes(span_hashes(low.data, starts, ends), bounds, words)


def shingle_sketches(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_id, keys) of each row: size, digest and tile keys of its shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes, bounds in _shingles(batch.column(1), words):
                keys = band_keys(minima(hashes, bounds, BANDS * BAND_ROWS), BAND_ROWS)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in sets], pa.binary()),
                    list_column(keys)], ["doc_id", "n_shingles", "set_id", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id binary, keys array<long>")


def near_duplicate_links(documents: DataFrame, sketches: DataFrame, words: int = WORDS,
                         percent: int = PERCENT) -> DataFrame:
    """(src, dst): links that connect all similar sets, between the smallest doc_id of each distinct set."""
    sets = materialize(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys")), "shingle-sets")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles, ids, rows, size = batch.column(2), batch.column(0).to_pylist(), [], 0
            for block, hashes, bounds in _shingles(batch.column(1), words):
                for row in range(block.rows):
                    content = np.unique(hashes[bounds[row]:bounds[row + 1]]).tobytes()
                    doc_id = ids[block.first + row]
                    for key, pair, _ in placements(doc_id, tiles[block.first + row].as_py()):
                        rows.append((key, pair, doc_id, content))
                        size += len(content)
                        if size > BATCH_BYTES:
                            yield _placed(rows)
                            rows, size = [], 0
            if rows:
                yield _placed(rows)

    wanted = crowded_tiles(sets)
    placed = (documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id")
              .select("id", "text", "tiles").mapInArrow(place, "key long, pair long, id long, content binary"))
    return links_in_tiles(placed, lambda column: (np.frombuffer(x.as_buffer(), np.uint64) for x in column), percent)


def _placed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                      ["key", "pair", "id", "content"])


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    Two documents link when the sets of their ``words``-word shingles, A-Z in lower case, have an
    intersection of at least ``percent`` of the union.  ``component_id`` is the smallest doc_id
    reachable by links.  A text with fewer words is one shingle; a null, empty or blank text has
    none and links with nothing, not even with its like.  A row without a doc_id is its own
    component (null).  An empty table gives an empty table; other columns are not read.
    A ``percent`` below 75 is refused, as the bands would miss pairs.
    """
    if percent < PERCENT:
        raise ValueError(f"The bands find documents from {PERCENT} percent on")
    sketches = materialize(shingle_sketches(documents, words), "shingle-sketches")
    links = materialize(near_duplicate_links(documents, sketches, words, percent), "shingle-links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    joined = connected_components(nodes, links).select(F.col("node").alias("lowest"), "component")
    sets = (sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("lowest"))
            .join(joined, "lowest", "left").select("set_id", F.coalesce("component", "lowest").alias("component")))
    empty = F.col("n_shingles") == 0
    return (sketches.select("doc_id", "n_shingles", F.when(~empty, F.col("set_id")).alias("set_id"))
            .join(sets, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(empty | F.col("doc_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component")).alias("component_id")))
