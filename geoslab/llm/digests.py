"""Drop exact repeats of texts seen before, by a minimal perfect hash over their digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.llm.blocks import mix
from geoslab.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
BUCKET_DIGESTS = 50_000
#: Positions for each digest that a level places; more make fewer levels and longer bitmaps.
ROOM = 1.5

INDEX = "bucket long, levels array<binary>, digests binary, winners binary"


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each text with white space runs as one space; null counts as empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    return documents.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    h = np.full(len(digests), level + 1, np.uint64)
    for k in range(4):
        h = mix(h + digests[:, k])
    return (h % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Levels of a minimal perfect hash over distinct rows of four 64-bit words, and the slot of each row.

    Each level maps the rows left over to positions and places those alone at theirs.  A row's slot is
    the number of placed positions before its own, so n rows fill exactly the slots 0..n-1.
    """
    levels, slots, left, placed = [], np.zeros(len(digests), np.int64), np.arange(len(digests)), 0
    while len(left):
        size = 8 * int(ROOM * len(left) / 8 + 8)
        at = _positions(digests[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        rank = np.cumsum(alone) - 1 + placed
        here = alone[at]
        slots[left[here]] = rank[at[here]]
        placed, left = placed + int(here.sum()), left[~here]
        levels.append(np.packbits(alone).tobytes())
    return levels, slots


def look_up(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """The slot that the hash names for each row, or -1; a row that isn't a member may get any slot."""
    slots, left, placed = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        at = _positions(digests[left], level, len(alone))
        here = alone[at]
        slots[left[here]] = (np.cumsum(alone) - 1 + placed)[at[here]]
        placed, left = placed + int(alone.sum()), left[~here]
    return slots


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """An index of ``history`` (digest, keep_id), its digests distinct, as one row for each bucket.

    Slots hold the whole digest and the doc_id of the row that stays, in the order of the hash.
    """

    def build(table: pa.Table) -> pa.Table:
        digests, winners = _words(table["digest"]), table["keep_id"].to_numpy()
        levels, slots = perfect_hash(digests)
        order = np.argsort(slots)
        return pa.table({"bucket": table["bucket"][:1], "levels": pa.array([levels], pa.list_(pa.binary())),
                         "digests": [digests[order].tobytes()], "winners": [winners[order].astype(np.int64).tobytes()]})

    return history.select(_bucket(buckets), "digest", "keep_id").groupBy("bucket").applyInArrow(build, INDEX)


def find_winners(index: DataFrame, buckets: int, groups: DataFrame) -> DataFrame:
    """``groups`` (digest, keep_id, copies) with the keep_id that the index holds, where it has the digest."""

    def find(new: pa.Table, known: pa.Table) -> pa.Table:
        new = new.drop_columns("bucket")
        if not new.num_rows or not known.num_rows:
            return new
        digests, keep = _words(new["digest"]), new["keep_id"].to_numpy().copy()
        slots = look_up(known["levels"][0].as_py(), digests)
        there = np.frombuffer(known["digests"][0].as_py(), np.uint64).reshape(-1, 4)
        same = (slots >= 0) & (there[slots] == digests).all(1)
        keep[same] = np.frombuffer(known["winners"][0].as_py(), np.int64)[slots[same]]
        return new.set_column(1, "keep_id", pa.array(keep, pa.int64()))

    return (groups.select(_bucket(buckets), "digest", "keep_id", "copies").groupBy("bucket")
            .cogroup(index.groupBy("bucket")).applyInArrow(find, "digest binary, keep_id long, copies long"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.min("doc_id").cast("long").alias("keep_id"), F.count("*").alias("copies"))


def exact_duplicates(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of both tables (doc_id, text).

    Texts are equal when they agree after each run of white space becomes one space; null counts as
    empty.  Of equal texts, the smallest doc_id of ``history`` stays, or of ``arrivals`` if history has
    none.  ``group_size`` counts both tables.  Of rows that repeat a doc_id, all are kept if that
    doc_id stays.  Rows without a doc_id stay only in groups where no row has one.  Either table may be empty; other columns are not read.
    """
    old, new = (materialize(text_digests(x), "text-digests") for x in (history, arrivals))
    known = materialize(_groups(old), "known-digests")
    buckets = 1 + known.count() // BUCKET_DIGESTS
    index = build_index(known.where("keep_id is not null"), buckets)
    found = materialize(find_winners(index, buckets, _groups(new)), "found-digests")
    groups = known.unionByName(found).groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return old.unionByName(new).join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
