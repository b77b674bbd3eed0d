"""Keep one of each group of near-equal lines in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.llm.blocks import SPACE, TextBlock, band_keys, mix, span_hashes, text_blocks
from geoslab.llm.tiles import PART_MEMBERS, crowded_tiles, links_in_tiles, placements
from geoslab.operators.components import connected_components
from geoslab.session import materialize

#: Characters of a shingle; one begins at every character.
CHARACTERS = 5
PERCENT = 75
#: With 24 bands of 5 values, lines at the threshold share a key with a chance of 998 in 1000, and
#: lines at a similarity of 0.85 with one of 999998 in 1000000.
BANDS, BAND_ROWS = 24, 5
#: A key's lower half sketches the line: one bit of each of 27 MinHash values, and the size's power of two.
SKETCH_BITS = 27
#: The most that sketches may lose of the lines at the threshold.
SKETCH_MISSES = 0.0003
#: Shorter lines stay when repeated lines are dropped: headings, list marks and replies recur by chance.
LEAST_CHARACTERS = 20
#: Lines that a task remembers, so as not to give the keys of a frequent line again and again.
REMEMBERED = 1 << 18
BLOCK_BYTES = 1 << 17

_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def line_shingles(low: TextBlock, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the 5 characters from every character on, and where those of each line begin and end.

    A line with fewer characters is one shingle.
    """
    lead = (low.data & 0xC0) != 0x80
    lead[starts] = True
    at = np.flatnonzero(lead)
    width = np.diff(at, append=len(low.data))
    codes = np.zeros(len(at) + CHARACTERS, np.uint64)
    codes[:len(at)] = low.data[at]
    wide = np.flatnonzero(width > 1)
    for k in range(1, 4):
        wide = wide[width[wide] > k]
        codes[wide] |= low.data[at[wide] + k].astype(np.uint64) << np.uint64(8 * k)
    first, last = np.searchsorted(at, starts), np.searchsorted(at, ends)
    short = np.flatnonzero(last - first < CHARACTERS)
    hashes, whole = np.zeros(len(at), np.uint64), np.zeros(len(short), np.uint64)
    for k in range(CHARACTERS):
        hashes = hashes * _BASE + codes[k:k + len(at)]
        whole = whole * _BASE + np.where(first[short] + k < last[short], codes[first[short] + k], np.uint64(0))
    hashes[first[short]] = whole
    return mix(hashes), first, np.maximum(last - CHARACTERS + 1, first + 1)


def shingle_sets(lines: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each line of a binary column, sorted; no line may be empty."""
    for block in text_blocks(lines.cast(pa.large_binary()).view(pa.large_string())):
        hashes, first, last = line_shingles(block, block.bounds[:-1], block.bounds[1:])
        spans = list(zip(first.tolist(), last.tolist()))
        for begin, end in spans:
            hashes[begin:end].sort()
        new = np.append(True, hashes[1:] != hashes[:-1])
        new[first] = True
        for begin, end in spans:
            yield hashes[begin:end][new[begin:end]]


def sketched_keys(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each line, one key for each band of MinHash values, with the line's sketch in the lower half."""
    values = np.empty((len(first), BANDS * BAND_ROWS), np.uint32)
    if not len(first):
        return values[:, :BANDS].astype(np.int64)
    seeds = mix(np.arange(1, 2 * values.shape[1] + 1, dtype=np.uint64)).astype(np.uint32)
    upper = np.append(hashes >> np.uint64(32), np.uint64(0)).astype(np.uint32)
    edges = np.stack([first, last], 1).reshape(-1)
    for k in range(values.shape[1]):
        values[:, k] = np.minimum.reduceat((upper ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint32(1)), edges)[::2]
    bits = (values[:, :4 * SKETCH_BITS:4] & 1).astype(np.int64) << np.arange(SKETCH_BITS)
    sketch = bits.sum(1) | np.minimum(np.log2(last - first).astype(np.int64), 31) << SKETCH_BITS
    return (band_keys(values.astype(np.uint64), BAND_ROWS) >> 32 << 32) | sketch[:, None]


def _lines(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Starts, ends, ids, rows and numbers of the lines with text; numbers count all lines that aren't empty."""
    starts, ends, rows = block.pieces(_NEWLINE)
    solid = np.concatenate([[0], np.cumsum(~SPACE[block.data])])
    full = np.flatnonzero(solid[ends] > solid[starts])
    row = np.searchsorted(rows, full, "right") - 1
    starts, ends = starts[full], ends[full]
    return starts, ends, span_hashes(block.data, starts, ends).view(np.int64), row, full - rows[row]


def document_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line, id) for lines with text; ``line`` counts those that aren't empty, equal lines have equal ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                _, _, line_ids, row, number = _lines(block)
                yield pa.RecordBatch.from_arrays([pa.array(ids[block.first + row]), pa.array(number), pa.array(line_ids)],
                                                 ["doc_id", "line", "id"])

    return (documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
            .mapInArrow(read, "doc_id long, line long, id long"))


def line_keys(documents: DataFrame) -> DataFrame:
    """(id, key) for every line with text and each of its bands; a line that recurs may come more than once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                starts, ends, ids, _, _ = _lines(block)
                if len(seen) > REMEMBERED:
                    seen.clear()
                new = []
                for k, x in enumerate(ids.tolist()):
                    if x not in seen:
                        seen.add(x)
                        new.append(k)
                if new:
                    keys = sketched_keys(*line_shingles(block.lowered(), starts[new], ends[new]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[new], BANDS)), pa.array(keys.reshape(-1))], ["id", "key"])

    return documents.where("doc_id is not null and text is not null").select("text").mapInArrow(read, "id long, key long")


def least_agreeing(percent: int) -> int:
    """How many bits of their sketches near-equal lines have in common, but for a chance of 3 in 10000."""
    same, chance = (1 + percent / 100) / 2, 0.0
    for bits in range(SKETCH_BITS):
        chance += comb(SKETCH_BITS, bits) * same ** bits * (1 - same) ** (SKETCH_BITS - bits)
        if chance > SKETCH_MISSES:
            return bits
    return SKETCH_BITS


def likely_members(ids: np.ndarray, keys: np.ndarray, least: int) -> np.ndarray:
    """Which rows, sorted by key, have another line in the same band whose sketch allows for near-equality.

    Bands with more rows than a tile's part are not looked into: all their rows count.
    """
    band, sketch = keys >> 32, keys & ((1 << SKETCH_BITS) - 1)
    begins = np.flatnonzero(np.diff(band, prepend=band[0] - 1))
    stop = np.repeat(np.append(begins[1:], len(band)), np.diff(begins, append=len(band)))
    found = stop - np.repeat(begins, np.diff(begins, append=len(band))) > PART_MEMBERS
    at, step = np.flatnonzero(~found), 1
    while len(at := at[at + step < stop[at]]):
        other = at + step
        near = (SKETCH_BITS - np.bitwise_count(sketch[at] ^ sketch[other]) >= least) & (ids[at] != ids[other])
        found[at[near]] = found[other[near]] = True
        step += 1
    return found


def line_candidates(keys: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(id, size, keys): lines that may have near-equals, with the bands where these are."""
    least = least_agreeing(percent)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            ids, keys = np.append(ids, batch.column(0).to_numpy()), np.append(keys, batch.column(1).to_numpy())
            # The last band may go on in the next batch.
            done = int(np.searchsorted(keys, keys[-1] >> 32 << 32)) if len(keys) else 0
            if done:
                yield picked(ids[:done], keys[:done])
                ids, keys = ids[done:], keys[done:]
        if len(keys):
            yield picked(ids, keys)

    def picked(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        new = np.append(True, (np.diff(keys) != 0) | (np.diff(ids) != 0))
        ids, keys = ids[new], keys[new]
        found = likely_members(ids, keys, least)
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(2 << (keys[found] >> SKETCH_BITS & 31)), pa.array(keys[found] >> 32)],
                                          ["id", "size", "key"])

    return (keys.repartition(F.shiftright("key", 32)).sortWithinPartitions("key", "id")
            .mapInArrow(pick, "id long, size long, key long")
            .groupBy("id").agg(F.first("size").alias("size"), F.collect_set("key").alias("keys")))


def _line_contents(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Place the lines of ``wanted`` (doc_id, lines) in their tiles, each with its text, A-Z in lower case."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                low = block.lowered()
                starts, ends, rows = low.pieces(_NEWLINE)
                ids = span_hashes(block.data, starts, ends).view(np.int64)
                placed = []
                for row in range(block.rows):
                    for line in batch.column(1)[block.first + row].as_py():
                        at = rows[row] + line["line"]
                        if at >= rows[row + 1] or ids[at] != line["id"]:
                            continue  # another text with the same doc_id
                        content = low.data[starts[at]:ends[at]].tobytes()
                        placed += [(key, pair, line["id"], content) for key, pair, _ in placements(line["id"], line["tiles"])]
                if placed:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*placed), kinds)],
                                                     ["key", "pair", "id", "content"])

    return (documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("text", "lines")
            .mapInArrow(place, "key long, pair long, id long, content binary"))


def repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, line, group_id, kept) for lines of ``documents`` (doc_id, text) that have near-equals elsewhere.

    Lines are near-equal when the sets of their shingles have an intersection of at least ``percent`` of
    the union, or through lines in between.  The first by doc_id and line is kept.  Rows without a doc_id
    or text and blank lines are left out; every other line takes part.
    A ``percent`` below 75 is refused, as the bands would miss lines.
    """
    if percent < PERCENT:
        raise ValueError(f"The bands find lines from {PERCENT} percent on")
    lines = materialize(document_lines(documents), "lines")
    distinct = materialize(lines.groupBy("id").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies")), "distinct-lines")
    candidates = materialize(line_candidates(line_keys(documents), percent), "line-candidates")
    wanted = (distinct.select("id", "first").join(crowded_tiles(candidates), "id")
              .groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "id", "tiles")).alias("lines")))
    links = materialize(links_in_tiles(_line_contents(documents, wanted), shingle_sets, percent), "line-links")
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    groups = (distinct.select("id", "first", "copies").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .where("copies > 1 or component is not null").select("id", "first", F.coalesce("component", "id").alias("group_id")))
    first = groups.groupBy("group_id").agg(F.min("first").alias("stays"))
    members = groups.select("id", "group_id").join(first, "group_id")
    return lines.select("doc_id", "line", "id").join(members, "id").select(
        "doc_id", "line", "group_id", (F.struct("doc_id", "line") == F.col("stays")).alias("kept"))


def drop_repeated_lines(documents: DataFrame, percent: int = PERCENT, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``documents`` without lines that are near-equal to an earlier one, with all columns.

    Lines of fewer than ``least_characters`` characters stay.  Rows whose every word goes this way are
    dropped, as copies of other documents.  Texts without such
    lines stay as they are, null texts too.  ``n_chars``, where it exists, follows the text.
    """
    drops = (repeated_lines(documents, percent).where("not kept").groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("line")).alias("gone")).select(F.col("doc_id").alias("id"), "gone"))

    @F.pandas_udf("string")
    def without(texts, gone):
        def one(text, lines):
            if text is None or lines is None:
                return text
            lines, number, kept = set(lines), -1, []
            for part in text.split("\n"):
                number += bool(part)
                if not part or len(part) < least_characters or number not in lines:
                    kept.append(part)
            return "\n".join(kept)
        return texts.combine(gone, one)

    rows = documents.select(F.struct("*").alias("row")).join(drops, F.col("row.doc_id") == F.col("id"), "left")
    rows = rows.withColumn("rest", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(without("row.text", "gone")))
    text = {"text": F.col("rest"), "n_chars": F.length("rest")}
    kinds = dict(documents.dtypes)
    return rows.where(F.col("gone").isNull() | F.col("rest").rlike(r"[^\x20\x09-\x0D]")).select(*[
        (text[x].cast(kinds[x]) if x in text and (x == "text" or "text" in kinds) else F.col("row")[x]).alias(x) for x in documents.columns])
