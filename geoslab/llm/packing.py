"""Pack documents into training sequences of one length, by cutting-stock column generation."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslab.llm.tokens import encoder
from geoslab.session import materialize

SEQUENCE = 2048
#: Piece lengths are planned in steps of this many tokens; a piece leaves less than a step unused.
STEP = 16
END_ID = 1
#: The vocabulary's one special token, which its rank file leaves out.
SPECIAL_TEXT, SPECIAL_ID = "<|endoftext|>", 50256
#: Columns stop entering when the plan is within this share of the best (or within one sequence), when
#: STALLED columns have saved less than this share, or after MOST_COLUMNS.
GAP = 5e-4
STALLED = 500
MOST_COLUMNS = 5_000
RANKED_ROWS = 100_000


def token_pieces(documents: DataFrame, ranks_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document's ids and an end id, cut at multiples of ``sequence``."""
    end, special = (np.array([x], "<u4").tobytes() for x in (END_ID, SPECIAL_ID))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(ranks_file)
        encode = known.encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = special.join(map(encode, (text.as_py() or "").split(SPECIAL_TEXT))) + end
                total = len(ids) // 4
                rows += [(doc_id, at, min(sequence, total - at), zlib.crc32(ids[4 * at:4 * (at + sequence)]), total)
                         for at in range(0, total, sequence)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)
        known.clear()  # the worker process lives on

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{x} long" for x in names))


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits, by knapsack dynamic programming over the capacity."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        values = worth[:fits] + best[room - sizes[:fits]]
        k = int(values.argmax())
        if values[k] > best[room - 1] + 1e-12:
            best[room], last[room] = values[k], k
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(uses, pieces of each size) whose sum meets ``demand`` exactly with few sequences.

    The linear program over patterns starts from one size each.  Its dual prices say what a piece of
    each size is worth, and the best pattern at these prices enters.  If it is worth 1 + g, the plan is
    within a share g of the optimum.  Uses are rounded down, and the few pieces left over are packed largest first.
    """
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    # Slightly unequal demand keeps the program from turning in place among equal plans.
    uses = np.diag(inverse) * (demand + np.linspace(0.01, 0.02, len(sizes)))
    least, before = (demand * sizes).sum() / capacity, np.inf
    for entered in range(MOST_COLUMNS):
        if uses.sum() <= least * (1 + GAP) + 1:
            break
        if entered % STALLED == 0:
            if uses.sum() > before * (1 - GAP):
                break
            before = uses.sum()
        value, pattern = _best_pattern(sizes, inverse.sum(0), capacity)
        if value <= 1 + GAP:
            break
        change = (inverse[:, pattern > 0] * pattern[pattern > 0]).sum(1)
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        columns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    whole = np.floor(np.maximum((inverse * demand).sum(1), 0) + 1e-6).astype(int)
    counts = columns.round().astype(int)
    while ((left := demand - (counts * whole).sum(1)) < 0).any():
        whole[np.flatnonzero((counts[left < 0] > 0).any(0) & (whole > 0))[0]] -= 1
    plan = [(int(n), counts[:, k]) for k, n in enumerate(whole) if n]
    while left.any():
        pattern, room = np.zeros(len(sizes), int), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((times, pattern))
        left = left - times * pattern
    return plan


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` (doc_id, start, length, ...) with sequence_id and offset; no sequence is longer than ``sequence``."""
    spark = pieces.sparkSession
    sized = pieces.withColumn("size", F.ceil(F.col("length") / STEP).cast("int"))
    histogram = sorted(tuple(row) for row in sized.groupBy("size").count().collect())
    if not histogram:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    sizes, demand = (np.array(x) for x in zip(*histogram))
    slots, first, filled = [], 0, np.zeros(len(sizes), int)
    for uses, pattern in cutting_patterns(sizes, demand, sequence // STEP):
        for k in np.flatnonzero(pattern):
            slots.append((int(sizes[k]), int(filled[k]), int(filled[k] + uses * pattern[k]), int(pattern[k]), first))
            filled[k] += uses * pattern[k]
        first += uses
    plan = spark.createDataFrame(slots, "size int, low long, high long, each long, first long")

    lots = 1 + int(demand.sum()) // RANKED_ROWS
    in_lots = sized.withColumn("lot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(lots)))
    before = (in_lots.groupBy("size", "lot").count()
              .select("size", "lot", (F.sum("count").over(Window.partitionBy("size").orderBy("lot")) - F.col("count")).alias("before")))
    ranked = in_lots.withColumn("place", F.row_number().over(Window.partitionBy("size", "lot").orderBy("doc_id", "start")))
    rank = F.col("before") + F.col("place") - 1
    # The plan has a row for each size in each pattern: thousands at most, whatever the number of pieces.
    placed = (ranked.join(F.broadcast(before) if lots * len(sizes) < RANKED_ROWS else before, ["size", "lot"])
              .withColumn("rank", rank).join(F.broadcast(plan), "size").where("rank >= low and rank < high")
              .withColumn("sequence_id", F.expr("first + (rank - low) div each")))
    earlier = Window.partitionBy("sequence_id").orderBy("size", "doc_id", "start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"))


def pack_documents(documents: DataFrame, ranks_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document (doc_id, text) lies in sequences of at most ``sequence`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.  A null or empty text
    has its end id alone.  A long document fills whole sequences, and its rest is packed with others.
    Rows that repeat are packed as often as they occur.  An empty table gives an empty table; other
    columns are not read.
    """
    return pack(materialize(token_pieces(documents, ranks_file, sequence), "token-pieces"), sequence)
