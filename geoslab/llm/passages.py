"""Find passages that several documents share, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslab.llm.blocks import TextBlock, mix, span_hashes, text_blocks

WINDOW = 32
#: A chunk ends after about one byte in this many.
SPACING = 24
LEAST_CHUNK = 8
#: Shared chunks in a row make a passage from this many bytes on.  As a passage's first and last chunk
#: reach beyond it and differ, about 50 bytes of a shared passage go unseen.
LEAST_BYTES = 100

_GEAR = mix(np.arange(1001, 1257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def chunk_bounds(block: TextBlock) -> np.ndarray:
    """Where chunks begin and end: at the ends of rows, and where the gear hash of the last 32 bytes is low.

    A cut depends on the bytes around it alone, so text inserted earlier moves cuts but changes none.
    Of cuts closer than the least length, the first stays.
    """
    rolling = _GEAR[block.data]
    reach = 1
    while reach < WINDOW:
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint64(reach))
        reach *= 2
    cuts = np.flatnonzero(rolling < np.uint64((1 << 64) // SPACING)) + 1
    cuts = cuts[cuts - block.bounds[np.searchsorted(block.bounds, cuts - 1, "right") - 1] >= WINDOW]
    cuts = cuts[np.diff(cuts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    return np.unique(np.concatenate([block.bounds, cuts]))


def text_chunks(documents: DataFrame) -> DataFrame:
    """(doc_id, start, length, digest) for every chunk of every text, in bytes of UTF-8."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                at = chunk_bounds(block)
                starts, ends = at[:-1], at[1:]
                row = np.searchsorted(block.bounds, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[block.first + row]), pa.array(starts - block.bounds[row]), pa.array(ends - starts),
                    pa.array(span_hashes(block.data, starts, ends).view(np.int64))], ["doc_id", "start", "length", "digest"])

    return (documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
            .mapInArrow(cut, "doc_id long, start long, length long, digest long"))


def repeated_passages(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that other documents hold too.

    Returns doc_id, start and length of each passage in bytes of UTF-8, first_doc_id (the smallest
    doc_id that holds a part of it), other_doc_id (one more document that does) and kept, true where the
    passage is in no earlier document.  Chunks are compared by digest; repeats within one document don't
    count.  Rows without a doc_id or text hold no passages.  An empty table gives an empty table.
    """
    chunks = text_chunks(documents)
    shared = (chunks.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high"))
    in_order = Window.partitionBy("doc_id").orderBy("start")
    # A chunk that does not follow on from the one before opens a passage.
    found = (chunks.join(shared, "digest").withColumn("new", F.col("doc_id") == F.col("low"))
             .withColumn("opens", (F.coalesce(F.lag(F.col("start") + F.col("length")).over(in_order), F.lit(-1)) != F.col("start")).cast("int"))
             .withColumn("passage", F.sum("opens").over(in_order)))
    return (found.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.sum("length").alias("length"), F.min("low").alias("first_doc_id"),
        F.min(F.when(F.col("low") != F.col("doc_id"), F.col("low")).otherwise(F.col("high"))).alias("other_doc_id"),
        F.every("new").alias("kept"))
        .where(F.col("length") >= least_bytes).drop("passage"))
