"""Number of tokens of whole texts, without keeping the tokens.

A vocabulary never joins characters across white space, so a text has as many tokens as its words
have.  Tasks therefore cut texts into pieces of about equal bytes, each ending at white space,
encode every distinct word of a piece once, in batches of bounded size, and add up the lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.llm.blocks import SPACE, TextBlock, runs, span_hashes, text_blocks

PIECE_BYTES = 1 << 22
#: What one call of the tokenizer encodes.
BATCH_BYTES = 1 << 17
#: Longer words (texts without spaces, encoded files) are cut where the vocabulary never joins
#: characters either: between two digits or a digit and a letter, and after a full-width mark.
LONG_WORD_BYTES = 1 << 15
_SAFE = regex.compile(r"(?<=[0-9])(?=[0-9A-Za-z])|(?<=[、。！，：；？])(?=[\p{L}\p{N}])")


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[TextBlock]:
    """Blocks of about ``limit`` bytes; a longer text goes on in the next block, after white space."""
    for block in text_blocks(column, limit):
        if len(block.data) <= limit:
            yield block
            continue
        ends = np.append(np.flatnonzero(SPACE[block.data]) + 1, len(block.data))
        wanted = np.append(np.arange(limit, len(block.data), limit), len(block.data))
        start = 0
        for end in np.unique(ends[np.searchsorted(ends, wanted)]).tolist():
            yield TextBlock(block.first, block.data[start:end], np.array([0, end - start]))
            start = end


def safe_parts(word: bytes, longest: int = LONG_WORD_BYTES) -> list[str]:
    """A word as strings that can be encoded one by one; a run of letters alone is never cut."""
    text = word.decode("utf-8", "replace")
    if len(word) <= longest:
        return [text]
    parts, start = [], 0
    for cut in _SAFE.finditer(text):
        if cut.start() - start >= longest // 4:
            parts.append(text[start:cut.start()])
            start = cut.start()
    return [*parts, text[start:]]


def encoded_lengths(tokenizer, words: list[bytes]) -> np.ndarray:
    """Number of tokens of each word."""
    lengths = np.zeros(len(words), np.int64)
    parts, owners, size = [], [], 0
    for k, word in enumerate(words):
        for part in safe_parts(word):
            parts.append(part)
            owners.append(k)
            size += len(part)
            if size >= BATCH_BYTES:
                np.add.at(lengths, owners, [len(x) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
                parts, owners, size = [], [], 0
    if parts:
        np.add.at(lengths, owners, [len(x) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
    return lengths


def count_tokens(documents: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents`` (doc_id, text).

    ``vocabulary_file`` is a tokenizer's JSON file whose pre-tokenizer parts words at white space and
    drops it.  Nothing is added around a text; strings of special tokens inside a text count as the
    file says.  ``over_limit`` marks texts of more than ``limit`` tokens.  A null or empty text has no
    bytes and no tokens.  Rows are counted one by one, so repeated rows come back repeated, and other
    columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(vocabulary_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            n_bytes, n_tokens = np.zeros((2, batch.num_rows), np.int64)
            for piece in text_pieces(batch.column(1)):
                rows = slice(piece.first, piece.first + piece.rows)
                n_bytes[rows] += np.diff(piece.bounds)
                starts, ends, bounds = piece.words()
                _, first, which = np.unique(span_hashes(piece.data, starts, ends), return_index=True, return_inverse=True)
                data = piece.data.tobytes()
                lengths = encoded_lengths(tokenizer, [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
                np.add.at(n_tokens[rows], runs(bounds), lengths[which])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(n_tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
