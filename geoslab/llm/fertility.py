"""Quality rules on how public vocabularies tokenise a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslab.llm.blocks import SPACE, TextBlock, groups_in_rows, runs, shingle_hashes, span_hashes, text_blocks
from geoslab.llm.tokens import Encoder, encoder
from geoslab.session import materialize

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: How far a band reaches beyond the quartiles, in interquartile ranges.
REACH = 2.0
MEASURES = ("chars_per_token", "fallback_share", "relative_entropy")
#: Ranges below these count as these, so that a uniform corpus rejects no small differences.
LEAST_RANGE = {"chars_per_token": 0.03, "fallback_share": 0.005, "relative_entropy": 0.01}
#: Quartiles are read off histograms with this many bins to a least range.
BINS = 10
#: Groups with fewer texts have no band of their own.
LEAST_TEXTS = 10

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_fallback")
_NEWLINE, _SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
_NEWLINE[10] = True
_SYMBOL[[*b"#*$%&|<>"]] = True

_vocabularies: dict[str, _Characters] = {}


class _Characters(dict):
    """Whether a piece vocabulary lacks a character and falls back to its bytes."""

    def __init__(self, model_file: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def __missing__(self, character: str) -> bool:
        self[character] = self.pieces.piece_to_id(character) == self.pieces.unk_id()
        return self[character]


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def repetition_counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Per row: lines that equal an earlier one, and words in windows of five that occur more than once."""
    starts, ends, bounds = block.pieces(_NEWLINE)
    words, word_ends, rows = block.words()
    full = np.diff(np.searchsorted(words, np.append(starts, len(block.data)))) > 0
    row = runs(bounds)[full]
    first, _, _ = groups_in_rows(span_hashes(block.data, starts, ends)[full], row)
    repeated_lines = np.bincount(row, minlength=block.rows) - np.bincount(row[first], minlength=block.rows)

    windows, at = shingle_hashes(span_hashes(block.data, words, word_ends), rows, WINDOW_WORDS)
    row = runs(at)
    _, group, size = groups_in_rows(windows, row)
    again = np.flatnonzero(size[group] > 1)
    word = again - at[row[again]] + rows[row[again]]
    cover = np.bincount(word, minlength=len(words) + WINDOW_WORDS + 1) - np.bincount(word + WINDOW_WORDS, minlength=len(words) + WINDOW_WORDS + 1)
    return repeated_lines, _sums(np.cumsum(cover)[:len(words)] > 0, rows)


def token_counts(block: TextBlock, encode: Encoder, lacks: _Characters) -> tuple[np.ndarray, ...]:
    """Per row: tokens, characters that fall back to bytes, and entropy of the tokens in bits."""
    starts, ends, bounds = block.words()
    if not len(starts):
        return np.zeros(block.rows, int), np.zeros(block.rows, int), np.zeros(block.rows)
    _, first, group = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
    data = block.data.tobytes()
    words = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[first], ends[first])]
    ids = [encode[" " + word] for word in words]
    fallback = np.array([0 if word.isascii() else sum(map(lacks.__getitem__, word)) for word in words])
    flat, length = np.frombuffer(b"".join(ids), "<u4").astype(np.uint64), np.array([len(x) // 4 for x in ids])
    begin, per_word, row = np.cumsum(length) - length, length[group], runs(bounds)
    token = flat[np.arange(per_word.sum()) + np.repeat(begin[group] - (np.cumsum(per_word) - per_word), per_word)]
    token_row = np.repeat(row, per_word)
    pair, size = np.unique((token_row.astype(np.uint64) << np.uint64(32)) | token, return_counts=True)
    total = np.bincount(token_row, minlength=block.rows)
    spread = np.bincount((pair >> np.uint64(32)).astype(int), size * np.log2(size), block.rows)
    return total, np.bincount(row, fallback[group], block.rows).astype(int), np.log2(np.maximum(total, 1)) - spread / np.maximum(total, 1)


def text_measures(documents: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Counts of words, symbols, repeats and tokens of every text, by doc_id, lang and source."""
    names = ["doc_id", "lang", "source", *_COUNTS, "entropy"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        if pieces_file not in _vocabularies:
            _vocabularies[pieces_file] = _Characters(pieces_file)
        lacks = _vocabularies[pieces_file]
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                solid = ~SPACE[block.data]
                tokens, fallback, entropy = token_counts(block, encode, lacks)
                counts = (np.diff(block.words()[2]), _sums(solid & ((block.data & 0xC0) != 0x80), block.bounds),
                          _sums(_SYMBOL[block.data], block.bounds), *repetition_counts(block), tokens, fallback)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(block.first, block.rows) for k in (0, 1, 2)),
                    *(pa.array(x, pa.int64()) for x in counts), pa.array(entropy)], names)

    about = [(F.col(c) if c in documents.columns else F.lit(None)).cast("string").alias(c) for c in ("lang", "source")]
    return documents.select(F.col("doc_id").cast("long"), *about, "text").mapInArrow(
        measure, "doc_id long, lang string, source string, " + ", ".join(f"{x} long" for x in _COUNTS) + ", entropy double")


def token_bands(measures: DataFrame, reach: float = REACH) -> DataFrame:
    """(lang, octave, bands): the lowest and highest value that each measure may have.

    Bands reach beyond the quartiles of the texts of one language and about one number of tokens.  A source
    with more of these texts than the median source counts no more than that one, so that a single source
    cannot move a band.  Where a group has few texts, the group of the language that is nearest in size and
    has enough lends its band.
    """
    group = ["lang", "octave"]
    passed = measures.where("not base_failed")
    sources = passed.groupBy(*group, "source").agg(F.count("*").alias("n"))
    usual = sources.groupBy(*group).agg(F.percentile_approx("n", 0.5, 1000).alias("usual"), F.sum("n").alias("texts"))

    def same(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        """Join on columns that may be null."""
        renamed = right.withColumnsRenamed({c: f"{c}_too" for c in columns})
        on = [F.col(c).eqNullSafe(F.col(f"{c}_too")) for c in columns]
        return left.join(renamed, on).drop(*[f"{c}_too" for c in columns])

    weights = same(sources, usual, group).select(*group, "source", "texts", F.least(F.lit(1.0), F.col("usual") / F.col("n")).alias("weight"))
    values = F.array(*[F.struct(F.lit(x).alias("measure"), F.floor(F.col(x) * BINS / LEAST_RANGE[x]).alias("bin")) for x in MEASURES])
    bins = (passed.select(*group, "source", F.explode(values).alias("v")).groupBy(*group, "source", "v").agg(F.count("*").alias("n")))
    bins = (same(bins, weights, [*group, "source"]).groupBy(*group, "texts", "v.measure", "v.bin")
            .agg(F.sum(F.col("n") * F.col("weight")).alias("weight")))
    whole = Window.partitionBy(*group, "measure")
    share = F.sum("weight").over(whole.orderBy("bin")) / F.sum("weight").over(whole)

    def quartile(part: float, x: str):
        return (F.min(F.when((F.col("measure") == x) & (F.col("share") >= part), F.col("bin"))) + 0.5) * (LEAST_RANGE[x] / BINS)

    def band(x: str):
        low, high = quartile(0.25, x), quartile(0.75, x)
        slack = F.lit(reach) * F.greatest(high - low, F.lit(LEAST_RANGE[x]))
        return F.struct((low - slack).alias("low"), (high + slack).alias("high")).alias(x)

    bands = (bins.withColumn("share", share).groupBy(*group, "texts").agg(*[band(x) for x in MEASURES])
             .select("lang", F.col("octave").alias("of"), "texts", F.struct(*MEASURES).alias("bands")))
    nearness = F.struct(F.col("texts") < LEAST_TEXTS, F.abs(F.col("of") - F.col("octave")), "of")
    return same(measures.select(*group).distinct(), bands, ["lang"]).groupBy(*group).agg(F.min_by("bands", nearness).alias("bands"))


def token_quality(documents: DataFrame, ranks_file: str, pieces_file: str, reach: float = REACH) -> DataFrame:
    """Counts, token measures and verdict for each row of ``documents`` (doc_id, text, lang, source).

    Characters per token, the share of characters that a piece vocabulary can only spell as bytes, and
    the entropy of the tokens (relative to the most that so many tokens can have) are held against bands,
    see :func:`token_bands`, which are taken over all texts of the language that pass the base rules and have
    about as many tokens (equal up to the power of two), for longer texts repeat more tokens.
    ``base_failed`` marks texts of fewer than 10 words, or with over 20 % of them in repeated five-word
    windows; ``kept`` is false for these and for texts outside a band.  A null text is an empty one.  Rows
    with a null lang, or all rows if there is no such column, are a language of their own, and likewise for
    sources.  Each of several rows with one doc_id is judged by itself.
    """
    measures = materialize(text_measures(documents, ranks_file, pieces_file).withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        "chars_per_token": F.coalesce(F.try_divide("word_chars", "n_tokens"), F.lit(0.0)),
        "fallback_share": F.coalesce(F.try_divide("n_fallback", "word_chars"), F.lit(0.0)),
        "relative_entropy": F.coalesce(F.try_divide("entropy", F.log2("n_tokens")), F.lit(0.0)),
        "octave": F.floor(F.log2(F.col("n_tokens") + 1))}), "token-measures")
    inside = F.lit(True)
    for x in MEASURES:
        inside &= F.col(x).between(F.col("bands")[x]["low"], F.col("bands")[x]["high"])
    bands = materialize(token_bands(measures, reach), "token-bands").withColumnsRenamed({"lang": "band_lang", "octave": "band_octave"})
    same_band = F.col("lang").eqNullSafe(F.col("band_lang")) & (F.col("octave") == F.col("band_octave"))
    return (measures.join(bands, same_band, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .select("doc_id", *_COUNTS[:5], "base_failed", "kept", *MEASURES))
