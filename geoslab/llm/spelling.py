"""Group spelling variants: rare words that are one letter away from a much more frequent one.

Each word is cut into two chunks.  One inserted, deleted or replaced letter leaves one chunk whole,
and in a longer word it stands where it stood or one place on.  So the shorter word of a pair gives
its chunks, the other the letters found there with a shift of none and of one, and equal ones meet.
Endings and beginnings are shared by too many words, though.  The chunk with the edit is therefore
cut in two again, down to three letters, and a key is a word without one such part.  No key can
gather more words than three letters can spell, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.session import materialize

LEAST_LETTERS, LEAST_OCCURRENCES = 6, 5
#: How many times as frequent as a word its form has to be.
FORM_RATIO = 5

LETTERS = "A-Za-zÀ-ÿ"
#: Characters of a text that are searched at once, and distinct words that a task holds before it passes them on.
WINDOW, HELD_WORDS = 1 << 20, 1 << 16


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n): runs of Latin letters in ``text``, A-Z in lower case, with how often each occurs."""
    word, other = re.compile(f"[{LETTERS}]{{{least_letters},}}"), re.compile(f"[^{LETTERS}]")

    def windows(text: str) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(text):
            gap = other.search(text, start + WINDOW)
            end = gap.start() if gap else len(text)
            yield start, end
            start = end

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                for start, end in windows(text):
                    counts.update(word.findall(text, start, end))
                if len(counts) > HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` (word, n) one letter apart, in both directions.

    Words are distinct and have at least two letters.
    """
    spelled = words.select("word", "n", F.length("word").alias("letters"))
    # ``length`` is that of the shorter word: the word's own, or one less.
    cut = (spelled.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
           .withColumn("length", F.col("letters") - F.col("shift"))
           .withColumn("parts", F.greatest(F.lit(4), F.ceil(F.col("length") / 3)).cast("int"))
           .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    keyed = cut.select("word", "n", "shift", F.expr("""
        xxhash64(length, part, substring(word, 1, part * length div parts),
                 substring(word, (part + 1) * length div parts + shift + 1))""").alias("key"))
    shorter = keyed.where("shift = 0").select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = (keyed.join(shorter, "key").where("(shift = 1 or other < word) and levenshtein(word, other, 1) = 1")
             .select("word", "n", "other", "other_n").distinct())
    return pairs.unionAll(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of ``documents`` (text) that is long and frequent enough.

    Words are maximal runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower case.
    ``n_near`` counts the words one inserted, deleted or replaced letter away.  ``form`` is the most
    frequent of them (ties: the first in code-point order) if it is at least five times as frequent as
    the word, else null.  ``root`` is where the chain of forms ends, the word itself if it has none.
    Null texts have no words; repeated rows count each time; other columns are ignored.
    """
    counts = count_words(documents, least_letters).where(F.col("n") >= least_occurrences)
    words = materialize(counts, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    large = -F.col("best.order") >= FORM_RATIO * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(large, F.col("best.other")).alias("form"),
        F.when(large, -F.col("best.order")).alias("form_n")), "word-forms")
    return formed.join(form_roots(formed), "word", "left").withColumn("root", F.coalesce("root", "word"))


def form_roots(formed: DataFrame) -> DataFrame:
    """(word, root) for the words of ``formed`` (word, n, form) that have a form.

    Each round doubles the steps that a word has gone along its chain.  Forms are five times as frequent
    at every step, so the most frequent word bounds the length of chains.
    """
    most = formed.agg(F.max("n")).first()[0] or 0
    roots, steps = formed.where("form is not null").select("word", F.col("form").alias("root")), 1
    while FORM_RATIO ** steps < most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return roots
