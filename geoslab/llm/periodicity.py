"""Periodic runs: stretches in which a text says the same few words over and over.

In a run of four periods or more every word occurs at least four times.  A word that is rarer than
that within its segment lies in no run, so it parts the segment in two; in the smaller segments more
words are too rare, and so on until nothing changes.  Little is left of ordinary prose by then.  What
survives is scanned for words that equal those one period on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.llm.blocks import groups_in_rows, runs, span_hashes, text_blocks

#: A run has at least this many words, and is at least this many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def frequent_segments(words: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the segments within rows whose every word occurs often enough to lie in a run."""
    at, segment, found = np.arange(len(words)), row, []
    while len(at):
        _, group, size = groups_in_rows(words[at], segment)
        often = size[group] >= LEAST_PERIODS
        begins = np.flatnonzero(np.diff(segment, prepend=-1))
        ends = np.append(begins[1:], len(at))
        stable = np.logical_and.reduceat(often, begins)
        found += zip(at[begins[stable]].tolist(), (at[ends[stable] - 1] + 1).tolist())
        stay = often & ~np.repeat(stable, ends - begins)
        at, segment = at[stay], segment[stay]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        stay = np.bincount(segment)[segment] >= LEAST_WORDS
        at, segment = at[stay], segment[stay]
    return found


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest range of k around ``at`` in which words[k] equals words[k + lag]."""
    start, end, step = at, at, 64
    while len(later := words[end + lag:end + lag + step]):
        differ = np.flatnonzero(words[end:end + len(later)] != later)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(later), 2 * step
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag:start + lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in one segment.

    For each lag only every lag-th word is looked at: a run holds four of these in a row, all equal.
    So the lags together take n log n comparisons rather than n * n.
    """
    found: dict[tuple[int, int], int] = {}
    owner = np.zeros((len(words), 3), np.int64)  # start, end and period of the first run found over a word
    for lag in range(1, len(words) // LEAST_PERIODS + 1):
        every = words[::lag]
        same = every[1:] == every[:-1]
        last = len(same) - LEAST_PERIODS + 2
        anchors = same[:last]
        for k in range(1, LEAST_PERIODS - 1):
            anchors = anchors & same[k:last + k]
        if not anchors.any():
            continue
        end = 0
        for at in (np.flatnonzero(anchors) * lag).tolist():
            if at < end:
                continue
            # Where a shorter period divides this lag, the run is already known.
            far = at + (LEAST_PERIODS - 1) * lag
            known = next((o for o in owner[at:far + 1:lag].tolist() if o[2] and lag % o[2] == 0 and o[0] <= at and far < o[1]), None)
            if known:
                end = known[1] - lag
                continue
            start, end = _stretch(words, at, lag)
            stop = end + lag
            if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * lag) and (start, stop) not in found:
                found[start, stop] = lag
                free = owner[start:stop, 2] == 0
                owner[start:stop][free] = start, stop, lag
    return [(start, stop - start, lag) for (start, stop), lag in found.items()]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``documents`` (doc_id, text).

    A run is a stretch of words with smallest period ``period`` (words that far apart are equal) and a
    length of at least 6 words and 4 periods, which no neighbouring word prolongs.  ``start`` counts
    words from 0; runs are in order of start and period.  ``collapsed`` is the text with each run cut
    down to its first period, words joined by one space.  A null, empty or blank text has no runs and
    an empty ``collapsed``.  Repeated rows come back repeated; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, bounds = block.words()
                words = span_hashes(block.data, starts, ends)
                found = [[] for _ in range(block.rows)]
                for start, end in frequent_segments(words, runs(bounds)):
                    row = int(np.searchsorted(bounds, start, "right")) - 1
                    found[row] += [(start - int(bounds[row]) + a, length, period) for a, length, period in scan_lags(words[start:end])]
                collapsed = []
                for row, of_row in enumerate(found):
                    kept = block.text(row).split()
                    if of_row:
                        of_row.sort(key=lambda run: (run[0], run[2]))
                        stays = np.ones(len(kept), bool)
                        for start, length, period in of_row:
                            stays[start + period:start + length] = False
                        kept = [kept[k] for k in np.flatnonzero(stays).tolist()]
                    collapsed.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(found, pa.list_(RUN)),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RUNS_SCHEMA)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per text of ``periodic_runs``: how many runs, the one with most periods, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in thousandths) are null without
    runs; of runs with equally many periods the first counts.  ``runs_sha256`` digests the list of runs,
    one line ``start,length,period`` each, ``collapsed_sha256`` the collapsed text.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda most, run: F.when(
        run["length"] * most["period"] > most["length"] * run["period"], run).otherwise(most))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"),
                        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
