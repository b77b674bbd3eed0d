"""Repeat documents so that the sources of a corpus reach target weights."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslab.session import materialize

#: Standard deviations around the mean within which the distribution is tabled.
REACH = 12


def poisson_table(mean: float) -> tuple[int, list[float]]:
    """(first, cumulative): chances of at most first, first + 1, ... for a Poisson count of this mean."""
    if not mean > 0:
        return 0, [1.0]
    spread = REACH * math.sqrt(mean) + REACH
    first = max(0, int(mean - spread))
    counts = np.arange(first, int(mean + spread) + 1)
    logs = counts * math.log(mean) - mean - np.array([math.lgamma(k + 1) for k in counts])
    return first, np.cumsum(np.exp(logs)).tolist()


def repetition_rates(documents: DataFrame, weights: DataFrame, budget: float) -> DataFrame:
    """(source, weight, characters, rate): mean repetitions that bring each source to its weight.

    The expected size of the mixture is ``budget`` times that of ``documents``.
    """
    sizes = documents.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("characters"))
    known = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "characters", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    known = materialize(known, "source-sizes")
    total = known.agg(F.sum("characters").alias("all_characters"),
                      F.sum(F.when(F.col("characters") > 0, F.col("weight"))).alias("all_weights"))
    share = F.lit(budget) * F.col("all_characters") * F.try_divide("weight", "all_weights")
    return known.crossJoin(F.broadcast(total)).select(
        "source", "weight", "characters", F.coalesce(F.try_divide(share, "characters"), F.lit(0.0)).alias("rate"))


def natural_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """(source, weight): each source's characters to a power; below 1, small sources gain."""
    return documents.groupBy("source").agg(F.pow(
        F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")), F.lit(exponent)).alias("weight"))


def _uniform(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def mix_sources(documents: DataFrame, weights: DataFrame, budget: float = 1.0, seed: int = 1,
                repetition: str | None = None) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) with rows repeated and shuffled, so that sources reach ``weights``.

    Each document is repeated a Poisson number of times whose mean is its source's rate: a uniform
    number hashed from ``seed`` and doc_id is looked up in the cumulative distribution.  The same input
    and seed give the same mixture.  A document may come out no times.  A null source is a source of its
    own.  Sources without a weight, or with none above 0, are left out, and so are sources that hold no
    characters.  Rows that repeat a doc_id are repeated alike.  All columns are kept;
    ``repetition`` names a column to add with the number of each copy, replacing one of that name.
    """

    def table(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tables = [poisson_table(x) for x in frame["rate"]]
            yield pd.DataFrame({"source": frame["source"], "first": [x[0] for x in tables], "chances": [x[1] for x in tables]})

    rates = materialize(repetition_rates(documents, weights, budget).select("source", "rate").mapInPandas(
        table, "source string, first long, chances array<double>"), "repetition-chances")
    drawn = _uniform(F.lit(seed), F.col("row.doc_id"))
    count = F.col("first") + F.size(F.filter("chances", lambda chance: chance < F.col("drawn")))
    copies = (documents.select(F.struct("*").alias("row")).withColumn("drawn", drawn)
              .join(rates, F.col("row.source").eqNullSafe(F.col("source")))
              .withColumn("count", count).where("count > 0")
              .select("row", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
              .orderBy(F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")))
    kept = [F.col("row")[name].alias(name) for name in documents.columns if name != repetition]
    return copies.select(*kept, *([F.col("copy").alias(repetition)] if repetition else []))
