import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoslab.llm import mixing, packing


def test_sources_reach_their_weights(spark, documents, empty):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit(1).alias("count"))
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(texts, weights, repetition="repetition")
    sizes = dict(map(tuple, mixed.groupBy("source").count().collect()))
    assert sizes["small"] == pytest.approx(3000, rel=0.1) and sizes["large"] == pytest.approx(1000, rel=0.15)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(texts.repartition(7), weights, repetition="repetition").collect())
    assert mixing.mix_sources(documents, mixing.natural_weights(documents)).columns == documents.columns
    assert mixing.mix_sources(empty, weights).count() == 0


def test_poisson_table_has_the_stated_mean():
    for mean in (0.3, 7.0, 5000.0):
        first, chances = mixing.poisson_table(mean)
        counts = first + np.searchsorted(chances, np.random.default_rng(1).random(20_000))
        assert counts.mean() == pytest.approx(mean, rel=0.05) and counts.var() == pytest.approx(mean, rel=0.1)
    assert mixing.poisson_table(0) == (0, [1.0])


def test_every_token_is_packed_once(documents, rows, empty, vocabularies):
    tokenizer = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for r in rows}
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(documents, ranks).toPandas()
    for piece in pieces.itertuples():
        part = ids[piece.doc_id][piece.start:piece.start + piece.length]
        assert zlib.crc32(part.tobytes()) == piece.ids_crc32 and len(ids[piece.doc_id]) == piece.doc_tokens
    ordered = pieces.sort_values(["doc_id", "start"])
    assert (ordered.start == ordered.groupby("doc_id").length.cumsum() - ordered.length).all()
    assert pieces.length.sum() == sum(map(len, ids.values()))
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE
    assert packing.pack_documents(empty, ranks).count() == 0


def test_patterns_meet_the_demand_with_few_sequences():
    draw = np.random.default_rng(4)
    for pieces in (1, 30, 20_000):
        sizes, demand = np.unique(draw.integers(1, 129, pieces), return_counts=True)
        plan = packing.cutting_patterns(sizes, demand, 128)
        assert (sum(uses * pattern for uses, pattern in plan) == demand).all()
        assert all((pattern * sizes).sum() <= 128 for _, pattern in plan)
        if pieces > 1000:
            assert sum(uses for uses, _ in plan) <= 1.02 * (sizes * demand).sum() / 128
