"""Exact copies, near copies, shared passages and repeated lines, against brute force."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from samples import prose
from pyspark.sql import functions as F

from geoslab.llm import digests, jaccard, lines, passages, tiles


def groups(links, nodes):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in nodes}


def test_exact_duplicates(documents, rows, empty):
    expected, texts = {}, defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in texts.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected |= {x: (min(ids), len(ids), x == min(ids), digest) for x in ids}
    for split in (0, 40, 1000):
        found = digests.exact_duplicates(documents.where(F.col("doc_id") <= split), documents.where(F.col("doc_id") > split))
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert digests.exact_duplicates(empty, empty).count() == 0


def test_perfect_hash_fills_every_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    levels, slots = digests.perfect_hash(keys)
    assert sorted(slots) == list(range(5000))
    assert (digests.look_up(levels, keys) == slots).all()


def test_near_duplicates(documents, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component = groups(links, sets)
    assert links
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents).collect()}
    assert found == {x: (len(sets[x]), component[x]) for x in sets}
    assert jaccard.near_duplicates(empty).count() == 0


def test_joining_links_connect_what_all_links_do():
    draw = np.random.default_rng(3)
    base = np.sort(draw.integers(0, 1 << 63, 60).astype(np.uint64))
    sets = [np.unique(np.concatenate([draw.choice(base, draw.integers(40, 60), replace=False), draw.integers(0, 1 << 63, draw.integers(0, 12)).astype(np.uint64)]))
            for _ in range(150)]
    links = [(a, b) for a, b in combinations(range(150), 2)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    found = list(tiles.joining_links(list(range(150)), sets, 75))
    assert len(found) < 150 < len(links)
    assert groups(found, range(150)) == groups(links, range(150))


def test_parts_of_a_crowded_tile_meet_in_pairs():
    placed = [{pair for _, pair, _ in tiles.placements(x, [{"key": 1, "parts": 4}])} for x in range(50)]
    assert all(a & b for a, b in combinations(placed, 2))


def test_shared_passages_are_found_after_an_insertion(spark, empty):
    shared = " ".join(prose(100, 60))
    texts = {1: " ".join(prose(1)) + " " + shared + " " + " ".join(prose(2)), 2: "shift " + shared, 3: " ".join(prose(3, 300)), 4: None, 5: ""}
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.other_doc_id for r in found} == {1: 2, 2: 1}
    for r in found:
        passage = texts[r.doc_id].encode()[r.start:r.start + r.length].decode()
        assert passage in texts[r.other_doc_id] and r.kept == (r.doc_id == 1)
    assert passages.repeated_passages(empty).count() == 0


def test_one_of_near_equal_lines_stays(spark, documents, empty):
    line = prose(7, 30)
    changed = " ".join([*line[:15], "other", *line[16:]])
    texts = [(1, "top\n" + " ".join(line) + "\n\nshort line"), (2, changed + "\nshort line"), (3, changed), (4, " ".join(prose(8, 30))), (5, None), (6, "")]
    kept = lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert dict(map(tuple, kept.collect())) == {1: texts[0][1], 2: "short line", 4: texts[3][1], 5: None, 6: ""}
    assert lines.drop_repeated_lines(documents).columns == documents.columns
    assert lines.drop_repeated_lines(empty).count() == 0


def test_lines_with_one_letter_changed_are_near_equal(spark):
    texts, expected = [], 0
    for seed in range(120):
        line = " ".join(prose(1000 + seed, 8 + seed % 6))
        middle = len(line) // 2
        changed = line[:middle] + "X" + line[middle + 1:]
        a, b = ({x[k:k + 5] for k in range(len(x) - 4)} for x in (line, changed.lower()))
        expected += 100 * len(a & b) >= 75 * len(a | b)
        texts += [(2 * seed, line), (2 * seed + 1, changed)]
    found = lines.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert expected > 110 and len(found) == 2 * expected
    assert all(r.kept == (r.doc_id % 2 == 0) for r in found)


def test_shingles_of_many_lines_come_from_one_call(monkeypatch):
    calls, one_call = [], lines.line_shingles
    monkeypatch.setattr(lines, "line_shingles", lambda *given: calls.append(1) or one_call(*given))
    column = [" ".join(prose(seed, 1 + seed % 9)).encode() for seed in range(300)] + [b"a", "漢字".encode(), b"-" * 40, b"abab" * 9]
    found = [tuple(x.tolist()) for x in lines.shingle_sets(pa.array(column, pa.binary()))]
    assert len(calls) == 1
    assert found == [tuple(x.tolist()) for line in column for x in lines.shingle_sets(pa.array([line], pa.binary()))]
    texts = [x.decode() for x in column]
    assert [len(x) for x in found] == [len({x[k:k + 5] for k in range(max(1, len(x) - 4))}) for x in texts]


def test_short_lines_and_lines_without_spaces_take_part(spark):
    # Notices made up for the test.
    texts = [(0, "All rights reserved.\nok\n \n版权所有翻印必究违者将被追究法律责任"), (1, "ok\nAll rights reserved.\n版权所有翻印必究违者将被追究法律责任")]
    found = lines.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.kept) for r in found} == {(0, 0, True), (0, 1, True), (0, 3, True), (1, 0, False), (1, 1, False), (1, 2, False)}


def test_rules_of_different_length_are_near_equal(spark):
    texts = [(1, "-" * 20), (2, "-" * 300)]
    found = lines.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept) for r in found} == {(1, True), (2, False)}


def test_thresholds_below_what_the_bands_find_are_refused(documents):
    for find in (jaccard.near_duplicates, lines.repeated_lines):
        with pytest.raises(ValueError):
            find(documents, percent=50)
