"""Token counts, periodic runs and spelling variants, against plain recounts of the same texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoslab.llm import periodicity, spelling, token_counts

#: Made-up texts with what a tokenizer treats specially, and some longer than a piece.
MARKS = ["It's <|endoftext|>x <|ENDOFTEXT|> we'll", "é ́a Å Å ﬁ", "tab\tvt\x0bff\x0cfs\x1cnel\x85nbsp\xa0end", "１２ 34 ٣٤",
         "漢字、仮名。" * 9000, "0123abc" * 8000, "a1 b2 " * 400_000, "ΑΣ ΑΣ. 'S 'll"]


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return os.path.join(vocabularies, "word_bpe_49k.json")


def test_token_counts(spark, documents, rows, empty, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)

    def expected(text):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        return len((text or "").encode()), n, n > 2048

    found = {r[0]: tuple(r[1:]) for r in token_counts.count_tokens(documents, vocabulary).collect()}
    assert found == {r[0]: expected(r[1]) for r in rows}
    more = spark.createDataFrame([(k // 2, text) for k, text in enumerate(MARKS)], "doc_id long, text string")
    assert sorted(tuple(r) for r in token_counts.count_tokens(more, vocabulary).collect()) == sorted(
        (k // 2, *expected(text)) for k, text in enumerate(MARKS))
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_texts():
    """Made-up texts of few words, many of them with stretches that repeat, overlap or nest."""
    draw = random.Random(3)
    for k in range(400):
        words = []
        while len(words) < draw.choice([5, 30, 90]):
            period = [draw.choice("abcdefg"[:1 + k % 7]) for _ in range(draw.randint(1, 6))]
            words += (period * draw.randint(1, 9))[draw.randint(0, 2):] + [draw.choice("xyzab")] * draw.randint(0, 2)
        yield draw.choice([" ", "\n", "\t "]).join(words)


def test_periodic_runs(spark, documents, rows, empty):
    texts = [*looping_texts(), " ".join(["na"] * 150_000), " ".join(["one", "two", "three"] * 40_000 + ["end"])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in periodicity.periodic_runs(table).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts[:-2]):
        words = text.split()
        runs = runs_by_definition(words)
        assert [tuple(r) for r in found[doc_id].runs] == runs, text
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[doc_id].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(r) for r in found[len(texts) - 2].runs] == [(0, 150_000, 1)]
    assert found[len(texts) - 1].collapsed == "one two three end"
    odd = {r.doc_id: r.collapsed for r in periodicity.periodic_runs(documents).collect()}
    assert odd.keys() == {r[0] for r in rows} and odd[1] == "" and odd[7] == ""
    assert periodicity.periodic_runs(empty).count() == 0


def test_summary_of_runs(spark):
    table = spark.createDataFrame([(1, "a b a b a b a b c d c d c d c d"), (2, None), (3, "x " * 7)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodicity.summarise_runs(periodicity.periodic_runs(table)).collect()}
    assert tuple(found[1])[1:6] == (2, 0, 8, 2, 4000)
    assert found[1].runs_sha256 == hashlib.sha256(b"0,8,2\n8,8,2\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(found[2])[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert tuple(found[3])[1:6] == (1, 0, 7, 1, 7000)


def test_lag_scan_is_not_quadratic():
    words = np.tile(np.arange(7), 60_000)
    assert periodicity.scan_lags(words) == [(0, 420_000, 7)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_spelling_variants(spark, documents, empty, monkeypatch):
    draw = random.Random(5)
    stems = ["".join(draw.choice("abcdé") for _ in range(length)) for length in (6, 6, 7, 8, 9, 12, 13, 14, 27)]
    counts = Counter(harvest=900, harvesd=150, harvecd=25, harpecd=5)
    for stem in stems:
        counts[stem] = draw.randint(5, 3000)
        for _ in range(25):
            at, letter = draw.randrange(len(stem)), draw.choice("abé")
            word = draw.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])
            counts[word] = max(counts[word], draw.choice([4, 5, 6, 30, 200]))
    occurrences = [draw.choice([w, w.replace("a", "A")]) for w, n in counts.items() for _ in range(n)]
    draw.shuffle(occurrences)
    texts = [(k, "-".join(occurrences[k::50]) + " ÉCOLE école÷") for k in range(50)]
    monkeypatch.setattr(spelling, "WINDOW", 500)
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(texts, "doc_id long, text string")).collect()}

    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6} | {"école÷": 50}
    form = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form, found[word].form_n) == (
            n, len(near), form[word], counts[best] if form[word] else None)
    assert found.keys() == counts.keys()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert found["harpecd"].root == "harvest"
    assert all(re.fullmatch("[a-zÀ-ÿ]{6,}", r.word) for r in spelling.spelling_variants(documents).collect())
    assert spelling.spelling_variants(empty).count() == 0
