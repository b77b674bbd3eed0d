import os

import pytest
from samples import prose

#: Texts made up for the tests: empty, blank, short, repeated, very long, and with odd white space.
ODD = [None, "", "  \n\t ", "one", "A b  c\td e f", "a B c d e f", "x" * 5000, "na " * 3000, "é ü ñ ß 漢字 🙂", "same\nsame\n\nsame", "<|endoftext|> end"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string"


@pytest.fixture(scope="session")
def rows():
    """Odd texts, plain prose, exact copies and copies with a few words changed."""
    texts = list(ODD)
    for seed in range(12):
        words = prose(seed)
        texts += [" ".join(words)] * (1 + seed % 3)
        texts += [" ".join([*words[:20 * k], "changed", *words[20 * k + 1:]]) for k in range(seed % 4)]
    return [(k * 3 + 1, text, ["en", "de", None][k % 3], f"s{k % 4}" if k % 5 else None, len(text or ""), "clash", "clash")
            for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with two more columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
