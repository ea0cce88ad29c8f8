import random

import pytest

DOCS = "doc_id bigint, text string, lang string, key int, doc string, hash string, n_lines int"


def prose(seed: int, words: int) -> str:
    """Invented text: random syllables, made up for the tests."""
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "un", "os", "pra", "del", "ri", "vo"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, an empty and a very long text, copies, repeated rows, clashing column names."""
    shared = "This line is long enough to count and stands in many of the documents."
    rows = [(i, prose(i, 60) + "\n" + shared) for i in range(8)]
    rows += [(8, prose(1, 60) + "\n" + shared), (9, None), (None, prose(50, 30)), (None, None), (10, ""), (11, " \n\n")]
    rows += [(12, prose(12, 40_000)), (3, rows[3][1]), (13, "one two"), (14, "one two"), (15, "\x00|<|endoftext|>é"), (16, None)]
    return spark.createDataFrame([(i, t, "en", 1, "x", "y", 5) for i, t in rows], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
