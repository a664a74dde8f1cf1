import random

import pytest


def odd_texts():
    """NULL, empty, blank, repeated, periodic and long texts, made up for the tests."""
    rng = random.Random(11)
    words = ["La", "la", "tor", "é", "mid", "Way,", "of.", "sun", "ı", "x;y", "日本", "<|endoftext|>"]
    text = lambda n, sep=" ": sep.join(rng.choice(words) for _ in range(n))
    repeated = text(80)
    return [
        None, "", "  \n ", "one", repeated, repeated, repeated + " end", "la " * 400, text(30) + " tor mid" * 9 + " mid",
        text(2500), text(400, "  "), text(300, "\n"), text(200, "\t"), "ab" * 4000, text(12) * 7, "a b c 　 d",
    ]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """The texts, one row repeated, with columns named like those the operators add."""
    rows = [(i, t, ["en", None, "de"][i % 3], 1, "x", "y") for i, t in enumerate(odd_texts())]
    schema = "doc_id long, text string, lang string, n long, phrase string, runs string"
    return spark.createDataFrame([*rows, rows[4]], schema).repartition(3)
