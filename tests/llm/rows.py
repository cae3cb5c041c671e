"""Small made-up corpora for the tests."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "st", "l", "m", "d", "")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, texts, lang="en"):
    """One document a text, numbered from 0, dealt over three sources and none."""
    rows = [(i, t, lang, ("a", "b", "c", None)[i % 4], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


#: Texts that each operator must take: none, empty, only spaces, one word, repeats, other scripts, very long.
ODD = [None, "", " \n\t ", "word", "word", "Ünï 漢字 \U0001f600 ok ok ok ok", sentence(1, 30), sentence(1, 30), sentence(2, 30_000)]
