"""Small tables with odd rows for the corpus jobs. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice(["ka", "lo", "mi", "ne", "ru", "sé"]) for _ in range(chance.randint(1, 4))) for _ in range(n)]


def rows() -> list[tuple]:
    """Plain texts, exact copies, near copies, NULLs in every column, blanks, a long text and a repeated row."""
    texts = [" ".join(prose(i, 30 + 7 * i)) for i in range(30)]
    near = [texts[5].split() for _ in range(6)]
    for i, words in enumerate(near):
        words[10 * i % len(words)] = f"changed{i}"
    odd = [None, "", " \n\t ", "one", "one two three", "one  two\tthree", texts[3], texts[3].replace(" ", "\n"), texts[3],
           " ".join(prose(99, 9000)), "to " * 400, "a\x1cb \x1d c\xa0d", "İstanbul ΣΑΣ 日本語 <|endoftext|>", *(" ".join(w) for w in near)]
    every = texts + odd
    made = [(i, t, ("en", "de", None)[i % 3], (None, "b", "a", "ä", "b")[i % 5], None if t is None or i % 4 == 0 else len(t))
            for i, t in enumerate(every)]
    return [*made, made[4], made[4], (None, "no id here " * 9, None, None, None)]


def documents(spark):
    """The rows with an extra column whose name clashes with one that several jobs add."""
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows(), SCHEMA).withColumns({"size": F.lit("own"), "kept": F.lit(1)})
