"""Small tables of invented texts for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an be co do el fi ga ho is ja ku la mo ne or pi ra su ti ve".split()


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 3)))) for _ in range(n)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(words)) + "."


def corpus(seed: int = 1) -> list[tuple]:
    """Ids and texts with near copies, exact copies, repeated rows, shared ids,
    NULLs, empty and blank texts, odd spaces and one long text."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(40)]
    rows = list(enumerate(texts))
    for k in range(8):
        words = texts[k].split(" ")
        for copy in range(3):
            words[rng.randrange(len(words))] = f"changed{copy}"
            rows.append((100 + 10 * k + copy, " ".join(words)))
    rows += [(200 + k, texts[5]) for k in range(6)]  # exact copies
    rows += [(3, texts[3]), (3, texts[3])]  # the same row again
    rows += [(7, prose(rng, 30)), (None, texts[9]), (None, None), (300, None), (301, ""), (302, " \n\t "), (303, "one")]
    rows += [(304, "Two\x0bwords\xa0here  \r\n and\x1cthere "), (305, texts[1].upper()), (306, prose(rng, 5000) + texts[2])]
    rows += [(307, "ñandú 日本語 🙂🙂 it's <|endoftext|> 123  \n \n x "), (308, "a a a a a a a a a a a a")]
    return rows


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with more columns than needed, named like columns that the
    operators add or use."""
    return spark.createDataFrame(
        [(i, t, f"src{(i or 0) % 3}" if i != 300 else None, "x", 1.5, None) for i, t in rows],
        "doc_id long, text string, source string, text_key string, score double, n long",
    ).repartition(3)
