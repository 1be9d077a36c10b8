"""Small made-up document tables that the corpus tests share."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, row string, bits bigint, words string"


def documents(spark, texts):
    """Documents with the ids 0, 1, ... and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "site", None if t is None else len(t), 9, "r", 3, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Made-up words in random order."""
    draw = random.Random(seed)
    return " ".join("".join(chr(97 + (n * p) % 26) for p in (3, 7, 11, 17)) + str(n % 7) for n in (draw.randrange(vocabulary) for _ in range(n_words)))
