import random

import numpy as np
from corpus_rows import documents

from panelcast.llm import periodic


def runs_by_hand(words, least):
    """Maximal repetitions found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def made_up_words(draw, most):
    """Words of a small or large vocabulary, often with a loop, which may have a fault."""
    words = [draw.randrange(draw.choice([1, 2, 5, 40])) for _ in range(draw.randrange(most))]
    if words and draw.random() < 0.7:
        start = draw.randrange(len(words))
        period = 1 + draw.randrange(max(1, (len(words) - start) // 2))
        words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        if draw.random() < 0.5:
            words[draw.randrange(len(words))] = 99
    return words


def test_transform_is_undone_and_multiplies():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, periodic.PRIME, (2, 3, 64)).astype(np.uint64)
    assert (periodic.inverse_transform(periodic.transform(a)) == a).all()
    product = periodic.inverse_transform(periodic.transform(a) * periodic.transform(b) % np.uint64(periodic.PRIME))
    by_hand = [[sum(int(x[i]) * int(y[(k - i) % 64]) for i in range(64)) % periodic.PRIME for k in range(64)] for x, y in zip(a, b)]
    assert product.tolist() == by_hand


def test_runs_match_comparison_at_every_distance():
    draw = random.Random(5)
    for i in range(400):
        words, least = made_up_words(draw, 150 if i else 3000), draw.choice([12, 12, 2, 7])
        assert [tuple(r) for r in periodic.find_runs(np.array(words, np.int64), least).tolist()] == runs_by_hand(words, least), (words, least)


def test_documents_collapse(spark):
    draw = random.Random(6)
    texts = [None, "", " \t\n", " " + "la la " * 40, *(" \n"[i % 2].join(map(str, made_up_words(draw, 200))) for i in range(60)), "stop " * 70_000]
    rows = documents(spark, texts).select("doc_id", periodic.periodic_runs("text").alias("found")).select("doc_id", "found.*").collect()
    assert len(rows) == len(texts)
    for row in rows[:-1]:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = runs_by_hand(words, 12)
        kept = [w for i, w in enumerate(words) if not any(start + period <= i < end for start, end, period in runs)]
        assert [(r["start"], r["start"] + r["length"], r["period"]) for r in row["runs"]] == runs
        assert row["collapsed"] == b" ".join(kept).decode()
    assert rows[-1]["collapsed"] == "stop" and len(rows[-1]["runs"]) == 1
    assert documents(spark, []).select(periodic.periodic_runs("text")).count() == 0
