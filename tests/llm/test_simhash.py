import random

import xxhash
from corpus_rows import documents, prose

from panelcast.llm import graph, simhash


def _fingerprint(text):
    words, word = [], ""
    for c in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text) + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] * bool(word)
            word = ""
        else:
            word += c
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    left, component = dict(enumerate(prints)), {}
    for start in range(len(prints)):
        todo = [start] if start in left else []
        while todo:
            i = todo.pop()
            if i in left:
                value = left.pop(i)
                component[i] = start
                todo += [j for j, p in left.items() if (p ^ value).bit_count() <= 2]
    return component


def test_groups_equal_brute_force(spark):
    draw, texts = random.Random(2), [None, "", " \n", "One", "one two", "É é x y", "a b c a b c"]
    for i in range(30):
        words = prose(i, 300).split()
        for _ in range(5):
            texts.append(" ".join(words).title() if draw.random() < 0.3 else "\t".join(words))
            words[draw.randrange(300)] = "altered"
    expected = [_fingerprint(t or "") for t in texts]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i]["fingerprint"] & (1 << 64) - 1 for i in range(len(texts))] == expected
    assert {i: got[i]["component_id"] for i in got} == _components(expected)
    kept = simhash.keep_one_per_group(docs.union(docs)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(_components(expected).values()))
    assert simhash.keep_one_per_group(docs).columns == docs.columns


def test_texts_that_share_an_id_are_judged_apart(spark):
    near = prose(1, 400).split()
    texts = {1: [" ".join(near)], 2: [" ".join([*near[:-1], "altered"]), prose(2, 400)], 3: [prose(3, 400), prose(4, 400), prose(4, 400)], None: ["x", "x"]}
    assert (simhash.text_simhash(texts[1][0].encode(), 3) ^ simhash.text_simhash(texts[2][0].encode(), 3)).bit_count() <= 2
    rows = [(i, t, "own") for i, own in texts.items() for t in own]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string, copy string")).collect()
    expected = [(1, texts[1][0]), (2, texts[2][1]), (3, texts[3][0]), (3, texts[3][1]), (None, "x"), (None, "x")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted(expected, key=str)
    assert {r["copy"] for r in kept} == {"own"}


def test_very_long_texts_and_no_texts(spark):
    text = prose(1, 70_000)
    assert simhash.text_simhash(text.encode(), 3) & (1 << 64) - 1 == _fingerprint(text)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (3, None), (161, 100), (100, 101)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in graph.components(edges).collect()}
    assert got == {**{i: 100 for i in range(101, 162)}, **{i: 500 for i in range(501, 540)}}
