import random

import pytest
from corpus_rows import documents, prose

from panelcast.llm import repeats


def _removed(texts, length):
    """Covered bytes of each text by a table of all strings."""
    first, covered = {}, []
    for i, text in enumerate(texts):
        cover = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first.setdefault(text[at : at + length], (i, at)) != (i, at):
                cover[at : at + length] = b"\1" * length
        covered.append(cover)
    return covered


def _texts():
    """Made-up texts that share passages of lengths around the bound, overlap themselves and differ next to shared parts."""
    draw, shared = random.Random(6), [prose(i, 60)[: 90 + 5 * i] for i in range(12)]
    texts = [None, "", "short", "ab" * 300, "ab" * 55, "x" * 500, "é中" * 90, "中é" * 90]
    for i in range(80):
        parts = [prose(1000 + 7 * i + k, draw.randrange(2, 30)) for k in range(4)]
        parts[1:1] = draw.choices(shared, k=2)
        cut = draw.randrange(8)
        texts.append("|".join(parts)[cut:])
    return texts + texts[10:13]


@pytest.mark.parametrize("group_rows", [3, 50_000])
def test_cuts_equal_brute_force(spark, group_rows):
    texts = _texts()
    rows = repeats.cut_repeats(documents(spark, texts), length=100, group_rows=group_rows).collect()
    expected = _removed([(t or "").encode() for t in texts], 100)
    assert len(rows) == len(texts)
    for r in rows:
        i = r["row"]["doc_id"]
        if texts[i] is None:
            assert r["cut"] is None
            continue
        cover = bytearray(len(expected[i]))
        for span in r["cut"]["removed"]:
            cover[span["start"] : span["end"]] = b"\1" * (span["end"] - span["start"])
        assert cover == expected[i], i
        assert bytes(r["cut"]["kept"]) == bytes(b for b, c in zip(texts[i].encode(), expected[i]) if not c)


def test_maximal_repeats_list_all_occurrences():
    rights = [b"common tail 1", b"common tail 2", b"common body", b"other"]
    lefts = [b"xa", b"xb", b"xa", b"xa"]
    found = {(left, right, tuple(sorted(members))) for left, right, members in repeats.maximal_repeats(lefts, rights, 7)}
    assert (1, 12, (0, 1)) in found and (1, 7, (0, 1, 2)) in found
    assert all(3 not in members for _, _, members in found)


def test_cut_texts_stay_valid_and_keep_their_columns(spark):
    docs = documents(spark, _texts())
    cut = repeats.drop_repeats(docs)
    assert cut.columns == docs.columns
    rows = {r["doc_id"]: r for r in cut.collect()}
    assert len(rows) == docs.count()
    assert rows[0]["text"] is None and rows[1]["text"] == "" and rows[2]["text"] == "short"
    assert all("�" not in r["text"] and r["n_chars"] == len(r["text"]) for r in rows.values() if r["text"] is not None)


def test_a_passage_in_a_very_long_text(spark):
    passage = prose(77, 40)
    texts = [passage, prose(1, 150_000) + passage + prose(2, 1000)]
    rows = {r["row"]["doc_id"]: r["cut"] for r in repeats.cut_repeats(documents(spark, texts)).collect()}
    start = texts[1].index(passage)
    assert not rows[0]["removed"]
    assert [(s["start"], s["end"]) for s in rows[1]["removed"]] == [(start, start + len(passage))]
    assert repeats.cut_repeats(documents(spark, [])).count() == 0


def test_a_string_of_very_many_documents_is_never_gathered(spark):
    strings = spark.range(300_000).selectExpr("if(id < 299990, 1L, id) as hash", "7L as check", "id div 2 as doc", "int(id % 2) as start")
    later = repeats.later_strings(strings)
    assert later.count() == 299_989 and later.where("doc = 0 and start = 0").isEmpty()
    plan = later._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "collect_" not in plan and "Window" not in plan


def test_crowded_grams_are_not_compared_in_one_task(spark):
    passage = prose(77, 40)[:130]
    texts = [f"{prose(3000 + i, 30)} {passage} {prose(4000 + i, 30)}" for i in range(40)]
    plan = repeats.repeated_spans(documents(spark, texts), group_rows=5)._jdf.queryExecution().toString()
    assert "first-strings" in plan
