from corpus_rows import documents, prose

from panelcast.llm import licenses
from panelcast.llm.notices import NOTICES


def test_every_notice_is_found_within_long_documents_and_nothing_else(spark):
    texts = [f"{prose(i, 40 * i)} {notice.upper()} {prose(900 + i, 700)}" for i, (_, notice) in enumerate(NOTICES)]
    clean = [prose(5000 + i, 900) for i in range(20)]
    found = licenses.find_notices(documents(spark, texts + clean), NOTICES).collect()
    got = {(r["doc_id"], r["license"]) for r in found}
    for i, text in enumerate(texts):
        assert {name for d, name in got if d == i} == {NOTICES[i][0]}
    assert not any(d >= len(texts) for d, _ in got)


def test_a_notice_with_a_changed_word_is_found_and_half_a_notice_is_not(spark):
    name, notice = max(NOTICES, key=lambda n: len(n[1]))
    words = notice.split()
    changed = " ".join([*words[:40], "altered", *words[41:]])
    half = " ".join(words[: len(words) // 2])
    texts = [f"{prose(1, 300)} {changed} {prose(2, 300)}", f"{prose(3, 300)} {half} {prose(4, 300)}"]
    found = licenses.find_notices(documents(spark, texts), [(name, notice)]).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(0, name)]
    assert 0.8 <= found[0]["containment"] < 1


def test_null_empty_short_and_repeated_rows(spark):
    notice = "Released under the MIT License."
    docs = documents(spark, [None, "", "too few words", notice])
    found = licenses.find_notices(docs.union(docs), NOTICES).collect()
    assert [(r["doc_id"], r["license"], r["containment"], r["first_word"]) for r in found] == [(3, "MIT", 1.0, 0)]
    assert licenses.find_notices(docs.limit(0), NOTICES).count() == 0


def test_related_notices_side_by_side_are_both_found(spark):
    by_name = {name: notice for name, notice in NOTICES}
    pairs = [("GPL-2.0-or-later", "GPL-3.0-or-later"), ("AGPL-3.0-or-later", "GPL-3.0-or-later"), ("LGPL-3.0-or-later", "AGPL-3.0-or-later")]
    texts = [f"{prose(1, 100)} {by_name[a]} {by_name[b]} {prose(2, 100)}" for a, b in pairs]
    found = licenses.find_notices(documents(spark, texts), NOTICES).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, name) for i, pair in enumerate(pairs) for name in pair}
