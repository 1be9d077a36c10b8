import random

from corpus_rows import documents, prose
from pyspark.sql import functions as F

from panelcast.llm import fingerprints
from panelcast.llm.hamming import close_pairs


def _signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def test_edits_stay_close_and_other_texts_do_not(spark):
    texts = [prose(i, 400) for i in range(12)]
    edited = [t.replace(t.split()[7], "altered") for t in texts]
    prints = fingerprints.fingerprints(documents(spark, texts + edited + texts), ["doc_id"]).collect()
    value = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in prints}
    assert all(value[i] == value[i + 24] for i in range(12))
    to_edited = [(value[i] ^ value[i + 12]).bit_count() for i in range(12)]
    to_others = [(value[i] ^ value[j]).bit_count() for i in range(12) for j in range(i)]
    assert sum(to_edited) / len(to_edited) < 6
    assert max(to_edited) < min(to_others)


def test_null_and_blank_texts_have_fingerprint_zero_terms_alike(spark):
    docs = documents(spark, [None, "", "  \n ", "word", "WORD", prose(1, 30_000)])
    value = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(docs.union(docs), ["doc_id"]).collect()}
    assert len(value) == 6
    assert value[0] == value[1] == value[2]
    assert value[3] == value[4] != value[0]
    assert fingerprints.fingerprints(docs.limit(0), ["doc_id"]).count() == 0


def test_close_pairs_equal_brute_force(spark):
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        base = draw.getrandbits(64)
        for flips in range(6):
            value = base
            for bit in draw.sample(range(64), flips):
                value ^= 1 << bit
            prints.add(value)
    table = spark.createDataFrame([(_signed(p),) for p in prints] + [(None,)], "bits bigint")
    for radius, blocks in ((3, 6), (2, 8), (0, 1)):
        got = {(r["a"], r["b"]) for r in close_pairs(table, radius, blocks).collect()}
        signed = sorted(_signed(p) for p in prints)
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}


def test_near_counts_include_copies(spark):
    table = spark.createDataFrame([(0,), (0,), (7,), (255,)], "fingerprint bigint")
    rows = fingerprints.count_near(table).collect()
    assert {(r["fingerprint"], r["n_equal"], r["n_near"]) for r in rows} == {(0, 2, 2), (7, 1, 2), (255, 1, 0)}
    likeness = spark.range(1).select(fingerprints.likeness(F.lit(0), F.lit(-1)).alias("x")).first()["x"]
    assert likeness == 0
