import random

from corpus_rows import documents, prose
from pyspark.sql import functions as F

from panelcast.llm import quality


def _junk(seed):
    """Made-up page remains: symbols, digits and repeated words."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["###", "$$%", "CLICK", "CLICK", "0412", "@@|"]) for _ in range(60))


def _labelled(spark, n=400):
    texts = [prose(i, 60) if i % 2 else _junk(i) for i in range(n)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 2 == 1, "good.site").otherwise("bad.site"))
    return docs, spark.createDataFrame([(i, i % 2) for i in range(0, n // 2)] + [(None, 1), (1, None)], "doc_id bigint, quality int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = _labelled(spark)
    model = quality.fit_classifier(docs, labels)
    scored = quality.score(docs, model, F.col("source"), F.col("lang")).where("row.doc_id >= 200").collect()
    right = [(r["probability"] >= 0.5) == (r["row"]["doc_id"] % 2 == 1) for r in scored]
    assert len(right) == 200 and sum(right) / len(right) > 0.97


def test_small_sites_lean_on_their_host_and_the_corpus(spark):
    rows = [("big", "a", 0.9)] * 300 + [("big", "b", 0.2)] * 300 + [("big", "c", 0.01)] + [("small", "a", 0.01)] + [("other", "a", 0.9)] * 200
    sites, share, weight = quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, evidence double"))
    host = {r["host"]: r["host_share"] for r in sites.collect()}
    assert 0.01 < host["small"] < share
    assert abs(host["big"] - 0.55) < abs(host["small"] - 0.01)
    assert weight >= 1


def test_odd_rows_get_a_probability(spark):
    docs = documents(spark, [None, "", prose(1, 50_000), "same", "same"]).withColumn("source", F.lit(None).cast("string"))
    for labels in ([], [(3, 1)], [(3, 0)]):
        model = quality.fit_classifier(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        rows = quality.score(docs.union(docs), model, F.col("source"), F.col("lang")).collect()
        assert len(rows) == 10 and all(0 < r["probability"] < 1 for r in rows)
    assert quality.score(docs.limit(0), model, F.col("source"), F.col("lang")).count() == 0
