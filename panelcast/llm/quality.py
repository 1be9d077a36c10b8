"""Document quality from the text and from the site it comes from.

A logistic regression on text statistics gives each document's evidence. Hosts
and their paths get posterior shares of good documents by empirical Bayes: the
fewer documents a path has, the more it leans on its host, and the host on the
whole corpus. The final probability weighs the evidence by the posterior of
the document's own path, estimated without the document itself.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

SAMPLE_ROWS = 20_000  # labelled documents that the classifier is fitted on, at most
BROADCAST_ROWS = 100_000  # sites up to this number are sent to every task, more are joined by shuffling
_LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGITS = np.array([48 <= b <= 57 for b in range(256)])
_SPACE = np.array([b in b" \t\r\n" for b in range(256)])
_PLAIN = np.array([b in b".,;:'\"-?()" for b in range(256)])


def text_features(text: bytes) -> list[float]:
    """Statistics of a whole text: character classes, word lengths, repetition."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, words = max(1, len(text)), text.split()
    letters = counts[_LETTERS].sum()
    again = sum(map(bytes.__eq__, words, words[1:])) if len(words) > 1 else 0
    return [
        letters / n,
        counts[_UPPER].sum() / max(1, letters),
        counts[_DIGITS].sum() / n,
        counts[_SPACE].sum() / n,
        1 - (counts[_LETTERS | _DIGITS | _SPACE | _PLAIN].sum() / n if text else 1),
        again / max(1, len(words)),
        np.log1p(len(words)),
        np.log(max(0.01, len(zlib.compress(text, 1)) / (n + 60))),
    ]


def features(text: Column | str) -> Column:
    """Array of the statistics of a text column; NULL counts as the empty text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        rows = [text_features(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(rows, pa.list_(pa.float64()))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<double>")(text)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, list[float]]:
    """Intercept and weights on raw features, by Newton steps on standardised ones with a ridge penalty."""
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    ridge, w = np.diag([1e-6, *[penalty] * x.shape[1]]), np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    weights = w[1:] / scale
    return float(w[0] - weights @ mean), weights.tolist()


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[float, list[float]]:
    """Fit on the labelled documents, or on an even sample of about ``sample_rows`` of them if there are more.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). With labels of
    one kind only, or none, every document gets that kind's (or the good) evidence.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chance = min(1.0, sample_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(chance * 1_000_000))
    # The sample is bounded by sample_rows, so it fits every task and the driver.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(features("text").alias("x"), "quality").collect()
    y = np.array([float(r["quality"] > 0) for r in rows])
    if len(set(y)) < 2:
        return (-4.0 if len(y) and not y[0] else 4.0), [0.0] * len(text_features(b""))
    return fit_logistic(np.array([r["x"] for r in rows]), y)


def evidence(text: Column | str, model: tuple[float, list[float]]) -> Column:
    """Probability that a document is good, from its text alone, kept within 0.001 and 0.999."""
    intercept, weights = model

    def of_batch(texts: pa.Array) -> pa.Array:
        x = np.array([text_features(t or b"") for t in texts.cast(pa.binary()).to_pylist()]).reshape(-1, len(weights))
        p = 1 / (1 + np.exp(-np.clip(intercept + x @ np.array(weights), -30, 30)))
        return pa.array(np.clip(p, 0.001, 0.999))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "double")(text)


def _strength(groups: DataFrame, mean: Column) -> float:
    """Prior weight, in documents, of ``mean`` for groups with ``n`` documents and ``good`` good ones in expectation.

    By moments: the spread of the groups' shares beyond what ``n`` draws
    explain. Without such spread the prior outweighs any group.
    """
    noise = mean * (1 - mean)
    spread = F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2)
    excess, room = groups.agg(F.sum(spread - noise), F.sum((F.col("n") - 1) * noise)).first()
    if not room or excess <= 0:
        return 1e6
    return max(1.0, room / excess - 1)


def site_posteriors(scored: DataFrame) -> tuple[DataFrame, float, float]:
    """Posterior shares of good documents: one row for each host and path, the corpus share, and the path prior's weight.

    ``scored`` has ``host``, ``path`` (not NULL) and ``evidence``. Sums are
    built in two grouped steps, paths first, so a host with a third of all
    documents is summed from one row for each path and task.
    """
    paths = cut_lineage(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    share = 0.5 if total is None else float(total)
    host_weight = _strength(hosts, F.lit(share))
    prior = (F.col("good") + host_weight * share) / (F.col("n") + host_weight)
    joined = paths.join(hosts.select("host", prior.alias("host_share")), "host")
    return joined, share, _strength(joined, F.col("host_share"))


def score(docs: DataFrame, model: tuple[float, list[float]], host: Column, path: Column) -> DataFrame:
    """Rows of ``docs`` as a struct ``row``, with ``host``, ``path``, ``evidence``, ``site_share`` and ``probability``.

    NULL hosts and paths count as empty ones. An empty table gives an empty one.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        evidence("text", model).alias("evidence"),
    )
    sites, share, weight = site_posteriors(rows.select("host", "path", "evidence"))
    few = sites.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    sites = sites.select("host", "path", "n", "good", "host_share")
    joined = rows.join(F.broadcast(sites) if few else sites, ["host", "path"])
    without = (F.col("good") - F.col("evidence") + weight * F.col("host_share")) / (F.col("n") - 1 + weight)
    site = F.greatest(F.lit(0.001), F.least(F.lit(0.999), without))

    def odds(p: Column) -> Column:
        return p / (1 - p)

    base = min(0.999, max(0.001, share))
    final = odds(F.col("evidence")) * odds(F.col("site_share")) / (base / (1 - base))
    return joined.withColumn("site_share", site).select(
        "row", "host", "path", "evidence", "site_share", (final / (1 + final)).alias("probability")
    )
