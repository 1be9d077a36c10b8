"""Licence notices inside documents, found with DataFrame functions only.

Texts are compared as sets of five-word shingles. Overlapping windows of a
document and the notices get MinHash signatures; where one value agrees, the
window retrieves the notice. Windows are two to four times as long as a notice.
With 32 values, one that holds the whole notice retrieves it with probability
1 - 0.75 ** 32 (0.9999) or more, one that holds 80 % of it with 0.998 or more.
Exact containment of the notice's shingles in the window then decides. Related
licences share most of their wording; where all that speaks for one also speaks
for another that explains more of the window, only the latter counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
VALUES = 32


def shingles(words: Column | str) -> Column:
    """Hashes of all runs of five words of an array column; fewer words give none."""
    later = lambda i: [F.get(words, i + k) for k in range(1, WORDS)]
    return F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *later(i))), 1, F.greatest(F.size(words) - WORDS + 1, F.lit(0)))


def words_of(text: Column | str) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def signature(window: Column) -> Column:
    """MinHash values of an array of shingle hashes."""
    seeds = F.array(*[F.lit(k) for k in range(VALUES)])
    return F.transform(seeds, lambda k: F.array_min(F.transform(window, lambda s: F.xxhash64(s, k))))


def _places(step: int) -> Column:
    """Starts of the windows of a text that are ``2 * step`` shingles long and overlap by half."""
    starts = F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(step))
    return F.transform(starts, lambda at: F.struct(F.lit(step).alias("step"), at.alias("at")))


def _explains_more(other: Column, match: Column) -> Column:
    """Whether another licence's notice has all shingles that a match found, and more of them or a larger share of its own."""
    more = (F.size(other["held"]) > F.size(match["held"])) | (other["containment"] > match["containment"])
    return (other["license"] != match["license"]) & more & (F.size(F.array_except(match["held"], other["held"])) == 0)


def find_notices(docs: DataFrame, notices: list[tuple[str, str]], least: float = 0.8, id_col: str = "doc_id") -> DataFrame:
    """Licences whose notices documents hold: one row per document and licence.

    ``notices`` are pairs of a licence id and a text of at least five words.
    Returns the document's id, ``license``, ``containment`` (the largest share
    of a notice's shingles in one window, ``least`` or more) and ``first_word``
    (where the first such window starts). Documents without a notice, without
    text or with fewer than five words give no row; repeated ids are merged.

    ``notices`` is a list on the driver and small by nature, so its signatures
    are broadcast. Windows of a document without any shingle of a notice would
    retrieve nothing and are not signed.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices, "license string, notice string").select("license", words_of("notice").alias("words"))
    known = known.select("license", F.array_distinct(shingles("words")).alias("notice")).where("size(notice) > 0")
    rows = known.collect()
    # Windows of one length serve all notices of up to half as many shingles.
    steps = {len(r["notice"]): 1 << (len(r["notice"]) - 1).bit_length() for r in rows}
    step = F.pow(2, F.ceil(F.log2(F.size("notice")))).cast("int")
    signed = known.select("license", "notice", step.alias("step"), F.posexplode(signature(F.col("notice"))).alias("k", "value"))
    sought = F.split(F.lit(",".join(str(s) for s in {s for r in rows for s in r["notice"]})), ",").cast("array<bigint>")

    texts = docs.select(F.col(id_col).alias("id"), words_of("text").alias("words")).select("id", shingles("words").alias("shingles"))
    places = [_places(s) for s in sorted(set(steps.values()))]
    # As part of the explode rather than as a filter, which would be evaluated for every word of the text.
    relevant = F.when((F.size("shingles") > 0) & F.arrays_overlap("shingles", sought), F.concat(*places))
    windows = texts.select("id", "shingles", F.explode(relevant).alias("place")).select(
        "id", "place.step", "place.at", F.slice("shingles", F.col("place.at") + 1, 2 * F.col("place.step")).alias("window")
    )
    retrieved = (
        windows.select("id", "step", "at", "window", F.posexplode(signature(F.col("window"))).alias("k", "value"))
        .join(F.broadcast(signed), ["step", "k", "value"])
    )
    held = F.array_intersect("notice", "window")
    share = F.size(held) / F.size("notice")
    near = retrieved.where(share >= least).withColumn("match", F.struct("license", share.alias("containment"), held.alias("held")))
    # The window's hash keeps texts with the same id apart.
    matches = near.groupBy("id", "step", "at", F.xxhash64("window")).agg(F.collect_set("match").alias("matches"))
    best = F.filter("matches", lambda m: ~F.exists("matches", lambda other: _explains_more(other, m)))
    found = matches.select("id", "at", F.explode(best).alias("match")).select("id", "at", "match.license", "match.containment")
    return found.groupBy("id", "license").agg(F.max("containment").alias("containment"), F.min("at").alias("first_word")).select(
        F.col("id").alias(id_col), "license", "containment", "first_word"
    )
