"""Features of bars for the jobs that learn from them or store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import splits as SP
from panelcast.operators import statistical as ST
from panelcast.operators import technical as TA
from panelcast.operators.models import join_parameters
from panelcast.plans import layout as L
from panelcast.sources.bars import load_indexed_bars


def labelled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with ``row``: its label, its position ``idx`` among the instrument's labelled bars and its temporal ``split``; NULL without a label."""
    bars = load_indexed_bars(spark, data_dir)
    sizes = bars.where("label is not null").groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    split = SP.split_at(F.col("label_idx"), F.col("n"))
    row = F.when(F.col("label").isNotNull(), F.struct("label", F.col("label_idx").alias(L.IDX), split.alias("split")))
    return join_parameters(bars, sizes, ["symbol"], 2).withColumn("row", row).drop("label", "label_idx", "n")


def technical_rows(bars: DataFrame) -> DataFrame:
    """symbol, ts, the 89 technical columns and the fields of ``row`` of each bar that has one.

    Features are computed anew whenever they are read: 89 numbers a bar take
    far longer to move and to store than the bars that they come from. So
    whatever can be worked out without features should be in ``row`` already.
    """
    found = TA.technical_features(bars, keep=("row",)).where("row is not null")
    return found.select("symbol", "ts", *TA.technical_columns(), "row.*")


def features_of(bars: DataFrame):
    """A function that gives symbol, ts and the wanted technical and statistical columns of ``bars``, and computes no others."""

    def chosen(columns) -> DataFrame:
        wanted = set(columns)
        technical = [i for i in TA.INDICATORS if wanted & set(TA.indicator_columns(i))]
        statistics = [f for f in ST.FEATURES if wanted & set(ST.feature_columns(f))]
        frames = [TA.technical_features(bars, technical)] if technical else []
        frames += [ST.statistical_features(bars, statistics)] if statistics else []
        found = frames[0] if len(frames) == 1 else frames[0].join(frames[1], ["symbol", "ts"])
        return found.select("symbol", "ts", *columns)

    return chosen
