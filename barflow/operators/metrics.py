"""Classification metrics computed as aggregates: accuracy and exact ROC AUC.

AUC is the rank-sum form with ties counting half:
``sum over positives of (negatives with a lower score + half the negatives
with an equal score) / (P * N)``.  Rows are first reduced to one row per
distinct score (map-side combined), the distinct scores of each group are
split into quantile bins, negatives below a bin come from a small per-bin
table, and negatives below a score inside its bin from a window over that
bin only.  No task ever holds a whole group, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import count_below
from barflow.operators.frames import with_one_row

#: Parts that a group's scores are dealt to when they meet the bounds of its bins.
SLICES = 32


def accuracy(scored: DataFrame, group_cols: list[str], score_col: str = "proba", label_col: str = "target",
             threshold: float = 0.5) -> DataFrame:
    """Samples and the share of rows where ``score > threshold`` equals the label."""
    hit = ((F.col(score_col) > F.lit(threshold)) == F.col(label_col)).cast("double")
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("samples"), F.avg(hit).alias("accuracy"))


def roc_auc(scored: DataFrame, group_cols: list[str], score_col: str = "proba", label_col: str = "target",
            bins: int = 256) -> DataFrame:
    """Positives, negatives and exact AUC per group; null AUC with one class only."""
    if not group_cols:
        whole = roc_auc(scored.withColumn("_all", F.lit(0)), ["_all"], score_col, label_col, bins)
        totals = scored.sparkSession.range(1).select(F.lit(0).alias("_all"))
        return totals.join(whole, "_all", "left").select(
            F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
            F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
            "auc",
        )
    label = F.col(label_col).cast("int")
    per_score = scored.groupBy(*group_cols, score_col).agg(
        F.sum(label).cast("bigint").alias("pos"), F.sum(F.lit(1) - label).cast("bigint").alias("neg")
    )
    cuts = [i / bins for i in range(1, bins)]
    bounds = per_score.groupBy(*group_cols).agg(F.percentile_approx(score_col, cuts, 10_000).alias("bounds"))
    # Each group's bounds go to every slice of its scores, so that one large group is joined in many tasks.
    # These copies are many times what Spark expects, so they must not be broadcast: the driver would hold them all.
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    binned = per_score.withColumn("_slice", F.pmod(F.xxhash64(score_col), F.lit(SLICES)).cast("int")).join(
        bounds.withColumn("_slice", slices).hint("merge"), [*group_cols, "_slice"], "inner").select(
        *group_cols, score_col, "pos", "neg",
        count_below(F.col("bounds"), F.col(score_col), bins - 1).alias("bin"),
    )
    per_bin = binned.groupBy(*group_cols, "bin").agg(F.sum("neg").alias("bin_neg"))
    earlier_bins = Window.partitionBy(*group_cols).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("neg_before_bin", F.coalesce(F.sum("bin_neg").over(earlier_bins), F.lit(0)))
    earlier_scores = Window.partitionBy(*group_cols, "bin").orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = binned.withColumn("neg_in_bin", F.coalesce(F.sum("neg").over(earlier_scores), F.lit(0))).join(
        per_bin.select(*group_cols, "bin", "neg_before_bin"), [*group_cols, "bin"], "inner"
    )
    credit = F.col("pos").cast("double") * (
        (F.col("neg_before_bin") + F.col("neg_in_bin")).cast("double") + F.col("neg").cast("double") / F.lit(2.0)
    )
    out = ranked.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(credit).alias("_credit"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_credit") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return out.withColumn("auc", auc).drop("_credit")


def classification_metrics(scored: DataFrame, group_cols: list[str], score_col: str = "proba",
                           label_col: str = "target") -> DataFrame:
    """Samples, accuracy and exact AUC per group."""
    acc = accuracy(scored, group_cols, score_col, label_col)
    auc = roc_auc(scored, group_cols, score_col, label_col).select(*group_cols, "auc")
    return acc.join(auc, group_cols, "left") if group_cols else with_one_row(acc, auc)
