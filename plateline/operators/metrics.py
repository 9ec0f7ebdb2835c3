"""Classification metrics as distributed aggregates over (label, probability) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateline.operators.ranks import distinct_counts, order_statistics, running_totals

LOG_LOSS_EPS = 1e-15


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC AUC, ties counted half: one row (rows, auc); auc null without both classes.

    AUC = sum(pos * (neg_below + neg/2)) / (P * N) over distinct scores.
    """
    w = (df.select(F.col(score).alias("_s"),
                   F.col(label).cast("long").alias("_pos"),
                   (F.lit(1) - F.col(label)).cast("long").alias("_neg")))
    rt = running_totals(distinct_counts(w, "_s", ["_pos", "_neg"]), "_s", ["_pos", "_neg"], reduced=True)
    return _area(rt, "below__neg", "auc")


def _area(counts: DataFrame, below: str, name: str) -> DataFrame:
    """(rows, area) from positives `_pos`, negatives `_neg` and negatives `below` of each score.

    Counts are multiplied as doubles: their products outgrow a 64-bit integer.
    """
    pos, p, n = F.col("_pos").cast("double"), F.col("_p").cast("double"), F.col("_n")
    agg = counts.agg(F.sum(pos * (F.col(below) + F.col("_neg") / 2.0)).alias("_num"),
                     F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return agg.select((F.coalesce("_p", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("rows"),
                      F.when((p > 0) & (n > 0), F.col("_num") / (p * n)).alias(name))


def binned_roc_auc(df: DataFrame, label: str, score: str, bins: int = 10000) -> DataFrame:
    """ROC AUC from equal-width score bins on [0, 1]; pairs inside one bin count half.

    The error is at most half the share of positive-negative pairs sharing a bin.
    Only `bins` rows survive the partial aggregation, so the final step is tiny.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1))
    counts = df.groupBy(b.alias("_b")).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("_neg"))
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_nb", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    return _area(cum, "_nb", "auc_approx")


def log_loss_expr(label: str, score: str):
    q = F.least(F.greatest(F.col(score), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    y = F.col(label).cast("double")
    return -F.avg(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def brier_expr(label: str, score: str):
    d = F.col(score) - F.col(label).cast("double")
    return F.avg(d * d)


def accuracy_expr(label: str, score: str, threshold: float = 0.5):
    pred = (F.col(score) >= F.lit(threshold)).cast("int")
    return F.avg((pred == F.col(label)).cast("double"))


def point_metrics(df: DataFrame, label: str, score: str) -> DataFrame:
    """rows, log loss, Brier score and accuracy in one aggregate pass."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  log_loss_expr(label, score).alias("log_loss"),
                  brier_expr(label, score).alias("brier"),
                  accuracy_expr(label, score).alias("accuracy"))


def classification_metrics(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: test_auc, test_logloss, test_brier, test_accuracy (unweighted)."""
    auc = roc_auc(df, label, score).select("auc")
    pm = point_metrics(df, label, score)
    return pm.crossJoin(auc).select(
        F.col("auc").alias("test_auc"), F.col("log_loss").alias("test_logloss"),
        F.col("brier").alias("test_brier"), F.col("accuracy").alias("test_accuracy"))


def calibration_curve(df: DataFrame, label: str, score: str, n_bins: int = 10) -> DataFrame:
    """Reliability table over quantile bins of the score.

    Edges are the k/n_bins quantiles, linearly interpolated at position k(n-1)/n_bins of
    the sorted scores. A row's bin is the number of edges strictly below its score,
    so tied scores share a bin. Empty bins are left out. Everything is computed from
    one table of distinct scores with their counts and positives.
    """
    dc = distinct_counts(df.select(F.col(score).alias("_s"), F.lit(1).alias("_n"),
                                   F.col(label).cast("long").alias("_y")), "_s", ["_n", "_y"])
    n = dc.agg(F.sum("_n").alias("_total"))
    ks = df.sparkSession.range(1, n_bins).select(F.col("id").cast("int").alias("_k"))
    pos = ks.crossJoin(n).select(
        "_k", (F.col("_k") * (F.col("_total") - 1) / F.lit(float(n_bins))).alias("_at"))
    pos = pos.select("_k", "_at", F.floor("_at").cast("long").alias("_lo"),
                     F.ceil("_at").cast("long").alias("_hi"))
    lo = pos.select("_k", "_at", F.col("_lo").alias("pos"), F.lit("lo").alias("_end"))
    hi = pos.select("_k", "_at", F.col("_hi").alias("pos"), F.lit("hi").alias("_end"))
    values = order_statistics(dc.select("_s", "_n"), "_s", lo.unionByName(hi), count_col="_n")
    edges = (values.groupBy("_k", "_at")
             .agg(F.max(F.when(F.col("_end") == "lo", F.col("_s"))).alias("_vlo"),
                  F.max(F.when(F.col("_end") == "hi", F.col("_s"))).alias("_vhi"),
                  F.max(F.when(F.col("_end") == "lo", F.col("pos"))).alias("_plo"))
             .select((F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_at") - F.col("_plo")))
                     .alias("_edge")))
    edge_list = edges.agg(F.collect_list("_edge").alias("_edges"))
    binned = dc.crossJoin(F.broadcast(edge_list)).withColumn(
        "bin", F.size(F.filter("_edges", lambda e: e < F.col("_s"))).cast("int"))
    return binned.groupBy("bin").agg(
        F.sum("_n").alias("rows"),
        (F.sum(F.col("_s") * F.col("_n")) / F.sum("_n")).alias("mean_predicted"),
        (F.sum("_y") / F.sum("_n")).alias("observed_rate"))
