"""Evaluation of a binary classifier or rule: split, counts, reports and curves.

Everything is an aggregate over the scored rows. Curves group rows by
distinct score before any ordering, and running sums over the descending
score order come from ``running_totals``, which avoids a single-task window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.prefix import running_totals
from canopy.session import materialize

_CLASSES = [0, 1]


def class_distribution(dataset: DataFrame, label: str = "label") -> DataFrame:
    """Row count per label value present, and the dataset total."""
    per = dataset.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    return per.select(F.col(label).alias("label"), "n", F.sum("n").over(total).alias("total"))


def class_counts(dataset: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per label, collected to the driver (one number per class)."""
    return {r[0]: r[1] for r in dataset.groupBy(label).count().collect()}


def split_quotas(counts: dict[int, int], test_size: float = 0.25) -> tuple[dict[int, int] | None, int]:
    """Test rows per class, by largest remainder, and the test size ``ceil(test_size * n)``.

    Returns ``(None, t)`` when some class has fewer than 2 rows, in which case
    the split is not stratified. Raises on an empty or single-class dataset.
    """
    n = sum(counts.values())
    if n == 0:
        raise ValueError("empty dataset: nothing to split")
    if len([c for c, k in counts.items() if k > 0]) < 2:
        raise ValueError("the dataset has a single class; a classifier cannot be trained or evaluated")
    t = math.ceil(test_size * n)
    if min(counts.values()) < 2:
        return None, t
    exact = {c: t * k / n for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas, t


def stratified_split(
    dataset: DataFrame,
    keys: list[str] = ["site_id", "bucket"],
    label: str = "label",
    test_size: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Add ``part`` ('train' or 'test') with exact per-class test counts.

    The input is written once, since it is read twice (class counts, then
    the assignment). Rows are ranked by a seeded hash of their key, so the split depends only
    on the seed and the rows, never on partitioning. Exact quotas without a
    per-class window: rows are counted per (class, hash prefix), whole
    prefixes below a class's quota go to test, and only rows in the one
    boundary prefix per class are ranked individually.
    """
    dataset = materialize(dataset, "split-input")
    counts = class_counts(dataset, label)
    quotas, t = split_quotas(counts, test_size)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    rows = dataset.withColumn("_h", h).withColumn("_p", F.shiftright(F.col("_h"), 48))
    if quotas is None:
        rows = rows.withColumn("_g", F.lit(0))
        quota_col = F.lit(t)
    else:
        rows = rows.withColumn("_g", F.col(label))
        quota_col = F.coalesce(*[F.when(F.col("_g") == F.lit(c), F.lit(q)) for c, q in quotas.items()], F.lit(0))
    per_prefix = rows.groupBy("_g", "_p").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    per_prefix = per_prefix.withColumn("_before", F.coalesce(F.sum("_n").over(upto), F.lit(0)))
    per_prefix = per_prefix.withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_n"), quota_col - F.col("_before"))))
    # At most (classes x 2^16) rows, so the prefix table is broadcast.
    rows = rows.join(F.broadcast(per_prefix.select("_g", "_p", "_n", "_take")), ["_g", "_p"], "inner")
    rank = F.row_number().over(Window.partitionBy("_g", "_p").orderBy("_h", *keys))
    part = F.when(F.col("_take") >= F.col("_n"), "test").when(F.col("_take") <= 0, "train").when(rank <= F.col("_take"), "test").otherwise("train")
    return rows.withColumn("part", part).drop("_h", "_p", "_g", "_n", "_take")


def confusion_matrix(scored: DataFrame, actual: str = "label", predicted: str = "prediction") -> DataFrame:
    """Counts per (actual, predicted) class, all four cells present."""
    counts = [F.sum(((F.col(actual) == a) & (F.col(predicted) == p)).cast("long")).alias(f"c{a}{p}") for a in _CLASSES for p in _CLASSES]
    cells = scored.agg(*counts)
    stacked = ", ".join(f"{a}, {p}, coalesce(c{a}{p}, 0L)" for a in _CLASSES for p in _CLASSES)
    return cells.selectExpr(f"stack(4, {stacked}) as (actual, predicted, n)").select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")
    )


def classification_report(matrix: DataFrame, with_accuracy: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages.

    Computed from a confusion matrix (actual, predicted, n); 0/0 counts as 0.
    """
    wide = matrix.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(f"c{a}{p}") for a in _CLASSES for p in _CLASSES])
    cols = []
    for c in _CLASSES:
        o = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        p = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
        r = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
        cols += [p.alias(f"p{c}"), r.alias(f"r{c}"), (tp + fn).alias(f"s{c}")]
    m = wide.select(*cols, (F.col("c00") + F.col("c11")).alias("_right"))
    for c in _CLASSES:
        m = m.withColumn(f"f{c}", F.coalesce(F.try_divide(2 * F.col(f"p{c}") * F.col(f"r{c}"), F.col(f"p{c}") + F.col(f"r{c}")), F.lit(0.0)))
    total = F.col("s0") + F.col("s1")

    def w(metric):
        return F.coalesce(F.try_divide(F.col(f"{metric}0") * F.col("s0") + F.col(f"{metric}1") * F.col("s1"), total), F.lit(0.0))

    rows = [
        F.struct(F.lit("0").alias("class"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("class"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"), ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), w("p").alias("precision"), w("r").alias("recall"), w("f").alias("f1"), total.alias("support")),
    ]
    acc = F.coalesce(F.try_divide(F.col("_right"), total), F.lit(0.0)).cast("double")
    out = m.select(F.explode(F.array(*rows)).alias("r"), acc.alias("accuracy")).select(
        "r.class",
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.coalesce(F.col("r.support"), F.lit(0)).cast("long").alias("support"),
        "accuracy",
    )
    return out if with_accuracy else out.drop("accuracy")


def score_points(scored: DataFrame, score: str = "score", label: str = "label") -> tuple[DataFrame, int, int]:
    """Distinct scores in descending order with running counts, and the class totals.

    Columns: score, pos, neg (rows at this score), cum_pos, cum_neg (rows at
    or above it), cum_rows (the 1-based rank of the score). The per-score
    table is written once, so the scored rows are computed once for the
    totals, the range boundaries and the running sums.
    """
    per = materialize(
        scored.groupBy(F.col(score).alias("score")).agg(
            F.sum((F.col(label) == 1).cast("long")).alias("pos"),
            F.sum((F.col(label) == 0).cast("long")).alias("neg"),
        ),
        "score-points",
    )
    tot = per.agg(F.sum("pos"), F.sum("neg")).first()
    return running_totals(per, "score", ["pos", "neg"], descending=True), int(tot[0] or 0), int(tot[1] or 0)



def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points from (0, 0), one per distinct score in descending order."""
    pts, P, N = score_points(scored, score, label)
    if P == 0 or N == 0:
        raise ValueError("a ROC curve needs both classes")
    curve = pts.select(
        F.col("cum_rows").cast("int").alias("step"),
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(N))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(P))).alias("tpr"),
    )
    origin = pts.sparkSession.range(1).select(
        F.lit(0).alias("step"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(curve)


def _auc(P: int, N: int) -> F.Column:
    """Trapezoid area: each score adds (neg/N) * (tpr_k + tpr_k-1) / 2, with tpr_k-1 = (cum_pos - pos)/P."""
    return F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos"))) / F.lit(2.0 * P * N)


def _ap(P: int) -> F.Column:
    """Average precision: each score adds (pos/P) * precision at that score."""
    return F.sum((F.col("pos") / F.lit(float(P))) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid area under the ROC curve, with the class counts; an error without both classes."""
    pts, P, N = score_points(scored, score, label)
    if P == 0 or N == 0:
        raise ValueError("ROC area needs both classes")
    return pts.agg(_auc(P, N).cast("double").alias("auc")).select(
        "auc", F.lit(P).cast("long").alias("positives"), F.lit(N).cast("long").alias("negatives")
    )


def pr_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall per distinct score in descending order, steps from 1."""
    pts, P, _ = score_points(scored, score, label)
    if P == 0:
        raise ValueError("a precision-recall curve needs positives")
    return pts.select(
        F.col("cum_rows").cast("int").alias("step"),
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.lit(float(P))).alias("recall"),
    )


def average_precision(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``sum_n (R_n - R_n-1) * P_n`` over the PR points; not a trapezoid area."""
    pts, P, _ = score_points(scored, score, label)
    if P == 0:
        raise ValueError("average precision needs positives")
    return pts.agg(_ap(P).cast("double").alias("ap"))


def ranking_summary(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC area and average precision in one pass, with class counts; null scores without both classes."""
    pts, P, N = score_points(scored, score, label)
    ok = P > 0 and N > 0
    auc = _auc(P, N) if ok else F.lit(None)
    ap = _ap(P) if ok else F.lit(None)
    return pts.agg(auc.cast("double").alias("auc"), ap.cast("double").alias("ap")).select(
        "auc", "ap", F.lit(P).cast("long").alias("positives"), F.lit(N).cast("long").alias("negatives")
    )


def feature_histograms(dataset: DataFrame, features: list[str], bins: int = 20) -> DataFrame:
    """Equal-width bins per feature from its min to max, empty bins included.

    A constant feature spans min - 0.5 to max + 0.5; the maximum falls in the
    last bin. The ranges are one row per feature and are
    broadcast, so the values are counted where they are.
    """
    long = dataset.unpivot([], features, "feature", "v").where(F.col("v").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    ranges = ranges.select(
        "feature",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo0"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi0"),
    ).withColumn("width", (F.col("hi0") - F.col("lo0")) / F.lit(float(bins)))
    b = F.least(F.floor((F.col("v") - F.col("lo0")) / F.col("width")), F.lit(bins - 1)).cast("int")
    counts = long.join(F.broadcast(ranges), "feature", "inner").groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("feature", "lo0", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["feature", "bin"], "left")
    lo = F.col("lo0") + F.col("bin") * F.col("width")
    return out.select("feature", "bin", lo.alias("lo"), (lo + F.col("width")).alias("hi"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
