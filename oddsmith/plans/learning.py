"""Learned views: pollster house effects, a logistic ensemble, source weights, pollster ratings.

Each model is fitted from sufficient statistics that Spark aggregates over the whole
data (sums, Gram matrices); only those fixed-size statistics reach the Spark driver, where a
small dense system is solved. Parameter counts are the number of sources, never the number
of rows.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.operators.windows import latest_by
from oddsmith.plans.effects import fit_effects


def pollster_house_effect(margins: DataFrame, penalty: float = 10.0, origin: str = DEFAULT_PRESET.campaign_start) -> DataFrame:
    """House effect h per pollster minimising sum (margin - a[contest, week] - h[pollster])^2 +
    penalty * sum h^2: the trend fit without ties between a contest's weeks."""
    return fit_effects(margins, penalty, 0.0, origin)[1]


def training_rows(report: DataFrame, outcomes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """One Harbor-side report row per labelled contest (highest market_yes, then book_prob)."""
    rows = report.filter(F.col("side") == preset.harbor_side).select("contest", "market_yes", "book_prob", "model_a_prob", "model_b_prob").distinct()
    rows = rows.filter(F.col("contest").isNotNull())
    best = latest_by(rows, ["contest"], [F.col("market_yes"), F.col("book_prob"), F.col("model_a_prob"), F.col("model_b_prob")])
    return best.join(outcomes, on="contest", how="inner").filter(F.col("y").isNotNull())


FEATURES = ("market_yes", "book_prob", "model_a_prob", "model_b_prob")


def ensemble_forecast(train: DataFrame, l2: float = 0.01) -> DataFrame:
    """Logistic regression of the Harbor win on the four sources.

    Minimises mean log-loss + l2 * ||w||^2 (intercept free) with Spark ML, whose objective
    is mean log-loss + regParam / 2 * ||w||^2 without standardisation.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    imputed = train.select(
        "contest",
        F.col("y").cast("int").alias("y"),
        *[F.coalesce(F.col(f), F.col("model_a_prob"), F.lit(0.5)).alias(f) for f in FEATURES],
    )
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(imputed).withColumn("label", F.col("y").cast("double"))
    lr = LogisticRegression(regParam=2 * l2, elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
    model = lr.fit(data)
    pred = model.transform(data)
    from pyspark.ml.functions import vector_to_array

    return pred.select("contest", "y", vector_to_array("probability")[1].alias("combined_prob"))


def _simplex_least_squares(a: np.ndarray, b: np.ndarray, c: float) -> tuple[np.ndarray, float]:
    """min w'Aw - 2b'w + c over w >= 0, sum w = 1, by enumerating supports (k is small)."""
    k = len(b)
    best_w, best_f = None, np.inf
    for size in range(1, k + 1):
        for support in itertools.combinations(range(k), size):
            s = list(support)
            m = np.zeros((size + 1, size + 1))
            m[:size, :size] = 2 * a[np.ix_(s, s)]
            m[:size, size] = 1.0
            m[size, :size] = 1.0
            rhs = np.concatenate([2 * b[s], [1.0]])
            sol = np.linalg.lstsq(m, rhs, rcond=None)[0]
            w_s = sol[:size]
            if np.any(w_s < -1e-12) or abs(w_s.sum() - 1) > 1e-9:
                continue
            w = np.zeros(k)
            w[s] = np.clip(w_s, 0, None)
            w /= w.sum()
            f = float(w @ a @ w - 2 * b @ w + c)
            if f < best_f - 1e-15:
                best_w, best_f = w, f
    return best_w, best_f


def source_weights(train: DataFrame, names: tuple[str, ...] = ("market", "books", "model_a", "model_b")) -> DataFrame:
    """Convex weights over the four sources minimising the Brier score of their average.

    The 4x4 second moments, the cross moments with y and mean y^2 are aggregated in one
    Spark pass; the tiny simplex-constrained problem is then solved exactly.
    """
    rows = train.filter(F.col("market_yes").isNotNull() & F.col("book_prob").isNotNull() & F.col("model_a_prob").isNotNull() & F.col("model_b_prob").isNotNull())
    y = F.col("y").cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y * y).alias("yy")]
    for i, f in enumerate(FEATURES):
        aggs.append(F.avg(F.col(f) * y).alias(f"b{i}"))
        for j in range(i, len(FEATURES)):
            aggs.append(F.avg(F.col(f) * F.col(FEATURES[j])).alias(f"a{i}{j}"))
    m = rows.agg(*aggs).first()
    spark = train.sparkSession
    n = int(m["n"])
    if n == 0:
        return spark.createDataFrame([(s, None, 0, None) for s in names], "source string, weight double, n_contests bigint, brier double")
    k = len(FEATURES)
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = m[f"a{i}{j}"]
    b = np.array([m[f"b{i}"] for i in range(k)])
    w, f = _simplex_least_squares(a, b, float(m["yy"]))
    return spark.createDataFrame([(names[i], float(w[i]), n, float(f)) for i in range(k)], "source string, weight double, n_contests bigint, brier double")


def shrinkage_strength(errors: DataFrame) -> float:
    """Empirical-Bayes prior strength for per-pollster mean squared errors.

    k = (pooled within-pollster variance of squared errors) / (between-pollster variance
    of true mean squared errors), the latter estimated as the variance of the pollster
    means minus their expected sampling variance. Computed from per-pollster moments.
    """
    sq = F.col("error") * F.col("error")
    per = errors.groupBy("pollster").agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("m"), F.var_samp(sq).alias("v"))
    m = per.agg(
        (F.sum(F.when(F.col("n") > 1, (F.col("n") - 1) * F.col("v"))) / F.sum(F.when(F.col("n") > 1, F.col("n") - 1))).alias("within"),
        F.var_samp("m").alias("between_raw"),
        F.avg(1 / F.col("n")).alias("inv_n"),
    ).first()
    if m is None or m["within"] is None or m["between_raw"] is None:
        return 20.0
    between = m["between_raw"] - m["within"] * m["inv_n"]
    if between <= 0:
        return 1000.0
    return float(min(max(m["within"] / between, 1.0), 1000.0))


def pollster_ratings(errors: DataFrame, volume: DataFrame, house: DataFrame, prior_strength: float | None = None) -> DataFrame:
    # ``volume``: pollster, n_questions, feed_grade (the feed's own grade, kept for comparison).
    """Ratings from accuracy, methodology and volume.

    Each pollster's mean squared margin error is shrunk toward the mean of its
    methodology group, with weight n / (n + k), so thin records lean on their peers (a
    normal hierarchical estimate). ``k`` is estimated from the data unless given. The
    predicted error sets the rating; grades are cut at fixed error levels (in margin
    points) so they are stable across runs and data sizes.
    """
    k = shrinkage_strength(errors) if prior_strength is None else prior_strength
    per = errors.groupBy("pollster", "methodology").agg(F.count(F.lit(1)).alias("n_scored"), F.avg(F.col("error") * F.col("error")).alias("mse"), F.avg("error").alias("bias"))
    group = errors.groupBy("methodology").agg(F.avg(F.col("error") * F.col("error")).alias("group_mse"))
    overall = errors.agg(F.avg(F.col("error") * F.col("error"))).first()[0]
    per = per.join(group, on=per["methodology"].eqNullSafe(group["methodology"]), how="left").drop(group["methodology"])
    prior = F.coalesce(F.col("group_mse"), F.lit(overall))
    shrunk = (F.col("n_scored") * F.col("mse") + F.lit(k) * prior) / (F.col("n_scored") + F.lit(k))
    per = per.withColumn("predicted_rmse", F.sqrt(shrunk))
    per = per.groupBy("pollster").agg(
        F.sum("n_scored").alias("n_scored"),
        (F.sum(F.col("predicted_rmse") * F.col("n_scored")) / F.sum("n_scored")).alias("predicted_rmse"),
        (F.sum(F.col("bias") * F.col("n_scored")) / F.sum("n_scored")).alias("mean_error"),
        F.max_by("methodology", "n_scored").alias("methodology"),
    )
    out = volume.join(per, on="pollster", how="left").join(house, on="pollster", how="left")
    r = F.col("predicted_rmse")
    grade = (
        F.when(r.isNull(), F.lit("unrated"))
        .when(r < 3, F.lit("A"))
        .when(r < 4.5, F.lit("B"))
        .when(r < 6, F.lit("C"))
        .otherwise(F.lit("D"))
    )
    return out.select(
        "pollster",
        "n_questions",
        "feed_grade",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "methodology",
        "mean_error",
        "predicted_rmse",
        "house_effect",
        grade.alias("rating"),
    )
