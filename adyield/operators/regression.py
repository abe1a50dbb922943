"""Daily revenue regression on channel spend and calendar controls.

The design matrix has one row per spend day.  Fitting is the normal-equation
method used for large least-squares problems: one distributed aggregate
computes ``X^T X``, ``X^T y`` and ``y^T y`` (each task sums its rows' outer
products, partial sums merge in the shuffle), and only that p x p system
reaches the driver, where it is solved with a pseudo-inverse so a singular
design still gets the minimum-norm solution.  Predictions, residuals and fit
diagnostics are again Spark column expressions over the day table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.functions.columns import day_of_week
from adyield.functions.distributions import f_sf, t_ppf, t_sf2
from adyield.operators.reports import spend_pivot
from adyield.session import materialize

TRAIN_FRACTION = 0.8
TARGET = "daily_revenue"
CONTROLS = ("day_of_week", "trend", "promo_flag")


def regression_features(clean_spend: DataFrame, daily_revenue: DataFrame,
                        channels=None) -> DataFrame:
    """One row per spend day: spend per channel, weekday, trend, platform promo flag, revenue.

    ``clean_spend`` is the cleaned spend table (its dates, channels and
    amounts are those of the campaign-day fact table, one row per spend
    row); ``daily_revenue`` is gross order revenue per order date, 0 when a
    day has none.
    """
    pivot = spend_pivot(clean_spend, channels)
    spend_cols = [c for c in pivot.columns if c.startswith("spend_")]
    flags = clean_spend.groupBy("date").agg(F.max("promo_flag").cast("int").alias("promo_flag"))
    first_day = clean_spend.agg(F.min("date").alias("_d0"))
    rev = daily_revenue.select(F.col("order_date").alias("date"), F.col("daily_revenue"))
    out = pivot.join(flags, "date").crossJoin(F.broadcast(first_day)) \
        .join(rev, "date", "left")
    return out.select(
        "date", *spend_cols, day_of_week("date").alias("day_of_week"),
        F.datediff("date", "_d0").cast("int").alias("trend"), "promo_flag",
        F.coalesce("daily_revenue", F.lit(0.0)).alias("daily_revenue"))


def feature_columns(features: DataFrame) -> list[str]:
    """Regressors in model order: spend columns by name, then the calendar controls."""
    spend = sorted(c for c in features.columns if c.startswith("spend_"))
    return spend + list(CONTROLS)


def time_split(features: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Label the first ``floor(f * n)`` dates 'train' and the rest 'test' (date order)."""
    n = features.agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("date")
    ranked = features.select("date").withColumn("_rk", F.row_number().over(w)) \
        .crossJoin(F.broadcast(n))
    return ranked.select(
        "date", F.when(F.col("_rk") <= F.floor(F.lit(train_fraction) * F.col("_n")), "train")
        .otherwise("test").alias("split"))


@dataclass
class OlsModel:
    """Fitted least-squares model: terms ('const' first), coefficients and inference."""
    terms: list[str]
    coefficients: np.ndarray
    std_errors: np.ndarray | None
    n: int
    df_resid: int
    sse: float
    singular: bool
    #: Inverse of X'X, the constant first; None where there is none.
    inverse: np.ndarray | None = None

    def prediction(self) -> F.Column:
        """Column expression ``const + sum(coefficient * regressor)``."""
        expr = F.lit(float(self.coefficients[0]))
        for term, b in zip(self.terms[1:], self.coefficients[1:]):
            expr = expr + F.lit(float(b)) * F.col(term).cast("double")
        return expr


def centred_products(rows: DataFrame, names: list[str]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of rows, the columns' means and deviations, and sums of products of the columns in those terms."""
    p = len(names)
    cols = [F.col(c).cast("double") for c in names]
    first = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in cols], *[F.stddev_pop(c) for c in cols]).first()
    mean = np.array([x or 0.0 for x in first[1:p + 1]])
    unit = np.array([x or 1.0 for x in first[p + 1:]])
    z = [(c - F.lit(float(m))) / F.lit(float(u)) for c, m, u in zip(cols, mean, unit)]
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    sums = rows.agg(*[F.sum(z[i] * z[j]) for i, j in pairs]).first()
    products = np.zeros((p, p))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    return int(first[0]), mean, unit, products


def fit_ols(train: DataFrame, regressors: list[str], target: str = TARGET) -> OlsModel:
    """Ordinary least squares with intercept for one target; see :func:`fit_targets`."""
    return fit_targets(train, regressors, [target])[0]


def fit_targets(train: DataFrame, regressors: list[str], targets: list[str]) -> list[OlsModel]:
    """Ordinary least squares with intercept for each target, by distributed sums of products.

    The sums are taken over centred columns in units of their deviation, so
    neither the fit nor the test for a singular design depends on the units of
    spend and revenue.  Coefficients minimise the residual sum of squares; a
    rank-deficient design gets the solution of least norm and no standard errors.
    """
    n, mean, unit, products = centred_products(train, [*regressors, *targets])
    p = len(regressors)
    models = []
    for k in range(p, p + len(targets)):
        own = [*range(p), k]
        models.append(_solve(regressors, n, mean[own], unit[own], products[np.ix_(own, own)]))
    return models


def _solve(regressors: list[str], n: int, mean: np.ndarray, unit: np.ndarray, products: np.ndarray) -> OlsModel:
    """The model from :func:`centred_products` of the regressors and, last, the target."""
    p = len(regressors) + 1
    if not n:
        return OlsModel(["const", *regressors], np.zeros(p), None, 0, -p, 0.0, True)
    zz, zy = products[:-1, :-1], products[:-1, -1]
    size, axes = np.linalg.eigh(zz)
    free = size <= n * p * 1e-12
    scaled = axes[:, ~free] @ ((axes[:, ~free].T @ zy) / size[~free])
    center, scale = mean[:-1], unit[:-1]

    def with_constant(slopes: np.ndarray, at_center: float) -> np.ndarray:
        return np.concatenate([[at_center - slopes @ center], slopes])

    beta = with_constant(scaled * unit[-1] / scale, mean[-1])
    if free.any():
        # Directions that change no prediction: take out of the solution what lies along them.
        null = np.stack([with_constant(v / scale, 0.0) for v in axes[:, free].T], axis=1)
        basis, _ = np.linalg.qr(null / np.linalg.norm(null, axis=0))
        beta = beta - basis @ (basis.T @ beta)
    sse = max(float(products[-1, -1] - scaled @ zy), 0.0) * unit[-1] ** 2
    df_resid, singular = n - p, bool(free.any()) or n <= p
    errors = inverse = None
    if not singular:
        slopes = np.linalg.inv(zz) / np.outer(scale, scale)
        beside = -slopes @ center
        inverse = np.block([[np.array([[1 / n - center @ beside]]), beside[None, :]], [beside[:, None], slopes]])
        errors = np.sqrt(np.maximum(np.diag(inverse) * sse / df_resid, 0.0))
    return OlsModel(["const", *regressors], beta, errors, n, df_resid, sse, singular, inverse)


COEF_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in (
    ("term", T.StringType()), ("coefficient", T.DoubleType()), ("std_error", T.DoubleType()),
    ("t_value", T.DoubleType()), ("p_value", T.DoubleType()), ("ci_low", T.DoubleType()),
    ("ci_high", T.DoubleType()))])


def coefficient_table(spark, model: OlsModel) -> DataFrame:
    """One row per term: coefficient, standard error, t, two-sided p and 95% interval."""
    rows = []
    tcrit = t_ppf(0.975, model.df_resid) if model.std_errors is not None else None
    for i, term in enumerate(model.terms):
        b = float(model.coefficients[i])
        if model.std_errors is None:
            rows.append((term, b, None, None, None, None, None))
            continue
        se = float(model.std_errors[i])
        t = b / se if se > 0 else float("nan")
        p = t_sf2(t, model.df_resid) if se > 0 else None
        rows.append((term, b, se, None if math.isnan(t) else t, p,
                     b - tcrit * se, b + tcrit * se))
    return spark.createDataFrame(rows, COEF_SCHEMA)


def predict(model: OlsModel, rows: DataFrame, target: str = TARGET) -> DataFrame:
    """Per row: actual target, prediction and residual."""
    return rows.select("date", F.col(target).alias("daily_revenue"),
                       model.prediction().alias("predicted")) \
        .withColumn("residual", F.col("daily_revenue") - F.col("predicted"))


FIT_STATS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in (
    ("n_obs", T.LongType()), ("df_model", T.LongType()), ("df_resid", T.LongType()),
    ("r_squared", T.DoubleType()), ("adj_r_squared", T.DoubleType()),
    ("f_statistic", T.DoubleType()), ("f_p_value", T.DoubleType()),
    ("log_likelihood", T.DoubleType()), ("aic", T.DoubleType()), ("bic", T.DoubleType()),
    ("durbin_watson", T.DoubleType()), ("residual_skew", T.DoubleType()),
    ("residual_kurtosis", T.DoubleType()), ("jarque_bera", T.DoubleType()))])


def fit_stats(model: OlsModel, train: DataFrame, target: str = TARGET) -> DataFrame:
    """Goodness of fit and residual diagnostics over the training rows.

    Residual moments and the Durbin-Watson sums are one aggregate over the
    training rows in date order (the lag window runs over the day table).
    """
    spark = train.sparkSession
    resid = predict(model, train, target)
    w = Window.orderBy("date")
    resid = resid.withColumn("_d", F.col("residual") - F.lag("residual").over(w))
    y, e = F.col("daily_revenue"), F.col("residual")
    # One pass of raw sums; central moments follow algebraically (residuals of a
    # fit with an intercept have mean ~0, so this is numerically benign).
    a = resid.agg(F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("vy"),
                  F.sum(e).alias("se"), F.sum(e * e).alias("sse"), F.sum(e * e * e).alias("se3"),
                  F.sum(e * e * e * e).alias("se4"),
                  F.sum(F.col("_d") * F.col("_d")).alias("dw_num")).collect()[0]
    n = int(a["n"])
    p = len(model.terms)
    if n == 0:
        return spark.createDataFrame([(0, p - 1, -p) + (None,) * 11], FIT_STATS_SCHEMA)
    ebar = float(a["se"]) / n
    r1, r2_, r3, r4 = ebar, float(a["sse"]) / n, float(a["se3"]) / n, float(a["se4"]) / n
    m = {"sst": n * float(a["vy"]),
         "m2": r2_ - r1 ** 2,
         "m3": r3 - 3 * r1 * r2_ + 2 * r1 ** 3,
         "m4": r4 - 4 * r1 * r3 + 6 * r1 ** 2 * r2_ - 3 * r1 ** 4}
    sse, sst = float(a["sse"]), float(m["sst"])
    m2, m3, m4 = float(m["m2"]), float(m["m3"]), float(m["m4"])
    df_model, df_resid = p - 1, n - p

    def safe(fn):
        try:
            v = fn()
            return None if v is None or math.isnan(v) or math.isinf(v) else float(v)
        except (ZeroDivisionError, ValueError, OverflowError):
            return None

    r2 = safe(lambda: 1.0 - sse / sst)
    adj = safe(lambda: 1.0 - (1.0 - r2) * (n - 1) / df_resid) if r2 is not None and df_resid > 0 else None
    fstat = safe(lambda: (r2 / df_model) / ((1.0 - r2) / df_resid)) \
        if r2 is not None and df_resid > 0 else None
    fp = safe(lambda: f_sf(fstat, df_model, df_resid)) if fstat is not None else None
    llf = safe(lambda: -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0))
    aic = safe(lambda: -2 * llf + 2 * p) if llf is not None else None
    bic = safe(lambda: -2 * llf + p * math.log(n)) if llf is not None else None
    dw = safe(lambda: float(a["dw_num"] or 0.0) / sse)
    skew = safe(lambda: m3 / m2 ** 1.5)
    kurt = safe(lambda: m4 / m2 ** 2)
    jb = safe(lambda: n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)) \
        if skew is not None and kurt is not None else None
    return spark.createDataFrame(
        [(n, df_model, df_resid, r2, adj, fstat, fp, llf, aic, bic, dw, skew, kurt, jb)],
        FIT_STATS_SCHEMA)


def evaluate(predictions: DataFrame, train_days: DataFrame, stats: DataFrame) -> DataFrame:
    """Test R^2 (about the test mean), RMSE and MAE beside training R^2, in one pass over the test days."""
    y, r = F.col("daily_revenue"), F.col("residual")
    test = predictions.agg(
        F.count(F.lit(1)).alias("test_days"), F.var_pop(y).alias("_vy"),
        F.sum(r * r).alias("_sse"), F.avg(r * r).alias("_mse"), F.avg(F.abs(r)).alias("mae"))
    n_train = train_days.agg(F.count(F.lit(1)).alias("train_days"))
    sst = F.col("_vy") * F.col("test_days")
    return n_train.crossJoin(test).crossJoin(stats.select("r_squared")).select(
        F.col("train_days").cast("long"), F.col("test_days").cast("long"),
        F.col("r_squared").alias("train_r2"),
        F.when(sst != 0, 1.0 - F.col("_sse") / sst).alias("test_r2"),
        F.sqrt("_mse").alias("rmse"), "mae")


def channel_label(term: F.Column) -> F.Column:
    """'spend_paid_social' -> 'Paid_Social': each underscore-separated word capitalised."""
    words = F.split(F.regexp_replace(term, "^spend_", ""), "_")
    return F.array_join(F.transform(words, lambda w: F.concat(
        F.upper(F.substring(w, 1, 1)), F.lower(F.substr(w, F.lit(2))))), "_")


def marginal_effects(coefficients: DataFrame) -> DataFrame:
    """Spend terms, promo_flag and trend with a label and significance stars."""
    rows = coefficients.where(F.col("term").startswith("spend_") |
                              F.col("term").isin("promo_flag", "trend"))
    return rows.select(
        "term",
        F.when(F.col("term").startswith("spend_"), channel_label(F.col("term")))
         .otherwise(F.col("term")).alias("label"),
        "coefficient", "p_value",
        F.when(F.col("p_value").isNull(), F.lit(None).cast("string"))
         .when(F.col("p_value") < 0.01, "***").when(F.col("p_value") < 0.05, "**")
         .when(F.col("p_value") < 0.10, "*").otherwise("n.s.").alias("significance"))


def attribution_vs_regression(profitability: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Per channel: attributed revenue beside regression coefficient x spend."""
    coefs = coefficients.where(F.col("term").startswith("spend_")) \
        .select(F.regexp_replace("term", "^spend_", "").alias("channel"), "coefficient")
    return profitability.select("channel", "total_spend",
                                F.col("total_revenue").alias("attributed_revenue")) \
        .join(F.broadcast(coefs), "channel", "left") \
        .withColumn("regression_revenue", F.col("coefficient") * F.col("total_spend")) \
        .withColumn("difference", F.col("attributed_revenue") - F.col("regression_revenue"))


def lagged_features(features: DataFrame, lags=(1, 7)) -> DataFrame:
    """Add ``spend_<channel>_lag<k>``: the channel's spend ``k`` spend days earlier (0 before the start)."""
    spend_cols = sorted(c for c in features.columns if c.startswith("spend_"))
    w = Window.orderBy("date")
    out = features
    for k in lags:
        for c in spend_cols:
            out = out.withColumn(f"{c}_lag{k}", F.coalesce(F.lag(c, k).over(w), F.lit(0.0)))
    return out



def log_spend_features(features: DataFrame) -> DataFrame:
    """The day table with ``log(1 + spend)`` per channel and ``log(1 + revenue)`` as target."""
    spend_cols = sorted(c for c in features.columns if c.startswith("spend_"))
    return features.select(
        "date", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in spend_cols],
        *CONTROLS, F.log1p(F.greatest(F.col(TARGET), F.lit(0.0))).alias(TARGET))


def elasticity_table(coefficients: DataFrame) -> DataFrame:
    """Per spend term of a log-log fit: channel, elasticity, its interval and p-value."""
    return coefficients.where(F.col("term").startswith("spend_")).select(
        F.regexp_replace("term", "^spend_", "").alias("channel"),
        F.col("coefficient").alias("elasticity"), "std_error", "ci_low", "ci_high", "p_value")


def traffic_shares(features: DataFrame, clean_sessions: DataFrame) -> tuple[DataFrame, list[str]]:
    """The day table with sessions per channel as ``visits_0``, ``visits_1`` and so on, and the channels in that order."""
    daily = clean_sessions.where(F.col("channel").isNotNull()).groupBy(F.to_date("session_ts").alias("date"), "channel").agg(F.count(F.lit(1)).alias("n"))
    channels = sorted(r[0] for r in daily.select("channel").distinct().collect())  # they become columns
    visits = [F.coalesce(F.sum(F.when(F.col("channel") == c, F.col("n"))), F.lit(0)).alias(f"visits_{k}") for k, c in enumerate(channels)]
    return features.join(daily.groupBy("date").agg(F.lit(1).alias("_day"), *visits).drop("_day"), "date", "left").fillna(0), channels


def spend_spillover(features: DataFrame, clean_sessions: DataFrame) -> DataFrame:
    """Per pair of channels: what a tenth more spend on one does to the other's share of visits.

    The share is taken among all channels but the one that spends, so that
    general demand cancels out, and regressed on the regressors of the revenue
    model over the days that have such visits.  ``effect_pp`` is in percentage points; it,
    its ``std_error`` and ``p_value`` are null where the days can't tell.
    """
    spark, regressors = features.sparkSession, feature_columns(features)
    days, channels = traffic_shares(features, clean_sessions)
    days, rows = materialize(days), []
    for column in (c for c in regressors if c.startswith("spend_")):
        spending = column.removeprefix("spend_")
        others = [k for k, c in enumerate(channels) if c != spending]
        if not others:
            continue
        total = sum((F.col(f"visits_{k}") for k in others), F.lit(0))
        used = days.where(total > 0).withColumns({f"share_{k}": 100.0 * F.col(f"visits_{k}") / total for k in others})
        tenth = (used.agg(F.avg(column)).first()[0] or 0.0) / 10
        for k, model in zip(others, fit_targets(used, regressors, [f"share_{k}" for k in others]), strict=True):
            at = model.terms.index(column)
            if model.std_errors is None:
                rows.append((spending, channels[k], None, None, None))
                continue
            effect, error = float(model.coefficients[at]), float(model.std_errors[at])
            rows.append((spending, channels[k], effect * tenth, error * tenth, t_sf2(effect / error, model.df_resid) if error > 0 else None))
    return spark.createDataFrame(rows, "spend_channel string, traffic_channel string, effect_pp double, std_error double, p_value double")


#: Days of a new budget that are compared with the old one by default.
ROLLOUT_DAYS = 30


def budget_rollout(features: DataFrame, first_day=None) -> DataFrame:
    """Per day since a budget change: revenue, what the old budget would have brought, and the gain so far.

    The revenue model is fitted on all days before ``first_day``, by default the
    30th day from the end.  The baseline takes each day's own calendar controls and
    every channel's mean spend of the fitted days.  ``gain_error`` is the standard error
    of ``cumulative_gain``, with the uncertainty of the model and of the days; it is null where the model has none.
    """
    if first_day is None:
        first_day = features.agg(F.date_sub(F.max("date"), ROLLOUT_DAYS - 1)).first()[0]
    start, regressors = F.lit(first_day).cast("date"), feature_columns(features)
    fitted = features.where(F.col("date") < start)
    model = fit_ols(fitted, regressors)
    spend = [c for c in regressors if c.startswith("spend_")]
    means = fitted.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in spend]).first()
    days = features.where(F.col("date") >= start).withColumns({c: F.lit(float(m)) for c, m in zip(spend, means, strict=True)}) \
        .select("date", F.col(TARGET).alias("revenue"), model.prediction().alias("baseline_revenue"), F.lit(1.0).alias("const"), *regressors)
    so_far = Window.orderBy("date")  # a row per day
    sums = {t: F.sum(F.col(t).cast("double")).over(so_far) for t in model.terms}
    days = days.withColumns({"cumulative_gain": F.sum(F.col("revenue") - F.col("baseline_revenue")).over(so_far), **{f"sum_{t}": c for t, c in sums.items()}})
    error = F.lit(None).cast("double")
    if model.inverse is not None:
        form = sum((F.lit(float(x)) * F.col(f"sum_{a}") * F.col(f"sum_{b}") for a, row in zip(model.terms, model.inverse, strict=True)
                    for b, x in zip(model.terms, row, strict=True)), F.lit(0.0))
        error = F.sqrt(F.lit(model.sse / model.df_resid) * (F.col("sum_const") + form))
    return days.select("date", "revenue", "baseline_revenue", "cumulative_gain", error.alias("gain_error"))
