"""The revenue model agrees with a brute-force NumPy least-squares fit."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adyield.functions.distributions import f_sf, t_ppf, t_sf2
from adyield.operators import regression
from adyield.plans.queries import RevenueModel


@pytest.fixture(scope="module")
def model(spark, sf001):
    return RevenueModel(spark, sf001)


def _matrix(df, regressors):
    rows = df.orderBy("date").collect()
    x = np.array([[1.0] + [float(r[c]) for c in regressors] for r in rows])
    y = np.array([float(r["daily_revenue"]) for r in rows])
    return x, y


def test_split_is_chronological_80_20(model):
    split = model.split.orderBy("date").collect()
    n = len(split)
    k = math.floor(0.8 * n)
    assert [r.split for r in split] == ["train"] * k + ["test"] * (n - k)


def test_coefficients_and_inference_match_numpy(model):
    x, y = _matrix(model.train, model.regressors)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    n, p = x.shape
    resid = y - x @ beta
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    coef = {r.term: r for r in model.coefficients().collect()}
    assert list(coef) == ["const"] + model.regressors
    for i, term in enumerate(["const"] + model.regressors):
        assert coef[term].coefficient == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        assert coef[term].std_error == pytest.approx(se[i], rel=1e-6)
        t = beta[i] / se[i]
        assert coef[term].p_value == pytest.approx(t_sf2(t, n - p), rel=1e-6, abs=1e-12)
        half = t_ppf(0.975, n - p) * se[i]
        assert coef[term].ci_high - coef[term].ci_low == pytest.approx(2 * half, rel=1e-6)


def test_fit_stats_match_numpy(model):
    x, y = _matrix(model.train, model.regressors)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    n, p = x.shape
    e = y - x @ beta
    sse, sst = e @ e, ((y - y.mean()) ** 2).sum()
    r2 = 1 - sse / sst
    m2, m3, m4 = [((e - e.mean()) ** k).mean() for k in (2, 3, 4)]
    st = model.fit_stats().collect()[0]
    assert st.n_obs == n and st.df_model == p - 1 and st.df_resid == n - p
    assert st.r_squared == pytest.approx(r2, rel=1e-6)
    assert st.adj_r_squared == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p), rel=1e-6)
    f = (r2 / (p - 1)) / ((1 - r2) / (n - p))
    assert st.f_statistic == pytest.approx(f, rel=1e-6)
    assert st.f_p_value == pytest.approx(f_sf(f, p - 1, n - p), rel=1e-6, abs=1e-12)
    llf = -n / 2 * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    assert st.log_likelihood == pytest.approx(llf, rel=1e-6)
    assert st.aic == pytest.approx(-2 * llf + 2 * p, rel=1e-6)
    assert st.bic == pytest.approx(-2 * llf + p * math.log(n), rel=1e-6)
    assert st.durbin_watson == pytest.approx((np.diff(e) ** 2).sum() / sse, rel=1e-6)
    assert st.residual_skew == pytest.approx(m3 / m2 ** 1.5, rel=1e-5, abs=1e-9)
    assert st.residual_kurtosis == pytest.approx(m4 / m2 ** 2, rel=1e-6)


def test_evaluation_matches_numpy(model):
    x, y = _matrix(model.train, model.regressors)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    xt, yt = _matrix(model.test, model.regressors)
    r = yt - xt @ beta
    ev = model.evaluation().collect()[0]
    assert ev.train_days == len(y) and ev.test_days == len(yt)
    assert ev.rmse == pytest.approx(math.sqrt((r ** 2).mean()), rel=1e-6)
    assert ev.mae == pytest.approx(np.abs(r).mean(), rel=1e-6)
    assert ev.test_r2 == pytest.approx(1 - (r ** 2).sum() / ((yt - yt.mean()) ** 2).sum(), rel=1e-6)


def test_singular_design_gives_minimum_norm_and_null_inference(spark):
    # Made-up days where spend_b is always twice spend_a, so the design is rank deficient.
    rows = [(f"2025-07-{d:02d}", float(d % 5), 2.0 * (d % 5), float(3 * (d % 5) + d)) for d in range(1, 21)]
    df = spark.createDataFrame(rows, "date string, spend_a double, spend_b double, daily_revenue double")
    m = regression.fit_ols(df, ["spend_a", "spend_b"])
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    y = np.array([r[3] for r in rows])
    expected = np.linalg.pinv(x) @ y
    assert m.singular and m.std_errors is None
    assert np.allclose(m.coefficients, expected, rtol=1e-6, atol=1e-6)
    table = regression.coefficient_table(spark, m).collect()
    assert all(r.std_error is None and r.p_value is None for r in table)


def test_channel_labels(spark):
    df = spark.createDataFrame([("spend_paid_social",), ("spend_email",)], "term string")
    got = [r[0] for r in df.select(regression.channel_label(F.col("term"))).collect()]
    assert got == ["Paid_Social", "Email"]


def test_distribution_helpers():
    assert t_ppf(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-10)
    assert t_sf2(2.0, 5) == pytest.approx(0.10193947882985836, rel=1e-9)
    assert f_sf(3.0, 3, 20) == pytest.approx(0.054858618668295, rel=1e-8)


def test_agrees_with_mllib_linear_regression(model):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = VectorAssembler(inputCols=model.regressors, outputCol="features") \
        .transform(model.train.select(*model.regressors, "daily_revenue"))
    fit = LinearRegression(featuresCol="features", labelCol="daily_revenue", solver="normal",
                           regParam=0.0, standardization=False, fitIntercept=True).fit(data)
    coef = {r.term: r for r in model.coefficients().collect()}
    assert coef["const"].coefficient == pytest.approx(fit.intercept, rel=1e-6, abs=1e-6)
    for i, term in enumerate(model.regressors):
        assert coef[term].coefficient == pytest.approx(fit.coefficients[i], rel=1e-6, abs=1e-6)
        # MLlib lists the intercept's statistics last.
        assert coef[term].std_error == pytest.approx(fit.summary.coefficientStandardErrors[i], rel=1e-6)
        assert coef[term].p_value == pytest.approx(fit.summary.pValues[i], rel=1e-5, abs=1e-10)
    assert model.fit_stats().collect()[0].r_squared == pytest.approx(fit.summary.r2, rel=1e-9)


def test_channel_spend_elasticity_matches_numpy(spark, sf001, model):
    from adyield.plans import queries

    rows = model.train.orderBy("date").collect()
    spend = sorted(c for c in model.regressors if c.startswith("spend_"))
    x = np.array([[1.0] + [math.log1p(max(r[c], 0.0)) for c in spend]
                  + [float(r[c]) for c in ("day_of_week", "trend", "promo_flag")] for r in rows])
    y = np.array([math.log1p(max(r["daily_revenue"], 0.0)) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.channel: r for r in queries.channel_spend_elasticity(spark, sf001).collect()}
    assert sorted(got) == [c[len("spend_"):] for c in spend]
    for i, c in enumerate(spend):
        assert got[c[len("spend_"):]].elasticity == pytest.approx(beta[1 + i], rel=1e-6, abs=1e-9)
