"""Results that must not depend on the size of the amounts, the number of labels or a preset work folder."""

import os
import subprocess
import sys

import numpy as np
import pytest

from adyield.operators import regression
from adyield.operators.reports import spend_pivot


@pytest.fixture(scope="module")
def days(spark):
    rng = np.random.default_rng(3)
    rows = [(k, float(a), float(b), k % 7 == 0, float(2000 + 3 * a + 0.5 * b + 900 * (k % 7 == 0) + e))
            for k, (a, b, e) in enumerate(zip(rng.uniform(5e3, 9e3, 120), rng.uniform(1e3, 4e3, 120), rng.normal(0, 50, 120)))]
    return spark.createDataFrame(rows, "date long, spend_a double, spend_b double, promo boolean, revenue double") \
        .selectExpr("date", "spend_a", "spend_b", "int(promo) AS promo", "revenue")


@pytest.mark.parametrize("factor", [100.0, 1e5, 1e8])
def test_spend_coefficients_do_not_depend_on_the_currency(days, factor):
    base = regression.fit_ols(days, ["spend_a", "spend_b", "promo"], "revenue")
    scaled = days.selectExpr("date", *[f"{c} * {factor} AS {c}" for c in ("spend_a", "spend_b", "revenue")], "promo")
    model = regression.fit_ols(scaled, ["spend_a", "spend_b", "promo"], "revenue")
    assert not model.singular
    assert model.coefficients[1:3] == pytest.approx(base.coefficients[1:3], rel=1e-8)
    assert model.coefficients[[0, 3]] / factor == pytest.approx(base.coefficients[[0, 3]], rel=1e-7)
    assert model.coefficients / model.std_errors == pytest.approx(base.coefficients / base.std_errors, rel=1e-6)


def test_a_singular_design_gets_the_solution_of_least_norm(days):
    doubled = days.selectExpr("*", "2 * spend_a AS spend_c", "1 AS one")
    names = ["spend_a", "spend_b", "promo", "spend_c", "one"]
    model = regression.fit_ols(doubled, names, "revenue")
    frame = doubled.toPandas()
    x = np.column_stack([np.ones(len(frame)), frame[names].to_numpy(float)])
    assert model.singular and model.std_errors is None
    assert model.coefficients == pytest.approx(np.linalg.lstsq(x, frame["revenue"], rcond=1e-10)[0], rel=1e-6)


def test_constant_test_revenue_has_no_r_squared(spark):
    days = spark.range(7).selectExpr("id AS date", "8289646.37D AS daily_revenue", "double(id) AS residual")
    stats = spark.createDataFrame([(0.5,)], "r_squared double")
    assert regression.evaluate(days, days, stats).first()["test_r2"] is None


def test_spend_pivot_has_a_column_for_every_label(spark):
    spend = spark.range(1100).selectExpr("date'2025-07-01' AS date", "concat('c', id) AS channel", "double(id) AS spend")
    assert len(spend_pivot(spend).columns) == 1101


def test_work_folder_without_a_preset_one(tmp_path):
    code = ("from adyield.session import build_session, materialize\n"
            "print('rows', materialize(build_session('local[1]').range(3)).count())")
    env = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"} | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    assert "rows 3" in subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120).stdout
