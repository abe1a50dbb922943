"""Where more spend on a channel stops paying, from a response that flattens as spend grows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.operators.regression import CONTROLS, TARGET, centred_products

#: Spend levels of the curve, as multiples of a channel's mean daily spend.
SPEND_MULTIPLES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
#: Below this, a direction of the scaled design changes no prediction.
FLAT = 1e-11


def least_squares(gram: np.ndarray, target: np.ndarray, bounded: np.ndarray) -> np.ndarray:
    """The x that minimises x'Gx / 2 - t'x and is not negative where ``bounded``.

    Bounded entries start at 0 and enter one by one while that lowers the sum;
    one that would turn negative goes back to 0.
    """
    x, inside = np.zeros(len(target)), ~bounded

    def solved() -> np.ndarray:
        s = np.zeros(len(target))
        s[inside] = np.linalg.lstsq(gram[np.ix_(inside, inside)], target[inside], rcond=FLAT)[0]
        return s

    x = solved()
    for _ in range(20 * len(target)):
        gain = np.where(inside, -np.inf, target - gram @ x)
        if gain.max(initial=-np.inf) <= 1e-10:
            break
        inside[gain.argmax()] = True
        s = solved()
        while (negative := inside & bounded & (s < 0)).any():
            step = (x[negative] / (x[negative] - s[negative])).min()
            x = x + step * (s - x)
            inside &= ~(negative & (x <= 1e-14))
            x[~inside] = 0.0
            s = solved()
        x = s
    return x


def undetermined(gram: np.ndarray, x: np.ndarray, bounded: np.ndarray) -> np.ndarray:
    """Which entries of a solution could differ without changing any prediction or breaking a bound."""
    open_ = np.zeros(len(x), bool)
    if np.linalg.eigvalsh(gram)[0] > FLAT * len(x):
        return open_
    at_bound = bounded & (x <= 0)
    for k in range(len(x)):
        one = np.zeros(len(x))
        one[k] = 1.0
        for way in (one, -one):
            move = least_squares(gram + np.outer(one, one), way, at_bound)
            open_[k] |= move @ gram @ move + (move[k] - way[k]) ** 2 < 1e-8
    return open_


def saturation_curve(train: DataFrame, multiples=SPEND_MULTIPLES) -> DataFrame:
    """Per channel and spend level: fitted revenue, revenue of one more rupee, and the spend at which that is one rupee.

    ``train`` is the day table of the revenue regression.  Revenue is fitted on
    the logarithm of one plus each channel's spend, never with a falling
    response, and on the calendar controls.  A channel whose response the days
    can't tell (spend that never changes, or moves with another channel's) has
    nulls.
    """
    spend = sorted(c for c in train.columns if c.startswith("spend_"))
    logged = train.select(*[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in spend], *CONTROLS, TARGET)
    n, mean, unit, products = centred_products(logged, [*spend, *CONTROLS, TARGET])
    spent = train.agg(F.count(F.lit(1)), *[F.avg(c) for c in spend]).first()[1:]
    gram, target = products[:-1, :-1] / max(n, 1), products[:-1, -1] / max(n, 1)
    bounded = np.arange(len(gram)) < len(spend)
    x = least_squares(gram, target, bounded)
    unknown = undetermined(gram, x, bounded)
    rows = []
    for k, name in enumerate(spend):
        b = float(x[k] * unit[-1] / unit[k])
        for m in multiples if n else ():
            daily = m * spent[k]
            known = None if unknown[k] else (float(mean[-1] + b * (np.log1p(daily) - mean[k])), b / (1 + daily), max(0.0, b - 1))
            rows.append((name.removeprefix("spend_"), m, daily, *(known or (None, None, None))))
    return train.sparkSession.createDataFrame(
        rows, "channel string, spend_multiple double, daily_spend double, fitted_revenue double, marginal_revenue double, break_even_spend double")
