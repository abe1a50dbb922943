"""Groups from shared keys, against a plain search, and with a key that most rows share."""

import random

import pytest

from adyield.llm import clusters


def groups_of(pairs):
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        queue = [start] * (start not in found)
        while queue:
            if (x := queue.pop()) not in found:
                found[x] = start
                queue += near[x]
    return found


def test_components_equal_a_plain_search(spark):
    rng = random.Random(1)
    chain = [(k, k + 1) for k in range(1000, 1060)]
    hub = [(2000, k) for k in range(2001, 2500)]
    loose = [tuple(sorted(rng.sample(range(300), 2))) for _ in range(140)]
    pairs = chain + hub + loose + loose[:9]
    rng.shuffle(pairs)
    got = clusters.components(spark.createDataFrame(pairs, clusters.PAIR).repartition(7)).collect()
    assert len(got) == len({r.id for r in got}) and dict(got) == groups_of(pairs)
    assert clusters.components(spark.createDataFrame([], clusters.PAIR)).count() == 0


@pytest.fixture
def small_limits(spark):
    """Sizes at which Spark splits a hot key, scaled down to the rows of a test."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_a_key_that_most_rows_share_is_split(spark, small_limits):
    keys = spark.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 10 < 9, -1, id DIV 20) AS key")
    stars = clusters.bucket_stars(keys)
    assert stars.where("a = 0").count() == 53_999
    members = keys.selectExpr("id", "key AS component", "1L AS weight")
    tasks = clusters.comparison_tasks(members, 100_000)
    for result in (stars, tasks):
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
