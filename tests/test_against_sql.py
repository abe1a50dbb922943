"""Every query with reference SQL returns the same rows as the SQL, on clean and odd data."""

import pytest

from adyield.plans import queries
from adyield.plans.queries_sql import oracle_queries
from tests.compare import assert_rows_equal, duck

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    df = getattr(queries, name)(spark, base)
    expected = duck(base).execute(ORACLES[name]).fetchall()
    assert_rows_equal(df.collect(), expected, f"{name}@{folder}")


def test_sql_column_names_match_queries(spark, sf001):
    con = duck(sf001)
    wrong = {}
    for name, sql in ORACLES.items():
        cols = [d[0] for d in con.execute(sql).description]
        expected = getattr(queries, name)(spark, sf001).columns
        if cols != expected:
            wrong[name] = (cols, expected)
    assert not wrong, wrong
