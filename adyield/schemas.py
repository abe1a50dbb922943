"""Declared schemas of the raw input tables.

Readers never infer types: each input is conformed to the schema below, so a
missing column or an incompatible type fails the job before anything is
written, while extra columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_users": _schema(("user_id", S), ("signup_date", DATE), ("city_tier", S),
                          ("segment", S), ("preferred_device", S)),
    "web_sessions": _schema(("session_id", S), ("user_id", S), ("session_ts", TS), ("device", S),
                            ("channel", S), ("campaign_id", S), ("landing_page", S),
                            ("ingested_at", TS)),
    "shop_orders": _schema(("order_id", S), ("session_id", S), ("user_id", S), ("order_ts", TS),
                           ("gross_amount", D), ("discount_amount", D), ("net_amount", D),
                           ("ingested_at", TS)),
    "order_lines": _schema(("order_id", S), ("product_id", S), ("quantity", L), ("unit_price", D)),
    "products": _schema(("product_id", S), ("title", S), ("category", S), ("brand", S),
                        ("list_price", D), ("cost", D)),
    "campaigns": _schema(("campaign_id", S), ("channel", S), ("campaign_name", S),
                         ("campaign_type", S), ("start_date", DATE), ("end_date", DATE)),
    "ad_spend_daily": _schema(("date", DATE), ("campaign_id", S), ("channel", S), ("spend", D),
                              ("impressions", L), ("clicks", L), ("promo_flag", I)),
    "budget_plan": _schema(("channel", S), ("proposed_share_pct", D), ("roas_haircut", D),
                           ("min_share_pct", D), ("max_share_pct", D)),
}

#: The seven inputs of the marketing batch job (the budget plan is separate).
PIPELINE_TABLES = ("shop_users", "web_sessions", "shop_orders", "order_lines", "products",
                   "campaigns", "ad_spend_daily")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """A required column is missing or has a type that cannot be cast safely."""


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    if isinstance(wanted, (T.LongType, T.IntegerType)):
        return isinstance(found, _INTEGRAL)
    if isinstance(wanted, T.DoubleType):
        return isinstance(found, _NUMERIC)
    if isinstance(wanted, (T.TimestampNTZType, T.DateType)):
        return isinstance(found, (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType))
    if isinstance(wanted, T.StringType):
        return isinstance(found, (T.StringType, T.VarcharType, T.CharType))
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and cast to it.

    Declared columns come first in declared order, cast to their declared
    types; any extra columns follow unchanged.  Raises :class:`SchemaError`
    when a declared column is absent or its type is incompatible (for example
    text where a number is required).
    """
    schema = RAW_SCHEMAS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))

    def typed(f: T.StructField) -> F.Column:
        if found[f.name] == f.dataType:
            return F.col(f.name)
        if isinstance(found[f.name], T.TimestampType) and isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            # Times with a zone are read in UTC, whatever the session's own zone is.
            return F.convert_timezone(None, F.lit("UTC"), F.col(f.name)).cast(f.dataType).alias(f.name)
        return F.col(f.name).cast(f.dataType).alias(f.name)

    declared = [typed(f) for f in schema.fields]
    extras = [F.col(name) for name in df.columns if name not in schema.fieldNames()]
    return df.select(*declared, *extras)
