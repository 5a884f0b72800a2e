"""Company profiles: parsing vendor responses, fundamentals snapshots, assets.

A profile response carries a JSON object with optional camelCase keys. Bodies
are parsed with ``from_json`` against a declared schema in which every field is
read as text, so a number, a numeric string or ``"Infinity"`` all reach the
typed cast the same way; non-finite numbers become null. A body is usable only
when it is a valid JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.columns import finite_number, utc_date
from tickframe.schemas import PROFILE_COLUMNS, PROFILE_FIELDS


BODY_SCHEMA = T.StructType([T.StructField(key, T.StringType(), True) for _, key, _ in PROFILE_FIELDS])
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def typed_field(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    number = finite_number(text)
    if isinstance(dtype, T.DoubleType):
        return number
    # Integral columns: exact for integer text, truncated for other finite numbers.
    exact = F.when(number.isNotNull(), text.try_cast(dtype.simpleString()))
    return F.coalesce(exact, number.try_cast(dtype.simpleString()))


def is_json_object(body: Column) -> Column:
    """True when the text is one valid JSON object and nothing else.

    The text is read as the only element of an array: quotes of the wrong kind, text behind
    the object, a second object or a scalar then give no array of one object.
    """
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("\n]")), "array<struct<symbol:string>>", _JSON_OPTIONS)
    return F.coalesce((F.size(wrapped) == 1) & F.get(wrapped, F.lit(0)).isNotNull(), F.lit(False))


def parse_profiles(responses: DataFrame) -> DataFrame:
    """One typed row per distinct usable response (status ok, body a JSON object)."""
    ok = responses.where(F.col("status") == "ok").dropDuplicates(["response_id"])
    parsed = ok.select(
        "response_id",
        "ticker",
        "fetched_at",
        is_json_object(F.col("body")).alias("_object"),
        F.from_json("body", BODY_SCHEMA, _JSON_OPTIONS).alias("p"),
    ).where("_object")
    return parsed.select(
        "response_id",
        "ticker",
        "fetched_at",
        *[typed_field(F.col(f"p.{key}"), dtype).alias(name) for name, key, dtype in PROFILE_FIELDS],
    )


def rejected_profile_responses(responses: DataFrame) -> DataFrame:
    """Responses that yield no profile row, with the reason: their status or ``bad_json``."""
    distinct = responses.dropDuplicates(["response_id"])
    return distinct.where(~((F.col("status") == "ok") & is_json_object(F.col("body")))).select(
        "response_id",
        "ticker",
        "fetched_at",
        F.when(F.col("status") == "ok", F.lit("bad_json")).otherwise(F.col("status")).alias("reason"),
    )


def fundamentals_snapshot(profiles: DataFrame) -> DataFrame:
    """Market cap and trailing P/E per ticker and UTC snapshot date.

    The latest response of the day (``fetched_at``, then ``response_id``) wins.
    """
    latest = F.max(F.struct("fetched_at", "response_id", "market_cap", "pe_ratio"))
    return (
        profiles.withColumn("date", utc_date("fetched_at"))
        .groupBy("ticker", "date")
        .agg(latest.alias("s"))
        .select(
            "ticker",
            "date",
            F.col("s.market_cap").cast("double").alias("market_cap"),
            F.col("s.pe_ratio").alias("pe_ratio"),
        )
    )


def latest_fundamentals(snapshots: DataFrame) -> DataFrame:
    """The most recent snapshot row of each ticker."""
    latest = F.max(F.struct("date", "market_cap", "pe_ratio"))
    return snapshots.groupBy("ticker").agg(latest.alias("s")).select(
        "ticker", "s.date", "s.market_cap", "s.pe_ratio"
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per ticker: its latest response, stamped with the UTC date it arrived."""
    latest = F.max(F.struct("fetched_at", "response_id", *PROFILE_COLUMNS))
    return profiles.groupBy("ticker").agg(latest.alias("p")).select(
        "ticker",
        *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS],
        utc_date(F.col("p.fetched_at")).alias("updated_at"),
    )


# Reference SQL (DuckDB dialect) over the landing tables.
_TEXT = "json_extract_string(body, '$.{key}')"


def _duck_field(name: str, key: str, dtype: T.DataType) -> str:
    text = _TEXT.format(key=key)
    if isinstance(dtype, T.StringType):
        return f"{text} AS {name}"
    num = f"TRY_CAST({text} AS DOUBLE)"
    finite = f"CASE WHEN isfinite({num}) THEN {num} END"
    if isinstance(dtype, T.DoubleType):
        return f"{finite} AS {name}"
    sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
    return f"coalesce(TRY_CAST({text} AS {sql_type}), TRY_CAST({finite} AS {sql_type})) AS {name}"


PARSE_PROFILES_SQL = f"""
SELECT response_id, ticker, fetched_at,
       {', '.join(_duck_field(n, k, d) for n, k, d in PROFILE_FIELDS)}
FROM (SELECT DISTINCT ON (response_id) * FROM profile_responses ORDER BY response_id)
WHERE status = 'ok' AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
"""

FUNDAMENTALS_SNAPSHOT_SQL = f"""
SELECT ticker, date, CAST(market_cap AS DOUBLE) AS market_cap, pe_ratio FROM (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS date,
         row_number() OVER (PARTITION BY ticker, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY fetched_at DESC, response_id DESC) AS pick
  FROM ({PARSE_PROFILES_SQL}))
WHERE pick = 1
"""

LATEST_FUNDAMENTALS_SQL = f"""
SELECT ticker, date, market_cap, pe_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS pick
  FROM ({FUNDAMENTALS_SNAPSHOT_SQL}))
WHERE pick = 1
"""

LATEST_PROFILES_SQL = f"""
SELECT ticker, {', '.join(PROFILE_COLUMNS)}, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) AS pick
  FROM ({PARSE_PROFILES_SQL}))
WHERE pick = 1
"""
