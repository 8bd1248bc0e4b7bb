"""Data-quality reports over the two survey tables: unseen categories, drift and junk tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwise.operators.encoding import count_lookup, unpivot_values
from earnwise.operators.joins import maybe_broadcast, measure_lookups
from earnwise.schema import ENCODED_COLUMNS, SCORE_TABLE, TRAIN_TABLE
from earnwise.session import cut_lineage


def seen_values(train: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Distinct non-null ``(column_name, value)`` pairs of the train table, materialised."""
    return cut_lineage(
        unpivot_values(train, columns, []).where(F.col("value").isNotNull()).distinct()
    )


def seen_values_sized(seen: DataFrame) -> DataFrame:
    """The seen-values table, hinted for broadcast when its measured size allows it."""
    sizes = measure_lookups(seen.select(F.lit("all").alias("g"), "value"), "g", "value")
    return maybe_broadcast(seen, sizes.get("all"))


def unseen_category_report(train: DataFrame, score: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Per column: score rows, rows and distinct values never seen in train, and the unseen share."""
    seen = seen_values_sized(seen_values(train, columns))
    score_rows = score.count()
    unseen = (
        unpivot_values(score, columns, [])
        .where(F.col("value").isNotNull())
        .join(seen, ["column_name", "value"], "left_anti")
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("unseen_rows"), F.count_distinct("value").alias("unseen_values"))
    )
    spine = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    # One row per encoded column: a proven bound, so the counts are broadcast.
    return spine.join(F.broadcast(unseen), "column_name", "left").select(
        "column_name",
        F.lit(score_rows).cast("long").alias("score_rows"),
        F.coalesce("unseen_rows", F.lit(0).cast("long")).alias("unseen_rows"),
        F.coalesce("unseen_values", F.lit(0).cast("long")).alias("unseen_values"),
        (F.coalesce("unseen_rows", F.lit(0)) / F.lit(float(score_rows) if score_rows else None)).alias("unseen_share"),
    )


def category_drift(train: DataFrame, score: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Share of rows per value in train and in score (null one value), and their difference.

    Each table's counts are materialised once; its row total is the sum of one column's counts
    (null is a value, so every row is counted).
    """
    def shares(df: DataFrame, prefix: str) -> DataFrame:
        counts = cut_lineage(count_lookup(df, columns), "value-counts")
        total = counts.where(F.col("column_name") == F.lit(columns[0])).agg(F.sum("n")).first()[0] or 0
        return counts.select(
            F.col("column_name").alias(f"{prefix}_col"),
            F.col("value").alias(f"{prefix}_val"),
            (F.col("n") / F.lit(float(total))).alias("train_share" if prefix == "t" else "score_share"),
        )

    t, s = shares(train, "t"), shares(score, "s")
    j = t.join(s, (F.col("t_col") == F.col("s_col")) & F.col("t_val").eqNullSafe(F.col("s_val")), "full_outer")
    ts = F.coalesce("train_share", F.lit(0.0))
    ss = F.coalesce("score_share", F.lit(0.0))
    return j.select(
        F.coalesce("t_col", "s_col").alias("column_name"),
        F.when(F.col("t_col").isNotNull(), F.col("t_val")).otherwise(F.col("s_val")).alias("value"),
        ts.alias("train_share"),
        ss.alias("score_share"),
        (ss - ts).alias("diff"),
    )


# Junk tokens counted by the census, per column (whole value, case-sensitive).
CENSUS_TOKENS = {
    "housing": ["0", "nA"],
    "gender": ["0", "unknown", "f"],
    "hair_color": ["0", "Unknown", "nan"],
    "degree": ["0"],
}
# Columns whose nulls are counted by the census.
CENSUS_NULL_COLUMNS = [
    "housing",
    "gender",
    "hair_color",
    "degree",
    "year_of_record",
    "satisfaction",
    "country",
    "profession",
    "work_experience",
    "extra_income",
]


def sentinel_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of nulls and junk tokens per table, column and token; only tokens that occur."""
    is_token = F.lit(False)
    for c, toks in CENSUS_TOKENS.items():
        is_token = is_token | ((F.col("column_name") == F.lit(c)) & F.col("value").isin(toks))
    parts = []
    for name, df in tables.items():
        long = unpivot_values(df, CENSUS_NULL_COLUMNS, []).where(F.col("value").isNull() | is_token)
        parts.append(
            long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("value").alias("token"),
                F.col("value").isNull().alias("is_null"),
                "n",
            )
        )
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def _unpivot_sql(table: str, columns: list[str], where: str = "") -> str:
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    return (
        f"(SELECT column_name, value FROM (SELECT {cols} FROM {table} {where}) "
        f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(columns)})))"
    )


UNSEEN_CATEGORY_REPORT_SQL = f"""
WITH tv AS (SELECT DISTINCT column_name, value FROM {_unpivot_sql(TRAIN_TABLE, ENCODED_COLUMNS)} WHERE value IS NOT NULL),
sv AS (SELECT column_name, value FROM {_unpivot_sql(SCORE_TABLE, ENCODED_COLUMNS)} WHERE value IS NOT NULL),
u AS (
  SELECT sv.column_name, count(*) AS unseen_rows, count(DISTINCT sv.value) AS unseen_values
  FROM sv ANTI JOIN tv ON sv.column_name = tv.column_name AND sv.value = tv.value
  GROUP BY sv.column_name
),
names AS (SELECT unnest({ENCODED_COLUMNS!r}) AS column_name),
n AS (SELECT count(*) AS score_rows FROM {SCORE_TABLE})
SELECT names.column_name, n.score_rows,
       coalesce(u.unseen_rows, 0) AS unseen_rows,
       coalesce(u.unseen_values, 0) AS unseen_values,
       coalesce(u.unseen_rows, 0) / n.score_rows AS unseen_share
FROM names CROSS JOIN n LEFT JOIN u ON names.column_name = u.column_name
"""

CATEGORY_DRIFT_SQL = f"""
WITH t AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM {TRAIN_TABLE}) AS share
           FROM {_unpivot_sql(TRAIN_TABLE, ENCODED_COLUMNS)} GROUP BY column_name, value),
s AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM {SCORE_TABLE}) AS share
      FROM {_unpivot_sql(SCORE_TABLE, ENCODED_COLUMNS)} GROUP BY column_name, value)
SELECT coalesce(t.column_name, s.column_name) AS column_name,
       CASE WHEN t.column_name IS NOT NULL THEN t.value ELSE s.value END AS value,
       coalesce(t.share, 0.0) AS train_share,
       coalesce(s.share, 0.0) AS score_share,
       coalesce(s.share, 0.0) - coalesce(t.share, 0.0) AS diff
FROM t FULL OUTER JOIN s ON t.column_name = s.column_name AND t.value IS NOT DISTINCT FROM s.value
"""


def _census_sql(table: str) -> str:
    token_cond = " OR ".join(
        f"(column_name = '{c}' AND value IN ({', '.join(repr(t) for t in toks)}))" for c, toks in CENSUS_TOKENS.items()
    )
    return f"""
SELECT '{table}' AS table_name, column_name, value AS token, value IS NULL AS is_null, count(*) AS n
FROM {_unpivot_sql(table, CENSUS_NULL_COLUMNS)}
WHERE value IS NULL OR {token_cond}
GROUP BY column_name, value"""


SENTINEL_CENSUS_SQL = _census_sql(TRAIN_TABLE) + "\nUNION ALL" + _census_sql(SCORE_TABLE)
