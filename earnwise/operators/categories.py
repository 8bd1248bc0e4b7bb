"""Reports on category values: spellings of one value, steadiness of encodings, drift by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwise.functions.hashing import unit_hash_sql
from earnwise.functions.times import utc_month
from earnwise.operators.encoding import GROUP_MEAN_SQL, count_lookup, unpivot_values
from earnwise.operators.rows import assign_folds
from earnwise.schema import ENCODED_COLUMNS, KEY, LABEL, ORIGIN
from earnwise.session import cut_lineage
from earnwise.sources.survey import tagged_union

FOLDS = 3


def category_spellings(train: DataFrame, score: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Values that differ only in case or surrounding white space (any Unicode white space), each with
    its rows in both tables and the spelling to use: the most frequent one, on ties the smallest."""
    both = train.select(*columns).unionByName(score.select(*columns))
    folded = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+\z", ""))
    counts = cut_lineage(
        count_lookup(both, columns).where(F.col("value").isNotNull()).withColumn("folded", folded), "value-counts"
    )
    groups = (
        counts.groupBy("column_name", "folded")
        .agg(F.count(F.lit(1)).alias("spellings"), F.min(F.struct(-F.col("n"), "value")).alias("first"))
        .where(F.col("spellings") > 1)
        .select("column_name", "folded", F.col("first.value").alias("suggested"))
    )
    return counts.join(groups, ["column_name", "folded"]).select("column_name", "value", "n", "suggested")


def encoding_stability(
    train: DataFrame, columns: list[str] = ENCODED_COLUMNS, label: str = LABEL, folds: int = FOLDS
) -> DataFrame:
    """Each value's mean label and rows over all labelled rows and in each fold of instances, and the
    sample deviation of its fold means (null when it occurs in one fold only)."""
    ks = range(1, folds + 1)
    labelled = assign_folds(train.where(F.col(label).isNotNull()), folds)
    per_fold = [F.when(F.col("fold") == k, F.col(label)) for k in ks]
    stats = (
        unpivot_values(labelled, columns, [label, "fold"])
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.avg(label).alias("mean_income"),
            F.count(F.lit(1)).alias("n"),
            *[F.count(x).alias(f"n_{k}") for k, x in zip(ks, per_fold)],
            *[F.avg(x).alias(f"mean_{k}") for k, x in zip(ks, per_fold)],
        )
    )
    means = F.array_compact(F.array(*[f"mean_{k}" for k in ks]))
    total = F.aggregate(means, F.lit(0.0), lambda a, x: a + x)
    squares = F.aggregate(means, F.lit(0.0), lambda a, x: a + (x - total / F.size(means)) * (x - total / F.size(means)))
    return stats.withColumn("spread", F.when(F.size(means) > 1, F.sqrt(squares / (F.size(means) - 1))))


def feature_drift_by_month(train: DataFrame, score: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Share of each value (null one value) among a month's rows of either table, and the difference.

    A table without rows in a month has null shares there. One aggregation counts both tables; the
    months' totals come from its result.
    """
    both = tagged_union(train, score).withColumn("month", utc_month("received_at"))
    counts = cut_lineage(
        unpivot_values(both, columns, [ORIGIN, "month"])
        .groupBy("month", "column_name", "value")
        .agg(*[F.count(F.when(F.col(ORIGIN) == o, 1)).alias(o) for o in ("train", "score")]),
        "month-counts",
    )
    totals = (
        counts.where(F.col("column_name") == columns[0])
        .groupBy("month")
        .agg(F.sum("train").alias("train_rows"), F.sum("score").alias("score_rows"))
    )
    # One row per calendar month: a proven bound, so the totals are broadcast.
    shares = counts.join(F.broadcast(totals), "month").withColumns(
        {f"{o}_share": F.when(F.col(f"{o}_rows") > 0, F.col(o) / F.col(f"{o}_rows")) for o in ("train", "score")}
    )
    diff = F.col("score_share") - F.col("train_share")
    return shares.select("month", "column_name", "value", "train_share", "score_share", diff.alias("diff"))


_LIST = ", ".join(ENCODED_COLUMNS)
# Every character that Unicode counts as white space.
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CATEGORY_SPELLINGS_SQL = f"""
WITH v AS (
  SELECT column_name, value, count(*) AS n,
         lower(regexp_replace(value, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS folded
  FROM (SELECT {_LIST} FROM income_train UNION ALL SELECT {_LIST} FROM income_score)
  UNPIVOT (value FOR column_name IN ({_LIST})) GROUP BY column_name, value
),
g AS (
  SELECT column_name, value, n, count(*) OVER (PARTITION BY column_name, folded) AS spellings,
         first_value(value) OVER (PARTITION BY column_name, folded ORDER BY n DESC, value) AS suggested
  FROM v
)
SELECT column_name, value, n, suggested FROM g WHERE spellings > 1
"""

_FOLD = f"CAST(floor({unit_hash_sql(KEY, 'folds-42')} * {FOLDS}) AS INTEGER) + 1"

ENCODING_STABILITY_SQL = f"""
WITH g AS ({GROUP_MEAN_SQL}),
f AS (
  SELECT column_name, value, {', '.join(f'count(*) FILTER (fold = {k}) AS n_{k}' for k in (1, 2, 3))},
         {', '.join(f'avg(income) FILTER (fold = {k}) AS mean_{k}' for k in (1, 2, 3))}
  FROM (SELECT income, {_FOLD} AS fold, {_LIST} FROM income_train WHERE income IS NOT NULL)
  UNPIVOT (value FOR column_name IN ({_LIST})) GROUP BY column_name, value
)
SELECT g.*, n_1, n_2, n_3, mean_1, mean_2, mean_3, list_stddev_samp([mean_1, mean_2, mean_3]) AS spread
FROM g JOIN f ON g.column_name = f.column_name AND g.value = f.value
"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH u AS (
  SELECT 't' AS origin, CAST(date_trunc('month', received_at) AS DATE) AS month, {_LIST} FROM income_train
  UNION ALL SELECT 's', CAST(date_trunc('month', received_at) AS DATE), {_LIST} FROM income_score
),
m AS (SELECT month, count(*) FILTER (origin = 't') AS t, count(*) FILTER (origin = 's') AS s FROM u GROUP BY month),
c AS (
  SELECT month, column_name, value, count(*) FILTER (origin = 't') AS t, count(*) FILTER (origin = 's') AS s
  FROM u UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_LIST})) GROUP BY month, column_name, value
)
SELECT c.month, column_name, value, c.t / nullif(m.t, 0) AS train_share, c.s / nullif(m.s, 0) AS score_share,
       c.s / nullif(m.s, 0) - c.t / nullif(m.t, 0) AS diff
FROM c JOIN m ON c.month = m.month
"""
