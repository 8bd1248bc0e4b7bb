"""The two cleaning presets and their feature tables.

``log_target`` cleans for the scoring job: repeated train keys dropped,
numbers parsed leniently, every null filled with 0 or a marker, junk tokens collapsed, and a log
label. ``holdout`` cleans for validated model fitting: exact repeats dropped, modes and
markers filled, the amount parsed by cutting its suffix, and a raw label. They give different
feature tables, so both are kept as presets of the same operators.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.functions import parsing
from earnwise.functions.recode import collapse_tokens
from earnwise.operators import dedupe, encoding, fills
from earnwise.operators.columns import select_columns
from earnwise.operators.stats import mode_values
from earnwise.operators.scaling import apply_standard, population_moments
from earnwise.schema import ENCODED_COLUMNS, KEY, LABEL, MISSING, ORIGIN, SOURCE_COLUMNS
from earnwise.operators.joins import measure_lookups
from earnwise.session import cut_lineage, scratch_folder
from earnwise.sources.survey import read_pair, tag

LOG_TARGET_NUMERIC = ["year_of_record", "crime_level", "age", "city_size", "wears_glasses", "height_cm", "extra_income"]
LOG_TARGET_FEATURES = ENCODED_COLUMNS + LOG_TARGET_NUMERIC

HOLDOUT_NUMERIC = ["year_of_record", "crime_level", "age", "city_size", "height_cm", "extra_income"]
HOLDOUT_FEATURES = ENCODED_COLUMNS + HOLDOUT_NUMERIC
HOLDOUT_COLUMNS = [c for c in SOURCE_COLUMNS if c != "wears_glasses"]

log = logging.getLogger(__name__)


@dataclass
class Cleaned:
    """Cleaned rows of both tables (with ``origin``) and what the cleaning reported."""

    rows: DataFrame
    report: dict = field(default_factory=dict)
    rejects: DataFrame | None = None


# ---------------------------------------------------------------------------------------------
# log_target preset.


def clean_log_target_rows(df: DataFrame) -> DataFrame:
    """Row-wise part of the log_target cleaning; needs no statistics, so it also cleans new rows.

    Amounts and work experience are read leniently, nulls become 0 or ``__missing__``, then junk
    tokens collapse: housing and gender markers absorb ``__missing__`` too, hair colour keeps it
    apart, and a missing satisfaction becomes ``unknown``.
    """
    parsed = df.withColumns(
        {
            "extra_income": parsing.strip_currency("extra_income"),
            "work_experience": parsing.to_numeric("work_experience"),
        }
    )
    filled = fills.fill_all_zero(parsed)
    return filled.withColumns(
        {
            "housing": collapse_tokens("housing", ["0", "nA", MISSING], "unknownHS"),
            "gender": F.when(F.col("gender") == F.lit("f"), F.lit("female")).otherwise(
                collapse_tokens("gender", ["0", "unknown", MISSING], "unknownG")
            ),
            "hair_color": collapse_tokens("hair_color", ["0", "Unknown", "nan"], "unknownHC"),
            "satisfaction": F.when(F.col("satisfaction") == F.lit(MISSING), F.lit("unknown")).otherwise(
                F.col("satisfaction")
            ),
        }
    )


def clean_log_target(train: DataFrame, score: DataFrame) -> Cleaned:
    """Both tables cleaned by the log_target preset; the report counts rows of repeated keys."""
    repeated = dedupe.repeated_keys(train)
    removed = dedupe.repeated_rows(repeated)
    kept = dedupe.without_keys(train, repeated)
    both = tag(select_columns(kept, SOURCE_COLUMNS), "train").unionByName(
        tag(select_columns(score, SOURCE_COLUMNS), "score")
    )
    return Cleaned(clean_log_target_rows(both).select(ORIGIN, *SOURCE_COLUMNS), {"repeated_key_rows_removed": removed})


@dataclass
class LogTargetStats:
    """Statistics learned on clean train rows that turn clean rows into features."""

    lookup: encoding.Lookup
    global_mean: float
    moments: dict

    def save(self, folder: str) -> None:
        """Write the lookups and, one row per feature, the train mean and deviation."""
        spark = self.lookup.table.sparkSession
        self.lookup.table.write.parquet(f"{folder}/lookups")
        rows = [(c, m, s, self.global_mean) for c, (m, s) in self.moments.items()]
        spark.createDataFrame(rows, "feature string, mean double, deviation double, global_mean double").write.parquet(
            f"{folder}/moments"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogTargetStats":
        lookup = encoding.Lookup(spark.read.parquet(f"{folder}/lookups"), {})
        lookup.sizes = measure_lookups(lookup.table, "column_name", "value")
        rows = spark.read.parquet(f"{folder}/moments").collect()
        return cls(lookup, rows[0]["global_mean"], {r["feature"]: (r["mean"], r["deviation"]) for r in rows})


def fit_log_target_features(clean_train: DataFrame) -> LogTargetStats:
    """Eight mean-income lookups (over all clean train rows) and the scaler's moments."""
    lookup = encoding.Lookup.build(encoding.mean_lookup(clean_train, ENCODED_COLUMNS, LABEL, count_all=True))
    g, _ = lookup.totals(ENCODED_COLUMNS[0])
    moments = population_moments(clean_train, LOG_TARGET_NUMERIC)
    if g is not None:
        # The encoded columns' moments follow from the lookup, so the rows are encoded only once, at the end.
        moments |= lookup.encoded_moments(g)
    return LogTargetStats(lookup, g, {c: moments.get(c, (None, None)) for c in LOG_TARGET_FEATURES})


def encode_log_target(df: DataFrame, lookup: encoding.Lookup, g: float) -> DataFrame:
    """Categories replaced by train means (unseen gets the train mean) and numbers as doubles."""
    enc = encoding.attach_lookup(df, lookup, ENCODED_COLUMNS, True, {"mean_income": "__enc"})
    return enc.withColumns(
        {
            **{c: F.coalesce(F.col(f"{c}__enc"), F.lit(g).cast("double")) for c in ENCODED_COLUMNS},
            **{c: F.col(c).cast("double") for c in LOG_TARGET_NUMERIC},
        }
    ).drop(*[f"{c}__enc" for c in ENCODED_COLUMNS])


def feature_table_log_target(cleaned: DataFrame, stats: LogTargetStats | None = None) -> DataFrame:
    """Standardised features of the clean rows and the log label (train rows with income above 0)."""
    if stats is None:
        stats = fit_log_target_features(cleaned.where(F.col(ORIGIN) == "train"))
    enc = encode_log_target(cleaned, stats.lookup, stats.global_mean)
    scaled = apply_standard(enc, {c: (m, s if s else 1.0) for c, (m, s) in stats.moments.items()})
    log_income = F.when(F.col(ORIGIN) == "train", parsing.positive_log(LABEL))
    return scaled.select(ORIGIN, KEY, *LOG_TARGET_FEATURES, log_income.alias("log_income"))


# ---------------------------------------------------------------------------------------------
# holdout preset.


def clean_holdout(train: DataFrame, score: DataFrame, carry: list[str] = ()) -> Cleaned:
    """Both tables cleaned by the holdout preset.

    Train rows are reduced to one per group of copies. year_of_record and degree take their own
    table's mode, satisfaction the train mode in both tables, profession ``unknownP``; hair colour
    and gender junk collapse, a missing score gender becomes ``unknownG`` and a missing score
    country the score mode. The amount loses its last three characters and is read as a number;
    values that cannot be read become null and are listed in ``rejects``. Columns of ``score`` named in
    ``carry`` are kept (null in train rows).
    """
    # The kept rows feed the report, the modes, the lookups and the final rows: materialise them once.
    groups = cut_lineage(dedupe.copy_groups(train), "copy-groups")
    counts = groups.agg(F.sum("__copies").alias("before"), F.count(F.lit(1)).alias("after")).first()
    rows_before, rows_after = int(counts["before"] or 0), int(counts["after"])
    kept = groups.drop("__copies")
    t_modes = mode_values(kept, ["year_of_record", "degree", "satisfaction"])
    s_modes = mode_values(score, ["year_of_record", "degree", "country"])

    def common(df: DataFrame, modes: dict) -> DataFrame:
        return df.withColumns(
            {
                "year_of_record": F.coalesce(F.col("year_of_record"), F.lit(modes["year_of_record"]).cast("long")),
                "degree": F.coalesce(F.col("degree"), F.lit(modes["degree"]).cast("string")),
                "satisfaction": F.coalesce(F.col("satisfaction"), F.lit(t_modes["satisfaction"]).cast("string")),
                "profession": F.coalesce(F.col("profession"), F.lit("unknownP")),
                "hair_color": collapse_tokens("hair_color", ["0", "Unknown", "nan"], "unknownHC"),
                "gender": collapse_tokens("gender", ["0", "unknown"], "unknownG"),
                "extra_income_raw": F.col("extra_income"),
                "extra_income": parsing.suffix_cut_number("extra_income"),
            }
        )

    t = common(select_columns(kept, HOLDOUT_COLUMNS), t_modes)
    s = common(select_columns(score, [*HOLDOUT_COLUMNS, *carry]), s_modes).withColumns(
        {
            "gender": F.coalesce(F.col("gender"), F.lit("unknownG")),
            "country": F.coalesce(F.col("country"), F.lit(s_modes["country"]).cast("string")),
        }
    )
    both = tag(t, "train").unionByName(tag(s, "score"), allowMissingColumns=True)
    rejects = (
        both.where(parsing.suffix_cut_unreadable("extra_income_raw"))
        .groupBy(ORIGIN, F.col("extra_income_raw").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    report = {"rows_before": rows_before, "duplicates": rows_before - rows_after, "rows_after": rows_after}
    return Cleaned(both.select(ORIGIN, *HOLDOUT_COLUMNS, *carry), report, rejects)


def holdout_lookup(clean_train: DataFrame) -> encoding.Lookup:
    """Mean income per non-null value over labelled clean train rows."""
    return encoding.Lookup.build(encoding.mean_lookup(clean_train, ENCODED_COLUMNS, LABEL, null_as_group=False))


def feature_table_holdout(cleaned: DataFrame, lookup: encoding.Lookup | None = None) -> DataFrame:
    """Categories replaced by train mean income (null and unseen stay null), numbers as doubles."""
    if lookup is None:
        lookup = holdout_lookup(cleaned.where(F.col(ORIGIN) == "train"))
    enc = fills.holdout_encode(cleaned, lookup, ENCODED_COLUMNS)
    return enc.select(
        ORIGIN,
        KEY,
        *[F.col(c).cast("double").alias(c) for c in HOLDOUT_FEATURES],
        F.col(LABEL).cast("double").alias(LABEL),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of survey tables.


def clean_log_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """log_target-preset clean rows of both tables; the rows removed as repeated keys are logged."""
    train, score = read_pair(spark, folder)
    cleaned = clean_log_target(train, score)
    log.info("log_target: %s", cleaned.report)
    return cleaned.rows


def feature_table_log_target_job(spark: SparkSession, folder: str, stats_folder: str | None = None) -> DataFrame:
    """log_target feature table: encoded, standardised features and the log label.

    The train lookups, means and deviations are saved to ``stats_folder`` for later scoring.
    """
    train, score = read_pair(spark, folder)
    cleaned = clean_log_target(train, score)
    log.info("log_target: %s", cleaned.report)
    stats = fit_log_target_features(cleaned.rows.where(F.col(ORIGIN) == "train"))
    stats.save(stats_folder or scratch_folder(spark, "log-target-stats"))
    return feature_table_log_target(cleaned.rows, stats)


def clean_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """holdout-preset clean rows of both tables; repeat counts and unreadable amounts are logged."""
    train, score = read_pair(spark, folder)
    cleaned = clean_holdout(train, score)
    log.info("holdout: %s", cleaned.report)
    save_rejects(cleaned.rejects, scratch_folder(spark, "unreadable-amounts"))
    return cleaned.rows


def save_rejects(rejects: DataFrame, path: str) -> None:
    """Write every unreadable extra_income value, with the number of rows that hold it, and say where."""
    rejects.write.parquet(path)
    log.warning("holdout: unreadable extra_income values are listed in %s", path)


def feature_table_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """holdout feature table: encoded, unscaled features and the raw label."""
    train, score = read_pair(spark, folder)
    return feature_table_holdout(clean_holdout(train, score).rows)


_NUM = parsing.NUMBER


def _lenient_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '{_NUM}') THEN CAST(trim({x}) AS DOUBLE) END"


_DEDUP = "instance IN (SELECT instance FROM income_train GROUP BY instance HAVING count(*) = 1)"

CLEAN_LOG_TARGET_SQL = f"""
WITH u AS (
  SELECT 'train' AS origin, * FROM income_train WHERE {_DEDUP}
  UNION ALL SELECT 'score' AS origin, * FROM income_score
),
p AS (
  SELECT origin, instance,
    coalesce(year_of_record, 0) AS year_of_record,
    coalesce(housing, '{MISSING}') AS housing,
    coalesce(crime_level, 0) AS crime_level,
    coalesce({_lenient_sql('work_experience')}, 0.0) AS work_experience,
    coalesce(satisfaction, '{MISSING}') AS satisfaction,
    coalesce(gender, '{MISSING}') AS gender,
    coalesce(age, 0) AS age,
    coalesce(country, '{MISSING}') AS country,
    coalesce(city_size, 0) AS city_size,
    coalesce(profession, '{MISSING}') AS profession,
    coalesce(degree, '{MISSING}') AS degree,
    coalesce(wears_glasses, 0) AS wears_glasses,
    coalesce(hair_color, '{MISSING}') AS hair_color,
    coalesce(height_cm, 0) AS height_cm,
    coalesce({_lenient_sql("replace(extra_income, ' EUR', '')")}, 0.0) AS extra_income,
    coalesce(income, 0.0) AS income
  FROM u
)
SELECT origin, instance, year_of_record,
  CASE WHEN housing IN ('0', 'nA', '{MISSING}') THEN 'unknownHS' ELSE housing END AS housing,
  crime_level, work_experience,
  CASE WHEN satisfaction = '{MISSING}' THEN 'unknown' ELSE satisfaction END AS satisfaction,
  CASE WHEN gender = 'f' THEN 'female' WHEN gender IN ('0', 'unknown', '{MISSING}') THEN 'unknownG' ELSE gender END AS gender,
  age, country, city_size, profession, degree, wears_glasses,
  CASE WHEN hair_color IN ('0', 'Unknown', 'nan') THEN 'unknownHC' ELSE hair_color END AS hair_color,
  height_cm, extra_income, income
FROM p
"""


def _mode_of(table: str, col: str) -> str:
    return f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"


_COPY = ", ".join(dedupe.COPY_COLUMNS)

CLEAN_HOLDOUT_SQL = f"""
WITH t AS (SELECT min(instance) AS instance, {_COPY} FROM income_train GROUP BY {_COPY}),
u AS (
  SELECT 'train' AS origin, instance,
    coalesce(year_of_record, {_mode_of('t', 'year_of_record')}) AS year_of_record,
    housing, crime_level, work_experience,
    coalesce(satisfaction, {_mode_of('t', 'satisfaction')}) AS satisfaction,
    CASE WHEN gender IN ('0', 'unknown') THEN 'unknownG' ELSE gender END AS gender,
    age, country, city_size,
    coalesce(profession, 'unknownP') AS profession,
    coalesce(degree, {_mode_of('t', 'degree')}) AS degree,
    CASE WHEN hair_color IN ('0', 'Unknown', 'nan') THEN 'unknownHC' ELSE hair_color END AS hair_color,
    height_cm, extra_income, income
  FROM t
  UNION ALL
  SELECT 'score', instance,
    coalesce(year_of_record, {_mode_of('income_score', 'year_of_record')}),
    housing, crime_level, work_experience,
    coalesce(satisfaction, {_mode_of('t', 'satisfaction')}),
    CASE WHEN gender IN ('0', 'unknown') OR gender IS NULL THEN 'unknownG' ELSE gender END,
    age, coalesce(country, {_mode_of('income_score', 'country')}), city_size,
    coalesce(profession, 'unknownP'),
    coalesce(degree, {_mode_of('income_score', 'degree')}),
    CASE WHEN hair_color IN ('0', 'Unknown', 'nan') THEN 'unknownHC' ELSE hair_color END,
    height_cm, extra_income, income
  FROM income_score
)
SELECT origin, instance, year_of_record, housing, crime_level, work_experience, satisfaction, gender, age,
  country, city_size, profession, degree, hair_color, height_cm,
  {_lenient_sql("CASE WHEN length(extra_income) > 3 THEN left(extra_income, length(extra_income) - 3) ELSE '' END")}
    AS extra_income,
  income
FROM u
"""

FEATURE_TABLE_HOLDOUT_SQL = f"""
WITH c AS ({CLEAN_HOLDOUT_SQL}),
lk AS (
  SELECT column_name, value, avg(income) AS m FROM
  (SELECT income, {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in ENCODED_COLUMNS)} FROM c
   WHERE origin = 'train' AND income IS NOT NULL)
  UNPIVOT (value FOR column_name IN ({', '.join(ENCODED_COLUMNS)}))
  GROUP BY column_name, value
)
SELECT c.origin, c.instance, {', '.join(f'e_{x}.m AS {x}' for x in ENCODED_COLUMNS)},
  {', '.join(f'CAST(c.{x} AS DOUBLE) AS {x}' for x in HOLDOUT_NUMERIC)}, c.income
FROM c
{chr(10).join(f"LEFT JOIN lk e_{x} ON e_{x}.column_name = '{x}' AND CAST(c.{x} AS VARCHAR) = e_{x}.value" for x in ENCODED_COLUMNS)}
"""


def _feature_table_log_target_sql() -> str:
    cats = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in ENCODED_COLUMNS)
    joins = "\n".join(
        f"LEFT JOIN lk e_{c} ON e_{c}.column_name = '{c}' AND CAST(c.{c} AS VARCHAR) IS NOT DISTINCT FROM e_{c}.value"
        for c in ENCODED_COLUMNS
    )
    enc = ", ".join(f"coalesce(e_{c}.m, g.m) AS {c}" for c in ENCODED_COLUMNS)
    nums = ", ".join(f"CAST(c.{c} AS DOUBLE) AS {c}" for c in LOG_TARGET_NUMERIC)
    moments = ", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in LOG_TARGET_FEATURES)
    scaled = ", ".join(
        f"({c} - st.{c}_m) / (CASE WHEN st.{c}_s IS NULL OR st.{c}_s = 0 THEN 1.0 ELSE st.{c}_s END) AS {c}"
        for c in LOG_TARGET_FEATURES
    )
    return f"""
WITH c AS ({CLEAN_LOG_TARGET_SQL}),
lk AS (
  SELECT column_name, value, avg(income) AS m FROM
  (SELECT income, {cats} FROM c WHERE origin = 'train')
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(ENCODED_COLUMNS)}))
  GROUP BY column_name, value
),
g AS (SELECT avg(income) AS m FROM c WHERE origin = 'train'),
e AS (
  SELECT c.origin, c.instance, {enc}, {nums}, c.income
  FROM c CROSS JOIN g
  {joins}
),
st AS (SELECT {moments} FROM e WHERE origin = 'train')
SELECT origin, instance, {scaled},
       CASE WHEN origin = 'train' AND income > 0 THEN ln(income) END AS log_income
FROM e CROSS JOIN st
"""


FEATURE_TABLE_LOG_TARGET_SQL = _feature_table_log_target_sql()
