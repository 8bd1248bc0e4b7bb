"""Batch jobs over a folder of survey tables: each takes ``(spark, folder)`` and returns a frame.

These wrap the operators in :mod:`earnwise.operators` and :mod:`earnwise.functions` with the
survey's column choices. Where plain SQL can state a job's result, the SQL sits beside it as a
constant; it reads the tables as views named ``income_train`` and ``income_score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.functions import parsing
from earnwise.functions.recode import collapse_sentinels, recode_aliases
from earnwise.operators import dedupe, encoding, fills, reports, rows, scaling, stats
from earnwise.operators.columns import drop_columns
from earnwise.schema import (
    ENCODED_COLUMNS,
    INTEGER_FEATURES,
    KEY,
    LABEL,
    MISSING,
    NULL_MARKERS,
    ORIGIN,
    SCORE_TABLE,
    SENTINELS,
    SURVEY_FIELDS,
    TRAIN_TABLE,
)
from earnwise.sources.survey import read_pair, read_train, table_path, tag, tagged_union

# ---------------------------------------------------------------------------------------------
# SQL helpers: the same unpivot and lookup joins for every encoding statement.

_UNION_SQL = (
    "(SELECT 'train' AS origin, * FROM income_train UNION ALL SELECT 'score' AS origin, * FROM income_score)"
)


def _enc_joins_sql(alias: str, lookup: str, columns: list[str], null_safe: bool = True) -> str:
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    return "\n".join(
        f"LEFT JOIN {lookup} e_{c} ON e_{c}.column_name = '{c}' AND CAST({alias}.{c} AS VARCHAR) {op} e_{c}.value"
        for c in columns
    )


def _lookup_sql(where: str = "income IS NOT NULL", columns: list[str] = ENCODED_COLUMNS, nulls: bool = True) -> str:
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    inc = "INCLUDE NULLS " if nulls else ""
    return (
        f"(SELECT column_name, value, avg(income) AS m, count(*) AS n FROM "
        f"(SELECT income, {cols} FROM income_train WHERE {where}) "
        f"UNPIVOT {inc}(value FOR column_name IN ({', '.join(columns)})) GROUP BY column_name, value)"
    )


def _mode_sql(table: str, col: str) -> str:
    return (
        f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} LIMIT 1)"
    )


# ---------------------------------------------------------------------------------------------
# Repeats.


def drop_repeated_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows of instances that occur exactly once."""
    return dedupe.drop_repeated_keys(read_train(spark, folder))


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One train row per group of copies, keeping the smallest instance."""
    return dedupe.distinct_rows(read_train(spark, folder))


def duplicate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before, surplus copies and rows after repeat removal."""
    return dedupe.duplicate_report(read_train(spark, folder))


# ---------------------------------------------------------------------------------------------
# Fills.


def fill_all_zero_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables with every null number 0 and every null text the ``__missing__`` marker."""
    train, score = read_pair(spark, folder)
    return fills.fill_all_zero(tagged_union(train, score))


def _zero_fill_expr(name: str, dtype) -> str:
    if name in (KEY, "received_at"):
        return name
    if dtype.typeName() == "string":
        return f"coalesce({name}, '{MISSING}') AS {name}"
    if dtype.typeName() == "double":
        return f"coalesce({name}, 0.0) AS {name}"
    return f"coalesce({name}, 0) AS {name}"


FILL_ALL_ZERO_SQL = (
    "SELECT origin, " + ", ".join(_zero_fill_expr(n, t) for n, t in SURVEY_FIELDS) + f" FROM {_UNION_SQL}"
)


def fill_constant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls of profession, gender, hair_color and satisfaction replaced by their markers."""
    train, score = read_pair(spark, folder)
    cols = list(NULL_MARKERS)
    return fills.fill_constant(tagged_union(train.select(KEY, *cols), score.select(KEY, *cols)))


FILL_CONSTANT_SQL = (
    "SELECT origin, instance, "
    + ", ".join(f"coalesce({c}, '{v}') AS {c}" for c, v in NULL_MARKERS.items())
    + f" FROM {_UNION_SQL}"
)


def fill_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    """year_of_record, degree and satisfaction nulls filled with the same table's mode."""
    train, score = read_pair(spark, folder)
    cols = fills.MODE_FILL_COLUMNS
    parts = [tag(fills.fill_mode(t.select(KEY, *cols), cols), o) for t, o in ((train, "train"), (score, "score"))]
    return parts[0].unionByName(parts[1])


FILL_MODE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{o}' AS origin, instance, "
    + ", ".join(f"coalesce({c}, {_mode_sql(t, c)}) AS {c}" for c in fills.MODE_FILL_COLUMNS)
    + f" FROM {t}"
    for o, t in (("train", TRAIN_TABLE), ("score", SCORE_TABLE))
)


def fill_mode_from_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score satisfaction nulls filled with the train mode."""
    train, score = read_pair(spark, folder)
    return fills.fill_mode_from(score.select(KEY, "satisfaction"), train, ["satisfaction"])


FILL_MODE_FROM_TRAIN_SQL = (
    f"SELECT instance, coalesce(satisfaction, {_mode_sql(TRAIN_TABLE, 'satisfaction')}) AS satisfaction "
    f"FROM {SCORE_TABLE}"
)


def fill_truncated_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """year_of_record nulls filled with the table's own mean, truncated toward zero."""
    train, score = read_pair(spark, folder)
    parts = [
        tag(fills.fill_truncated_mean(t.select(KEY, "year_of_record")), o) for t, o in ((train, "train"), (score, "score"))
    ]
    return parts[0].unionByName(parts[1])


FILL_TRUNCATED_MEAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{o}' AS origin, instance, coalesce(year_of_record, "
    f"CAST(trunc((SELECT avg(year_of_record) FROM {t})) AS BIGINT)) AS year_of_record FROM {t}"
    for o, t in (("train", TRAIN_TABLE), ("score", SCORE_TABLE))
)


def impute_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six numeric features of both tables, nulls filled with the train mean, as doubles."""
    train, score = read_pair(spark, folder)
    t, s = fills.impute_mean(train, [train, score], INTEGER_FEATURES)
    cols = [KEY, *INTEGER_FEATURES]
    return tag(t.select(*cols), "train").unionByName(tag(s.select(*cols), "score"))


IMPUTE_MEAN_SQL = (
    "SELECT origin, instance, "
    + ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), (SELECT avg(CAST({c} AS DOUBLE)) FROM income_train)) AS {c}" for c in INTEGER_FEATURES
    )
    + f" FROM {_UNION_SQL}"
)


def fill_encoded_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score profession and country encodings, gaps filled with the encoded column's score mean."""
    train, score = read_pair(spark, folder)
    return fills.fill_encoded_mean(train, score)


FILL_ENCODED_MEAN_SQL = f"""
WITH lk AS {_lookup_sql(columns=['profession', 'country'], nulls=False)},
e AS (
  SELECT s.instance, e_profession.m AS profession_enc, e_country.m AS country_enc
  FROM income_score s
  {_enc_joins_sql('s', 'lk', ['profession', 'country'], null_safe=False)}
)
SELECT instance,
       coalesce(profession_enc, (SELECT avg(profession_enc) FROM e)) AS profession_enc,
       coalesce(country_enc, (SELECT avg(country_enc) FROM e)) AS country_enc
FROM e
"""


def fill_below_min_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded and numeric features with missing values placed below the train minimum."""
    train, score = read_pair(spark, folder)
    return fills.fill_below_min(train, score)


_BELOW_FEATS = ENCODED_COLUMNS + fills.BELOW_MIN_NUMERIC

FILL_BELOW_MIN_SQL = f"""
WITH lk AS {_lookup_sql(nulls=False)},
e AS (
  SELECT u.origin, u.instance,
         {', '.join(f'e_{c}.m AS {c}' for c in ENCODED_COLUMNS)},
         {', '.join(f'CAST(u.{c} AS DOUBLE) AS {c}' for c in fills.BELOW_MIN_NUMERIC)}
  FROM {_UNION_SQL} u
  {_enc_joins_sql('u', 'lk', ENCODED_COLUMNS, null_safe=False)}
),
m AS (SELECT {', '.join(f'min({c}) - 1 AS {c}' for c in _BELOW_FEATS)} FROM e WHERE origin = 'train')
SELECT e.origin, e.instance, {', '.join(f'coalesce(e.{c}, m.{c}) AS {c}' for c in _BELOW_FEATS)}
FROM e CROSS JOIN m
"""


# ---------------------------------------------------------------------------------------------
# Encodings.


def group_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean income and count per non-null value of the eight category columns."""
    return encoding.group_mean(read_train(spark, folder))


def target_encode_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows with each category replaced by its group's mean income."""
    return encoding.target_encode_train(read_train(spark, folder))


TARGET_ENCODE_TRAIN_SQL = f"""
WITH lk AS {_lookup_sql()}
SELECT t.instance, {', '.join(f'e_{c}.m AS {c}_enc' for c in ENCODED_COLUMNS)}, t.income
FROM income_train t
{_enc_joins_sql('t', 'lk', ENCODED_COLUMNS)}
"""


def target_encode_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows encoded with train means; unseen values get the global train mean."""
    train, score = read_pair(spark, folder)
    return encoding.target_encode_apply(train, score)


TARGET_ENCODE_APPLY_SQL = f"""
WITH lk AS {_lookup_sql()},
g AS (SELECT avg(income) AS m FROM income_train WHERE income IS NOT NULL)
SELECT s.instance, {', '.join(f'coalesce(e_{c}.m, g.m) AS {c}_enc' for c in ENCODED_COLUMNS)},
       CAST({' + '.join(f'(CASE WHEN e_{c}.m IS NULL THEN 1 ELSE 0 END)' for c in ENCODED_COLUMNS)} AS BIGINT) AS n_unseen
FROM income_score s CROSS JOIN g
{_enc_joins_sql('s', 'lk', ENCODED_COLUMNS)}
"""


def encode_both_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and score rows mean-encoded by one train lookup, in one frame."""
    train, score = read_pair(spark, folder)
    return encoding.encode_both_tables(train, score)


ENCODE_BOTH_TABLES_SQL = f"""
WITH lk AS {_lookup_sql()},
g AS (SELECT avg(income) AS m FROM income_train WHERE income IS NOT NULL)
SELECT 'train' AS origin, t.instance, {', '.join(f'e_{c}.m AS {c}_enc' for c in ENCODED_COLUMNS)}
FROM income_train t
{_enc_joins_sql('t', 'lk', ENCODED_COLUMNS)}
UNION ALL
SELECT 'score' AS origin, s.instance, {', '.join(f'coalesce(e_{c}.m, g.m) AS {c}_enc' for c in ENCODED_COLUMNS)}
FROM income_score s CROSS JOIN g
{_enc_joins_sql('s', 'lk', ENCODED_COLUMNS)}
"""


def smoothed_target_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows encoded by sigmoid-weighted blends of group and global train means."""
    train, score = read_pair(spark, folder)
    return encoding.smoothed_target_encode(train, score)


_SM_COLS = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'missing') AS {c}" for c in ENCODED_COLUMNS)

SMOOTHED_TARGET_ENCODE_SQL = f"""
WITH g AS (SELECT avg(income) AS m FROM income_train WHERE income IS NOT NULL),
st AS (
  SELECT column_name, value, avg(income) AS m, count(*) AS n FROM
  (SELECT income, {_SM_COLS} FROM income_train WHERE income IS NOT NULL)
  UNPIVOT (value FOR column_name IN ({', '.join(ENCODED_COLUMNS)}))
  GROUP BY column_name, value
),
lk AS (
  SELECT column_name, value,
         CASE WHEN n <= 1 THEN g.m
              ELSE (1.0 / (1.0 + exp(-(n - 1.0) / 1.0))) * st.m + (1.0 - 1.0 / (1.0 + exp(-(n - 1.0) / 1.0))) * g.m
         END AS m
  FROM st CROSS JOIN g
),
s AS (SELECT instance, {_SM_COLS} FROM income_score)
SELECT s.instance, {', '.join(f'coalesce(e_{c}.m, g.m) AS {c}_enc' for c in ENCODED_COLUMNS)}
FROM s CROSS JOIN g
{_enc_joins_sql('s', 'lk', ENCODED_COLUMNS, null_safe=False)}
"""


def frequency_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each train row's share of rows holding the same value, for five category columns."""
    return encoding.frequency_encode(read_train(spark, folder))


FREQUENCY_ENCODE_SQL = (
    "SELECT instance, "
    + ", ".join(
        f"CAST(count(*) OVER (PARTITION BY {c}) AS DOUBLE) / count(*) OVER () AS {c}_fe_full"
        for c in encoding.FREQUENCY_COLUMNS
    )
    + " FROM income_train"
)


def conditional_frequency_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """P(second value | first value) per train row for three column pairs."""
    return encoding.conditional_frequency_encode(read_train(spark, folder))


CONDITIONAL_FREQUENCY_ENCODE_SQL = (
    "SELECT instance, "
    + ", ".join(
        f"CAST(count(*) OVER (PARTITION BY {a}, {b}) AS DOUBLE) / count(*) OVER (PARTITION BY {a}) AS {a}_{b}"
        for a, b in encoding.CONDITIONAL_PAIRS
    )
    + " FROM income_train"
)


# ---------------------------------------------------------------------------------------------
# Statistics.

CORRELATION_VARIABLES = ENCODED_COLUMNS + ["year_of_record", "crime_level", "age", "city_size", "height_cm", "extra_income", LABEL]


def correlation_frame(train: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Train rows with the eight categories mean-encoded and extra_income read as a number, and the
    variables' means, found without encoding a row: an encoded column has the mean of the labels."""
    lookup = encoding.Lookup.build(encoding.mean_lookup(train, ENCODED_COLUMNS, LABEL, null_as_group=True))
    base = train.select(
        *ENCODED_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in ("year_of_record", "crime_level", "age", "city_size", "height_cm")],
        parsing.strip_currency("extra_income").alias("extra_income"),
        LABEL,
    )
    enc = encoding.attach_lookup(base, lookup, ENCODED_COLUMNS, True, {"mean_income": "__enc"})
    centres = stats.means(base, CORRELATION_VARIABLES[8:])
    frame = enc.select(*[F.col(f"{c}__enc").alias(c) for c in ENCODED_COLUMNS], *CORRELATION_VARIABLES[8:])
    return frame, dict.fromkeys(ENCODED_COLUMNS, centres[LABEL]) | centres


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of all pairs of the fifteen encoded and numeric train variables."""
    frame, centres = correlation_frame(read_train(spark, folder))
    return stats.correlation_matrix(frame, CORRELATION_VARIABLES, centres)


def _corr_sql() -> str:
    lines = []
    v = CORRELATION_VARIABLES
    for a in v:
        for b in v:
            n = f"regr_count({a}, {b})"
            ok = f"{n} >= 2 AND regr_syy({a}, {b}) > 0 AND regr_sxx({a}, {b}) > 0"
            val = "1.0" if a == b else f"greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_syy({a}, {b}) * regr_sxx({a}, {b}))))"
            lines.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {val} END AS corr, {n} AS n_pairs FROM e")
    num = ", ".join(f"CAST(t.{c} AS DOUBLE) AS {c}" for c in ("year_of_record", "crime_level", "age", "city_size", "height_cm"))
    extra = (
        "CASE WHEN regexp_full_match(trim(replace(t.extra_income, ' EUR', '')), "
        f"'{parsing.NUMBER}') THEN CAST(trim(replace(t.extra_income, ' EUR', '')) AS DOUBLE) END"
    )
    return (
        f"WITH lk AS {_lookup_sql()},\ne AS (SELECT {', '.join(f'e_{c}.m AS {c}' for c in ENCODED_COLUMNS)}, {num}, "
        f"{extra} AS extra_income, t.income FROM income_train t\n{_enc_joins_sql('t', 'lk', ENCODED_COLUMNS)})\n"
        + "\nUNION ALL\n".join(lines)
    )


CORRELATION_MATRIX_SQL = _corr_sql()


def column_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mode and its count of the year and each text column, per table."""
    train, score = read_pair(spark, folder)
    return stats.column_mode_table(stats.table_pair(train, score))


def _column_mode_sql() -> str:
    parts = []
    for t in (TRAIN_TABLE, SCORE_TABLE):
        for c in stats.MODE_COLUMNS:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"(SELECT CAST({c} AS VARCHAR) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, "
                f"coalesce((SELECT count(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), 0) AS n"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_MODE_SQL = _column_mode_sql()


def column_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, min, max and non-null count of each numeric column, per table."""
    train, score = read_pair(spark, folder)
    return stats.column_stats(stats.table_pair(train, score))


COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max, count({c}) AS non_null FROM {t}"
    for t in (TRAIN_TABLE, SCORE_TABLE)
    for c in stats.STATS_COLUMNS
)


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type, position, non-null count and row count of every column of both tables."""
    # The tables as they are stored, with the columns and types that their files name.
    stored = {name: spark.read.parquet(table_path(folder, name)) for name in (TRAIN_TABLE, SCORE_TABLE)}
    return stats.column_profile(stored)


def _column_profile_sql() -> str:
    types = {f: t.simpleString() for f, t in SURVEY_FIELDS}
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{types[c]}' AS data_type, "
        f"CAST({i + 1} AS INTEGER) AS position, count({c}) AS non_null, count(*) AS row_count FROM {t}"
        for t in (TRAIN_TABLE, SCORE_TABLE)
        for i, c in enumerate(types)
    )


COLUMN_PROFILE_SQL = _column_profile_sql()


def approx_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of every column of both tables."""
    train, score = read_pair(spark, folder)
    return stats.approx_column_profile(stats.table_pair(train, score))


def approx_label_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of income and the numeric train features."""
    return stats.approx_quantiles(read_train(spark, folder))


def select_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric or text kind of each feature of the parsed train table, by the types it is stored with."""
    train = spark.read.parquet(table_path(folder, TRAIN_TABLE))
    parsed = train.withColumns(
        {"extra_income": parsing.strip_currency("extra_income"), "work_experience": parsing.to_numeric("work_experience")}
    )
    return stats.select_by_type(parsed)


def standard_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six numeric features of both tables standardised with train moments."""
    train, score = read_pair(spark, folder)
    t, s = scaling.standard_scale(train, [train, score], INTEGER_FEATURES)
    cols = [KEY, *[f"{c}_scaled" for c in INTEGER_FEATURES]]
    return tag(t.select(*cols), "train").unionByName(tag(s.select(*cols), "score"))


STANDARD_SCALE_SQL = f"""
WITH m AS (SELECT {', '.join(f'avg(CAST({c} AS DOUBLE)) AS {c}_m, stddev_pop(CAST({c} AS DOUBLE)) AS {c}_s' for c in INTEGER_FEATURES)}
           FROM income_train)
SELECT origin, instance,
  {', '.join(f'CASE WHEN m.{c}_s = 0 THEN {c} - m.{c}_m ELSE ({c} - m.{c}_m) / m.{c}_s END AS {c}_scaled' for c in INTEGER_FEATURES)}
FROM {_UNION_SQL} CROSS JOIN m
"""


def minmax_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """city_size scaled to 0..1 by each table's own range."""
    train, score = read_pair(spark, folder)
    parts = [
        tag(scaling.minmax_scale(t.select(KEY, "city_size")).select(KEY, "city_size_scaled"), o)
        for t, o in ((train, "train"), (score, "score"))
    ]
    return parts[0].unionByName(parts[1])


MINMAX_SCALE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{o}' AS origin, instance, CASE WHEN r.hi > r.lo THEN (city_size - r.lo) / (r.hi - r.lo) END AS city_size_scaled "
    f"FROM {t} CROSS JOIN (SELECT CAST(min(city_size) AS DOUBLE) AS lo, CAST(max(city_size) AS DOUBLE) AS hi FROM {t}) r"
    for o, t in (("train", TRAIN_TABLE), ("score", SCORE_TABLE))
)


# ---------------------------------------------------------------------------------------------
# Rows.


def train_validation_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows with their fit or validation side (seed 42, a quarter to validation)."""
    return rows.train_validation_split(read_train(spark, folder).select(KEY, "received_at"), 42, 0.25)


def union_train_score_job(spark: SparkSession, folder: str) -> DataFrame:
    train, score = read_pair(spark, folder)
    return rows.union_train_score(train, score)


def number_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows numbered 1..N in ascending instance order."""
    _, score = read_pair(spark, folder)
    return rows.number_rows(score.select(KEY)).select(KEY, "row_id")


def filter_positive_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return rows.filter_positive_label(read_train(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reports.


def unseen_category_report_job(spark: SparkSession, folder: str) -> DataFrame:
    train, score = read_pair(spark, folder)
    return reports.unseen_category_report(train, score)


def category_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    train, score = read_pair(spark, folder)
    return reports.category_drift(train, score)


def sentinel_census_job(spark: SparkSession, folder: str) -> DataFrame:
    train, score = read_pair(spark, folder)
    return reports.sentinel_census(stats.table_pair(train, score))


# ---------------------------------------------------------------------------------------------
# Column functions.


def collapse_sentinels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Junk tokens of housing, gender and hair_color collapsed to one marker per column."""
    train, score = read_pair(spark, folder)
    cols = list(SENTINELS)
    return collapse_sentinels(tagged_union(train.select(KEY, *cols), score.select(KEY, *cols)))


COLLAPSE_SENTINELS_SQL = (
    "SELECT origin, instance, "
    + ", ".join(
        f"CASE WHEN {c} IN ({', '.join(repr(t) for t in toks)}) THEN '{m}' ELSE {c} END AS {c}"
        for c, (toks, m) in SENTINELS.items()
    )
    + f" FROM {_UNION_SQL}"
)


def recode_aliases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gender spelling f merged into female."""
    train, score = read_pair(spark, folder)
    return recode_aliases(tagged_union(train.select(KEY, "gender"), score.select(KEY, "gender")))


RECODE_ALIASES_SQL = f"SELECT origin, instance, CASE WHEN gender = 'f' THEN 'female' ELSE gender END AS gender FROM {_UNION_SQL}"


def strip_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    """extra_income without ' EUR', and read as a number with junk null."""
    train, score = read_pair(spark, folder)
    u = tagged_union(train.select(KEY, "extra_income"), score.select(KEY, "extra_income"))
    return u.select(
        ORIGIN,
        KEY,
        parsing.strip_currency_text("extra_income").alias("extra_income_text"),
        parsing.strip_currency("extra_income").alias("extra_income"),
    )


_NUM = parsing.NUMBER

STRIP_CURRENCY_SQL = f"""
SELECT origin, instance, replace(extra_income, ' EUR', '') AS extra_income_text,
       CASE WHEN regexp_full_match(trim(replace(extra_income, ' EUR', '')), '{_NUM}')
            THEN CAST(trim(replace(extra_income, ' EUR', '')) AS DOUBLE) END AS extra_income
FROM {_UNION_SQL}
"""


def drop_suffix_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    """extra_income with its last three characters cut and read as a number.

    Any present value that cannot be read fails the job, before a row is returned, with an error naming
    the column and the value.
    """
    train, score = read_pair(spark, folder)
    u = tagged_union(train.select(KEY, "extra_income"), score.select(KEY, "extra_income"))
    if bad := u.where(parsing.suffix_cut_unreadable("extra_income")).first():
        raise ValueError(f"cannot read column extra_income as a number: {bad['extra_income']}")
    return u.select(ORIGIN, KEY, parsing.strict_suffix_cut_number("extra_income", "extra_income").alias("extra_income"))


def to_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """work_experience text read as a number, junk null."""
    train, score = read_pair(spark, folder)
    u = tagged_union(train.select(KEY, "work_experience"), score.select(KEY, "work_experience"))
    return u.select(
        ORIGIN,
        KEY,
        F.col("work_experience").alias("work_experience_raw"),
        parsing.to_numeric("work_experience").alias("work_experience"),
    )


TO_NUMERIC_SQL = f"""
SELECT origin, instance, work_experience AS work_experience_raw,
       CASE WHEN regexp_full_match(trim(work_experience), '{_NUM}') THEN CAST(trim(work_experience) AS DOUBLE) END
         AS work_experience
FROM {_UNION_SQL}
"""


def log_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log of train income where it is above 0."""
    train = read_train(spark, folder)
    return train.select(KEY, LABEL, parsing.positive_log(LABEL).alias("log_income"))


LOG_LABEL_SQL = "SELECT instance, income, CASE WHEN income > 0 THEN ln(income) END AS log_income FROM income_train"


def cross_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Crossed categories gender_housing and degree_satisfaction, nulls written as nan."""
    train, score = read_pair(spark, folder)
    cols = ["gender", "housing", "degree", "satisfaction"]
    u = tagged_union(train.select(KEY, *cols), score.select(KEY, *cols))
    return u.select(
        ORIGIN,
        KEY,
        parsing.cross_text("gender", "housing").alias("gender_housing"),
        parsing.cross_text("degree", "satisfaction").alias("degree_satisfaction"),
    )


CROSS_COLUMNS_SQL = f"""
SELECT origin, instance,
       coalesce(gender, 'nan') || '_' || coalesce(housing, 'nan') AS gender_housing,
       coalesce(degree, 'nan') || '_' || coalesce(satisfaction, 'nan') AS degree_satisfaction
FROM {_UNION_SQL}
"""


def drop_columns_job(spark: SparkSession, folder: str, columns: list[str] = (KEY, "wears_glasses")) -> DataFrame:
    """Both tables without the record id and the unwanted glasses feature; a missing name is an error."""
    train, score = read_pair(spark, folder)
    return tag(drop_columns(train, columns), "train").unionByName(tag(drop_columns(score, columns), "score"))


DROP_COLUMNS_SQL = f"SELECT * EXCLUDE (instance, wears_glasses) FROM {_UNION_SQL}"


def sort_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """All train rows in ascending order of instance."""
    return rows.sort_by_key(read_train(spark, folder))


SORT_BY_KEY_SQL = "SELECT * FROM income_train ORDER BY instance"
