"""Missing-value fills: constants, markers, modes, means and below-minimum values.

Statistics (modes, means, minimums) are single aggregations that return one value per column; the
fill itself is a projection, so a fill never shuffles the table it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnwise.operators.encoding import Lookup, attach_lookup, mean_lookup
from earnwise.operators.stats import mode_values
from earnwise.schema import ENCODED_COLUMNS, INTEGER_FEATURES, KEY, LABEL, MISSING, NULL_MARKERS, ORIGIN


def fill_all_zero(df: DataFrame, keep: tuple[str, ...] = (KEY, "received_at", ORIGIN)) -> DataFrame:
    """Every null number becomes 0 and every null text the reserved marker ``__missing__``.

    The marker keeps a column's nulls apart from its text ``0``.
    """
    out = {}
    for f in df.schema.fields:
        if f.name in keep:
            continue
        if isinstance(f.dataType, T.NumericType):
            out[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = F.coalesce(F.col(f.name), F.lit(MISSING))
    return df.withColumns(out)


def fill_constant(df: DataFrame, markers: dict[str, str] = NULL_MARKERS) -> DataFrame:
    """Nulls of the chosen columns become their marker; present values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in markers.items()})


def fill_with_values(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Nulls become the given per-column value (a None value leaves the column as it is)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items() if v is not None}
    )


MODE_FILL_COLUMNS = ["year_of_record", "degree", "satisfaction"]


def fill_mode(df: DataFrame, columns: list[str] = MODE_FILL_COLUMNS) -> DataFrame:
    """Nulls become the same table's most frequent value (ties to the smallest)."""
    return fill_with_values(df, mode_values(df, columns))


def fill_mode_from(df: DataFrame, source: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls become the most frequent value of another table, e.g. score nulls from train."""
    return fill_with_values(df, mode_values(source, columns))


def truncated_mean(df: DataFrame, column: str) -> int | None:
    """The column's mean over present values, truncated toward zero."""
    m = df.agg(F.avg(F.col(column).cast("double")).alias("m")).first()["m"]
    return None if m is None else int(m)


def fill_truncated_mean(df: DataFrame, column: str = "year_of_record") -> DataFrame:
    """Nulls become the table's own mean, truncated toward zero to a whole number."""
    return fill_with_values(df, {column: truncated_mean(df, column)})


def feature_means(train: DataFrame, columns: list[str]) -> dict[str, float]:
    """Means over present train values, as doubles; a column with no value is an error naming it."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    empty = [c for c in columns if row[c] is None]
    if empty:
        raise ValueError(f"no value to learn a mean from in column(s): {', '.join(empty)}")
    return {c: float(row[c]) for c in columns}


def impute_mean(
    train: DataFrame, tables: list[DataFrame], columns: list[str] = INTEGER_FEATURES
) -> list[DataFrame]:
    """Learn each feature's train mean and fill nulls of every given table with it, as doubles."""
    means = feature_means(train, columns)
    return [
        t.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in columns}) for t in tables
    ]


def fill_encoded_mean(
    train: DataFrame, score: DataFrame, columns: list[str] = ("profession", "country"), label: str = LABEL
) -> DataFrame:
    """Encode score values by train means (null and unseen get none), then fill the gaps with the
    encoded column's mean over the score rows that have an encoding."""
    columns = list(columns)
    lookup = Lookup.build(mean_lookup(train, columns, label, null_as_group=False))
    enc = attach_lookup(score.select(KEY, *columns), lookup, columns, False, {"mean_income": "_enc"})
    enc = enc.select(KEY, *[f"{c}_enc" for c in columns])
    means = enc.agg(*[F.avg(f"{c}_enc").alias(c) for c in columns]).first()
    return enc.withColumns(
        {f"{c}_enc": F.coalesce(F.col(f"{c}_enc"), F.lit(means[c]).cast("double")) for c in columns}
    )


BELOW_MIN_NUMERIC = ["year_of_record", "crime_level", "age", "city_size", "height_cm"]


def below_min_values(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """For each feature, its train minimum minus one (None when it has no train value)."""
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: (None if row[c] is None else float(row[c]) - 1.0) for c in columns}


def fill_below(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Missing features become the given below-minimum value, so trees rank missing lowest."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in values.items()}
    )


def holdout_encode(
    df: DataFrame, lookup: Lookup, columns: list[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Replace each category by its looked-up mean; null and unmatched values become null."""
    enc = attach_lookup(df, lookup, columns, False, {"mean_income": "__enc"})
    return enc.withColumns({c: F.col(f"{c}__enc") for c in columns}).drop(*[f"{c}__enc" for c in columns])


def fill_below_min(
    train: DataFrame,
    score: DataFrame,
    columns: list[str] = ENCODED_COLUMNS,
    numeric: list[str] = BELOW_MIN_NUMERIC,
    label: str = LABEL,
) -> DataFrame:
    """Encoded and numeric features of both tables with missing values put below the train minimum."""
    lookup = Lookup.build(mean_lookup(train, columns, label, null_as_group=False))
    both = train.select(F.lit("train").alias(ORIGIN), KEY, *columns, *numeric).unionByName(
        score.select(F.lit("score").alias(ORIGIN), KEY, *columns, *numeric)
    )
    enc = holdout_encode(both, lookup, columns)
    feats = columns + numeric
    enc = enc.select(ORIGIN, KEY, *[F.col(c).cast("double").alias(c) for c in feats])
    lows = below_min_values(enc.where(F.col(ORIGIN) == "train"), feats)
    return fill_below(enc, lows).select(ORIGIN, KEY, *feats)
