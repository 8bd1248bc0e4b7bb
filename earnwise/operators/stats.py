"""Column statistics: modes, moments, correlations, profiles, distinct counts and quantiles.

Every statistic is one distributed aggregation over the table; results are small (one row per
column, or per pair of columns) and reshaped with ``stack``/``explode`` inside Spark.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnwise.schema import KEY, LABEL, SCORE_TABLE, TRAIN_TABLE
from earnwise.session import cut_lineage

MODE_COLUMNS = [
    "year_of_record",
    "housing",
    "work_experience",
    "satisfaction",
    "gender",
    "country",
    "profession",
    "degree",
    "hair_color",
    "extra_income",
]


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-null value per column, the smallest value winning ties.

    Text is compared by code point and numbers by value. Values are counted with one aggregation
    over ``(column, value)``, then one pick per column with ``min_by`` over ``(-count, value)``, so
    no task holds all distinct values of a column. Output: column_name, mode (text), n; a column
    with no value is absent.
    """
    types = dict(df.dtypes)
    parts = []
    text = [c for c in columns if types[c] == "string"]
    whole = [c for c in columns if types[c] in ("bigint", "int", "smallint", "tinyint")]
    real = [c for c in columns if c not in text and c not in whole]
    for group, cast_to in ((text, "string"), (whole, "long"), (real, "double")):
        if not group:
            continue
        long = (
            df.select(*[F.col(c).cast(cast_to).alias(c) for c in group])
            .unpivot(ids=[], values=group, variableColumnName="column_name", valueColumnName="value")
            .where(F.col("value").isNotNull())
        )
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        pick = counts.groupBy("column_name").agg(
            F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).cast("string").alias("mode"),
            F.max("n").alias("n"),
        )
        parts.append(pick)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mode_values(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Modes as Python values, typed as their columns; a column with no value maps to None."""
    types = dict(df.dtypes)
    found = {r["column_name"]: r["mode"] for r in column_modes(df, columns).collect()}
    out: dict[str, object] = {}
    for c in columns:
        v = found.get(c)
        if v is not None and types[c] in ("bigint", "int"):
            v = int(v)
        elif v is not None and types[c] == "double":
            v = float(v)
        out[c] = v
    return out


def column_mode_table(tables: dict[str, DataFrame], columns: list[str] = MODE_COLUMNS) -> DataFrame:
    """One row per table and column: table_name, column_name, mode (as text), n."""
    parts = []
    for name, df in tables.items():
        modes = column_modes(df, columns)
        spine = _names(df, columns)
        parts.append(
            # One row per column on both sides: a proven bound, so the modes are broadcast.
            spine.join(F.broadcast(modes), "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                "mode",
                F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
            )
        )
    return _union(parts)


def _names(df: DataFrame, columns: list[str]) -> DataFrame:
    """A frame of the given column names, built inside Spark."""
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STATS_COLUMNS = ["year_of_record", "crime_level", "age", "city_size", "wears_glasses", "height_cm", "income"]


def column_stats(tables: dict[str, DataFrame], columns: list[str] = STATS_COLUMNS) -> DataFrame:
    """Mean, min, max (as double) and non-null count per table and numeric column."""
    parts = []
    for name, df in tables.items():
        aggs = []
        for c in columns:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"{c}__mean"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.count(x).alias(f"{c}__nn")]
        one = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                        F.col(f"{c}__nn").alias("non_null"),
                    )
                    for c in columns
                ]
            )
        )
        parts.append(one.select(F.lit(name).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    return _union(parts)


def means(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Mean of each column, 0 where it has no value."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: 0.0 if row[c] is None else float(row[c]) for c in columns}


def correlation_matrix(df: DataFrame, variables: list[str], centres: dict[str, float] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of ``variables``, nulls skipped pair by pair.

    Each row becomes a vector of its centred values, of marks for the values that it holds, and of the
    squares. The products of these vectors, summed over all rows in one pass, hold the moments of every pair on
    the rows that have both values. Values are centred so that the sums do not lose precision: on ``centres``,
    which should be near the means, or else on the means themselves, which takes another pass. ``corr`` is
    null when fewer than two rows hold both values or either is constant on them.
    """
    k = len(variables)
    if centres is None:
        centres = means(df, variables)
    gaps = [F.col(v).cast("double") - F.lit(centres[v]) for v in variables]
    columns = [
        *[F.coalesce(d, F.lit(0.0)) for d in gaps], *[d.isNotNull().cast("double") for d in gaps], *[F.coalesce(d * d, F.lit(0.0)) for d in gaps]
    ]
    named = df.select(*[c.alias(f"v{i}") for i, c in enumerate(columns)])
    vectors = VectorAssembler(inputCols=named.columns, outputCol="vector", handleInvalid="keep").transform(named).select("vector")
    # The matrix has three rows and columns for each variable, however many rows the table has.
    sums = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), 0, 3 * k).computeGramianMatrix().toArray()
    rows = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            n, si, sj = sums[k + i, k + j], sums[i, k + j], sums[j, k + i]
            if not n:
                continue
            qii, qjj = sums[2 * k + i, k + j], sums[2 * k + j, k + i]
            sxx, syy, sxy = qii - si * si / n, qjj - sj * sj / n, sums[i, j] - si * sj / n
            varied = n >= 2 and sxx > 1e-12 * qii and syy > 1e-12 * qjj
            corr = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy))) if varied and i != j else 1.0
            rows.append((a, b, float(corr) if varied else None, int(n)))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double, n_pairs bigint")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type name, 1-based position, non-null count and row count of every column of each table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)])
        types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("data_type"),
                        F.lit(i + 1).cast("int").alias("position"),
                        F.col(f"__nn_{i}").alias("non_null"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(
            one.select(F.lit(name).alias("table_name"), rows.alias("r"), F.col("__rows").alias("row_count")).select(
                "table_name", "r.*", "row_count"
            )
        )
    return _union(parts)


# Relative standard deviation asked of the distinct-count sketch; well inside a 5% allowance.
DISTINCT_RSD = 0.01
# Columns whose estimate is at or below this are counted exactly.
EXACT_DISTINCT_BELOW = 1000


def approx_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Approximate distinct non-null values per column, exact for low-cardinality columns.

    The table is unpivoted to ``(column_name, value)`` text and one HyperLogLog++ sketch is kept per
    column name, so a task holds one sketch per column rather than one aggregate with a sketch for
    every column. Columns whose estimate is small are then counted exactly; that pass is cheap
    because partial aggregation leaves only a few distinct values per task.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        # A constant pseudo-column counts the rows in the same pass as the sketches.
        est = cut_lineage(
            _text_values(df.withColumn("__rows", F.lit("")), cols + ["__rows"])
            .groupBy("column_name")
            .agg(F.approx_count_distinct("value", DISTINCT_RSD).alias("est"), F.count(F.lit(1)).alias("n")),
            "distinct",
        )
        found = est.collect()
        rows = next((r["n"] for r in found if r["column_name"] == "__rows"), 0)
        small = [r["column_name"] for r in found if r["column_name"] != "__rows" and r["est"] <= EXACT_DISTINCT_BELOW]
        exact = (
            _text_values(df.select(*small), small).groupBy("column_name").agg(F.count_distinct("value").alias("exact"))
            if small
            else None
        )
        # Both per-column tables hold one row per column, a proven bound, so they are broadcast.
        out = _names(df, cols).join(F.broadcast(est.drop("n")), "column_name", "left")
        if exact is not None:
            out = out.join(F.broadcast(exact), "column_name", "left")
        else:
            out = out.withColumn("exact", F.lit(None).cast("long"))
        parts.append(
            out.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce("exact", "est", F.lit(0)).cast("long").alias("approx_distinct"),
                F.lit(rows).cast("long").alias("rows"),
            )
        )
    return _union(parts)


def _text_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null ``(column_name, value)`` pairs of the given columns, values as text."""
    return (
        df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        .unpivot(ids=[], values=cols, variableColumnName="column_name", valueColumnName="value")
        .where(F.col("value").isNotNull())
    )


QUANTILE_COLUMNS = ["income", "year_of_record", "crime_level", "age", "city_size", "height_cm"]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_quantiles(df: DataFrame, columns: list[str] = QUANTILE_COLUMNS, probs: list[float] = DECILES) -> DataFrame:
    """Approximate quantiles of each column (nulls ignored): column_name, q, value.

    One ``percentile_approx`` aggregation per column in a single pass; each value is one present in
    the data and its rank is within ``n / QUANTILE_ACCURACY`` of ``q * n``.
    """
    one = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), probs, QUANTILE_ACCURACY).alias(c)
            for c in columns
        ]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
                for c in columns
                for i, q in enumerate(probs)
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*").where(F.col("value").isNotNull())


def select_by_type(df: DataFrame, exclude: list[str] = (KEY, LABEL, "received_at")) -> DataFrame:
    """Each remaining column as numeric (integer or floating) or text, with its 1-based position."""
    rows = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.NumericType):
            kind = "numeric"
        elif isinstance(f.dataType, T.StringType):
            kind = "text"
        else:
            continue
        rows.append((f.name, kind, len(rows) + 1))
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string, position int")


def table_pair(train: DataFrame, score: DataFrame) -> dict[str, DataFrame]:
    return {TRAIN_TABLE: train, SCORE_TABLE: score}
