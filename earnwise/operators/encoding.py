"""Category encodings: mean income per value (target encoding), smoothed means and frequencies.

All eight category columns are handled in one pass: the rows are unpivoted to
``(column_name, value, label)`` and aggregated once, with partial aggregation before the shuffle,
so a value that holds a large share of the rows (one country holds a tenth of them) collapses to
one partial row per task. The lookups are then joined back, broadcast when their measured size
allows it (see :mod:`earnwise.operators.joins`).

Doing the mean with a window partitioned by the category would put every row of a hot value into
one task; aggregating first and joining avoids that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwise.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    LookupSize,
    key_match,
    maybe_broadcast,
    measure_lookups,
    within_budget,
)
from earnwise.schema import ENCODED_COLUMNS, KEY, LABEL, ORIGIN
from earnwise.session import cut_lineage


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, column): ``keep`` columns, ``column_name`` and ``value`` as text."""
    return df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ids=keep, values=columns, variableColumnName="column_name", valueColumnName="value"
    )


def mean_lookup(
    train: DataFrame,
    columns: list[str] = ENCODED_COLUMNS,
    label: str = LABEL,
    null_as_group: bool = True,
    count_all: bool = False,
) -> DataFrame:
    """Mean label and row count per (column_name, value) over rows whose label is present.

    With ``null_as_group`` a null value is a group of its own; otherwise nulls form no group. With
    ``count_all`` values without any label are listed too, and ``rows`` counts all rows of a value.
    """
    labelled = train if count_all else train.where(F.col(label).isNotNull())
    long = unpivot_values(labelled, columns, [label])
    if not null_as_group:
        long = long.where(F.col("value").isNotNull())
    counts = [F.count(label).alias("n"), *([F.count(F.lit(1)).alias("rows")] if count_all else [])]
    return long.groupBy("column_name", "value").agg(F.avg(label).alias("mean_income"), *counts)


def global_mean(train: DataFrame, label: str = LABEL) -> tuple[float | None, int]:
    """Mean and count of the present labels: one aggregate row."""
    row = train.agg(F.avg(label).alias("m"), F.count(label).alias("n")).first()
    return (None if row["m"] is None else float(row["m"])), int(row["n"])


@dataclass
class Lookup:
    """A materialised lookup of ``(column_name, value, mean_income, n)`` with its measured size."""

    table: DataFrame
    sizes: dict[str, LookupSize]

    @classmethod
    def build(cls, table: DataFrame) -> "Lookup":
        table = cut_lineage(table, "lookup")
        return cls(table, measure_lookups(table, "column_name", "value"))

    def totals(self, column: str) -> tuple[float | None, int]:
        """Mean label and row count over all labelled rows, read from one column's groups.

        Valid for a lookup built with null as its own group, where every labelled row is in
        exactly one group of each column; it replaces a pass over the rows by one over the lookup.
        """
        row = (
            self.table.where(F.col("column_name") == F.lit(column))
            .agg(F.sum(F.col("mean_income") * F.col("n")).alias("s"), F.sum("n").alias("n"))
            .first()
        )
        n = int(row["n"] or 0)
        return (float(row["s"]) / n if n else None), n

    def encoded_moments(self, unseen: float) -> dict[str, tuple[float, float]]:
        """Mean and population deviation that each column has once its values are encoded, where values
        without a label get ``unseen``. The lookup must count all rows; none of them is read again."""
        gap = F.coalesce("mean_income", F.lit(unseen)) - F.lit(unseen)
        rows = self.table.groupBy("column_name").agg(
            F.sum("rows").alias("n"), F.sum(gap * F.col("rows")).alias("s"), F.sum(gap * gap * F.col("rows")).alias("q"),
            (F.min(gap) == F.max(gap)).alias("constant"),
        )
        found = {}
        for r in rows.collect():
            shift = r["s"] / r["n"]
            spread = 0.0 if r["constant"] else max(r["q"] / r["n"] - shift * shift, 0.0)
            found[r["column_name"]] = (unseen + shift, math.sqrt(spread))
        return found

    def for_column(self, column: str, broadcast: bool = False) -> DataFrame:
        part = self.table.where(F.col("column_name") == F.lit(column)).drop("column_name")
        return F.broadcast(part) if broadcast else part


def attach_lookup(
    df: DataFrame,
    lookup: Lookup,
    columns: list[str],
    null_matches: bool,
    fields: dict[str, str],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join each column's lookup; ``fields`` maps a lookup field to an output suffix.

    For column ``c`` and ``{"mean_income": "_enc"}`` the row gains ``c_enc``. Unmatched rows get null.
    All lookups that are broadcast share ``broadcast_bytes``, since an executor holds them at once.
    """
    out = df
    small = within_budget({c: lookup.sizes.get(c, LookupSize(0, 0)) for c in columns}, broadcast_bytes)
    for c in columns:
        part = lookup.for_column(c, c in small)
        v = f"__lk_value_{c}"
        renamed = part.select(
            F.col("value").alias(v), *[F.col(f).alias(f"{c}{sfx}") for f, sfx in fields.items()]
        )
        out = out.join(renamed, key_match(out[c].cast("string"), renamed[v], null_matches), "left").drop(v)
    return out


def group_mean(train: DataFrame, columns: list[str] = ENCODED_COLUMNS, label: str = LABEL) -> DataFrame:
    """Mean label and count per non-null value of each category column, all in one result."""
    return mean_lookup(train, columns, label, null_as_group=False).select(
        "column_name", "value", "mean_income", "n"
    )


def target_encode_train(
    train: DataFrame, columns: list[str] = ENCODED_COLUMNS, label: str = LABEL
) -> DataFrame:
    """Each category of each train row replaced by its group's mean label, own row included.

    Null is a group of its own, matched only by null; a group without any labelled row encodes to
    null. Output: instance, ``<column>_enc`` for each column, and the label.
    """
    lookup = Lookup.build(mean_lookup(train, columns, label, null_as_group=True))
    enc = attach_lookup(train.select(KEY, label, *columns), lookup, columns, True, {"mean_income": "_enc"})
    return enc.select(KEY, *[f"{c}_enc" for c in columns], label)


def target_encode_apply(
    train: DataFrame,
    score: DataFrame,
    columns: list[str] = ENCODED_COLUMNS,
    label: str = LABEL,
) -> DataFrame:
    """Encode score rows with train group means; a value without labelled train rows takes the
    global train mean. ``n_unseen`` counts the values of a row that fell back."""
    lookup = Lookup.build(mean_lookup(train, columns, label, null_as_group=True))
    g, _ = lookup.totals(columns[0])
    enc = attach_lookup(score.select(KEY, *columns), lookup, columns, True, {"mean_income": "_enc"})
    unseen = sum((F.col(f"{c}_enc").isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    return enc.select(
        KEY,
        *[F.coalesce(F.col(f"{c}_enc"), F.lit(g).cast("double")).alias(f"{c}_enc") for c in columns],
        unseen.alias("n_unseen"),
    )


def encode_both_tables(
    train: DataFrame,
    score: DataFrame,
    columns: list[str] = ENCODED_COLUMNS,
    label: str = LABEL,
) -> DataFrame:
    """Train rows encoded in sample, score rows with the global-mean fall back, in one frame.

    One lookup, fitted once on train, serves both tables; the two encodings are stacked with an
    ``origin`` column.
    """
    lookup = Lookup.build(mean_lookup(train, columns, label, null_as_group=True))
    g, _ = lookup.totals(columns[0])
    both = train.select(F.lit("train").alias(ORIGIN), KEY, *columns).unionByName(
        score.select(F.lit("score").alias(ORIGIN), KEY, *columns)
    )
    enc = attach_lookup(both, lookup, columns, True, {"mean_income": "_enc"})
    return enc.select(
        ORIGIN,
        KEY,
        *[
            F.when(F.col(ORIGIN) == "score", F.coalesce(F.col(f"{c}_enc"), F.lit(g).cast("double")))
            .otherwise(F.col(f"{c}_enc"))
            .alias(f"{c}_enc")
            for c in columns
        ],
    )


def sigmoid_weight(n: Column, min_samples_leaf: float = 1.0, smoothing: float = 1.0) -> Column:
    """Weight of a group's own mean: ``1 / (1 + exp(-(n - k) / f))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(min_samples_leaf)) / F.lit(smoothing)))


def smoothed_target_encode(
    train: DataFrame,
    score: DataFrame,
    columns: list[str] = ENCODED_COLUMNS,
    label: str = LABEL,
    min_samples_leaf: float = 1.0,
    smoothing: float = 1.0,
    null_text: str = "missing",
) -> DataFrame:
    """Blend each value's mean with the global mean by a sigmoid weight of its count.

    Nulls first become ``null_text``. A value seen once, or never, gets the global mean.
    """
    def filled(df: DataFrame) -> DataFrame:
        return df.select(
            KEY, label, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)).alias(c) for c in columns]
        )

    # Nulls are filled, so every labelled row is in one group per column and the lookup gives the
    # global mean without another pass over the rows.
    stats = Lookup.build(mean_lookup(filled(train), columns, label, null_as_group=False))
    g, _ = stats.totals(columns[0])
    gl = F.lit(g).cast("double")
    w = sigmoid_weight(F.col("n"), min_samples_leaf, smoothing)
    blended = stats.table.select(
        "column_name",
        "value",
        F.when(F.col("n") <= F.lit(1), gl)
        .otherwise(w * F.col("mean_income") + (F.lit(1.0) - w) * gl)
        .alias("mean_income"),
    )
    lookup = Lookup.build(blended)
    enc = attach_lookup(filled(score), lookup, columns, False, {"mean_income": "_enc"})
    return enc.select(KEY, *[F.coalesce(F.col(f"{c}_enc"), gl).alias(f"{c}_enc") for c in columns])


def count_lookup(df: DataFrame, columns: list[str]) -> DataFrame:
    """Row count per (column_name, value), null counting as a value."""
    return unpivot_values(df, columns, []).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


FREQUENCY_COLUMNS = ["gender", "housing", "degree", "satisfaction", "hair_color"]


def frequency_encode(train: DataFrame, columns: list[str] = FREQUENCY_COLUMNS) -> DataFrame:
    """Share of train rows holding the same value, null counting as a value: ``<column>_fe_full``.

    The row total is the sum of one column's counts (null is a value, so every row is counted),
    read from the materialised counts rather than from another pass over the rows.
    """
    counts = Lookup.build(count_lookup(train, columns))
    total = counts.table.where(F.col("column_name") == F.lit(columns[0])).agg(F.sum("n")).first()[0] or 0
    shares = Lookup(counts.table.withColumn("share", F.col("n") / F.lit(float(total))), counts.sizes)
    enc = attach_lookup(train.select(KEY, *columns), shares, columns, True, {"share": "_fe_full"})
    return enc.select(KEY, *[f"{c}_fe_full" for c in columns])


CONDITIONAL_PAIRS = [("gender", "housing"), ("degree", "satisfaction"), ("hair_color", "gender")]


def conditional_frequency_encode(
    train: DataFrame, pairs: list[tuple[str, str]] = CONDITIONAL_PAIRS
) -> DataFrame:
    """P(second value | first value) per row, for each pair: ``<first>_<second>``.

    The pair counts are grouped on both columns (not on a text join of them, which could collide),
    null equal to null.
    """
    out = train.select(KEY, *sorted({c for p in pairs for c in p}))
    for a, b in pairs:
        name = f"{a}_{b}"
        firsts = train.groupBy(a).agg(F.count(F.lit(1)).alias("__na"))
        both = train.groupBy(a, b).agg(F.count(F.lit(1)).alias("__nab"))
        ratio = both.join(firsts, both[a].eqNullSafe(firsts[a]), "inner").select(
            both[a].alias("__a"), both[b].alias("__b"), (F.col("__nab") / F.col("__na")).alias(name)
        )
        ratio = cut_lineage(ratio)
        size = measure_lookups(ratio.select(F.lit(name).alias("g"), F.concat_ws("|", "__a", "__b").alias("t")), "g", "t")
        ratio = maybe_broadcast(ratio, size.get(name))
        out = out.join(
            ratio, out[a].eqNullSafe(ratio["__a"]) & out[b].eqNullSafe(ratio["__b"]), "left"
        ).drop("__a", "__b")
    return out.select(KEY, *[f"{a}_{b}" for a, b in pairs])


GROUP_MEAN_SQL = """
SELECT column_name, value, avg(income) AS mean_income, count(*) AS n
FROM (
  UNPIVOT (SELECT income, profession, country, degree, gender, housing, work_experience,
                  satisfaction, hair_color FROM income_train WHERE income IS NOT NULL)
  ON profession, country, degree, gender, housing, work_experience, satisfaction, hair_color
  INTO NAME column_name VALUE value
)
GROUP BY column_name, value
"""
