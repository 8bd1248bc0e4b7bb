"""Small hand-worked cases for the cleaning, encoding, statistics and metric operators."""

import math

import pytest
from pyspark.sql import functions as F

from earnwise.functions import parsing
from earnwise.operators import dedupe, encoding, fills, rows, stats
from earnwise.plans import presets
from earnwise.plans.models import patience_stop
from earnwise.schema import ORIGIN
from tests.helpers import people


def _by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_repeated_keys_drop_every_copy(spark):
    df = people(spark, [
        dict(instance=1, wears_glasses=0, profession="a", income=10.0),
        dict(instance=2, wears_glasses=0, profession="b", income=20.0),
        dict(instance=2, wears_glasses=0, profession="b", income=20.0),
        dict(instance=3, wears_glasses=1, profession="a", income=10.0),
        dict(instance=4, wears_glasses=0, profession="c", income=30.0),
        dict(instance=4, wears_glasses=0, profession="c", income=40.0),
    ])
    kept = dedupe.drop_repeated_keys(df)
    assert sorted(r.instance for r in kept.collect()) == [1, 3]
    assert kept.columns == df.columns
    assert dedupe.repeated_rows(dedupe.repeated_keys(df)) == 4
    again = dedupe.drop_repeated_keys(kept)
    assert sorted(r.instance for r in again.collect()) == [1, 3]


def test_distinct_rows_ignore_key_and_glasses(spark):
    df = people(spark, [
        dict(instance=1, wears_glasses=0, profession="a", income=10.0),
        dict(instance=2, wears_glasses=0, profession="b", income=20.0),
        dict(instance=2, wears_glasses=0, profession="b", income=20.0),
        dict(instance=3, wears_glasses=1, profession="a", income=10.0),
        dict(instance=4, wears_glasses=0, profession="c", income=30.0),
        dict(instance=4, wears_glasses=0, profession="c", income=40.0),
    ])
    report = dedupe.duplicate_report(df).first()
    assert (report.rows_before, report.duplicates, report.rows_after) == (6, 2, 4)
    kept = dedupe.distinct_rows(df)
    assert sorted((r.profession, r.income, r.instance) for r in kept.collect()) == [
        ("a", 10.0, 1), ("b", 20.0, 2), ("c", 30.0, 4), ("c", 40.0, 4)
    ]


def _log_target_encoding(spark, column, values):
    train = people(spark, [{column: v, "income": inc} for v, inc in values])
    clean = presets.clean_log_target_rows(train)
    lookup = encoding.Lookup.build(encoding.mean_lookup(clean, [column], "income", null_as_group=True))
    g, _ = encoding.global_mean(clean)
    return clean, lookup, g


def test_gender_log_target(spark):
    values = [("f", 10.0), ("female", 30.0), ("0", 40.0), ("unknown", 60.0), (None, 110.0), ("male", 230.0)]
    clean, lookup, g = _log_target_encoding(spark, "gender", values)
    got = _by_key(lookup.table, "value", "mean_income")
    assert got == {"female": 20.0, "unknownG": 70.0, "male": 230.0}
    assert g == 80.0
    score = presets.clean_log_target_rows(people(spark, [dict(gender="other")]))
    enc = presets.encode_log_target(score, lookup, g).first()
    assert enc.gender == 80.0


def test_hair_log_target_keeps_missing_apart(spark):
    values = [(None, 10.0), ("0", 20.0), ("Unknown", 40.0), ("Red", 90.0)]
    _, lookup, _ = _log_target_encoding(spark, "hair_color", values)
    assert _by_key(lookup.table, "value", "mean_income") == {"__missing__": 10.0, "unknownHC": 30.0, "Red": 90.0}


def test_work_experience_log_target(spark):
    values = [("0", 10.0), ("bad", 20.0), (None, 60.0), ("5", 70.0), ("5.0", 90.0)]
    _, lookup, _ = _log_target_encoding(spark, "work_experience", values)
    assert _by_key(lookup.table, "value", "mean_income") == {"0.0": 30.0, "5.0": 80.0}


def test_gender_holdout(spark):
    train = people(spark, [
        dict(gender=g, income=inc)
        for g, inc in [("f", 10.0), ("female", 30.0), ("0", 40.0), ("unknown", 60.0), (None, 110.0), ("male", 230.0)]
    ])
    score = people(spark, [dict(instance=100, gender=None), dict(instance=101, gender="other")])
    cleaned = presets.clean_holdout(train, score).rows
    feats = presets.feature_table_holdout(cleaned)
    train_enc = {r.gender for r in feats.where(F.col(ORIGIN) == "train").collect()}
    assert train_enc == {10.0, 30.0, 50.0, 230.0, None}
    score_enc = _by_key(feats.where(F.col(ORIGIN) == "score"), "instance", "gender")
    assert score_enc == {100: 50.0, 101: None}


def test_year_fills(spark):
    df = people(spark, [dict(year_of_record=y) for y in (1990, 1990, 2001, None)])
    zero = fills.fill_all_zero(df)
    assert sorted(r.year_of_record for r in zero.collect()) == [0, 1990, 1990, 2001]
    mode = fills.fill_mode(df, ["year_of_record"])
    assert sorted(r.year_of_record for r in mode.collect()) == [1990, 1990, 1990, 2001]
    mean = fills.fill_truncated_mean(df)
    assert sorted(r.year_of_record for r in mean.collect()) == [1990, 1990, 1993, 2001]


def test_mode_tie_takes_smallest(spark):
    df = people(spark, [dict(degree=v) for v in ("b", "b", "a", "a", None, None, None)])
    assert stats.mode_values(df, ["degree"]) == {"degree": "a"}


def test_mode_of_empty_column_is_none(spark):
    df = people(spark, [dict(degree=None), dict(degree=None)])
    assert stats.mode_values(df, ["degree"]) == {"degree": None}
    table = stats.column_mode_table({"t": df}, ["degree"]).first()
    assert table["mode"] is None and table["n"] == 0


def test_mode_source(spark):
    train = people(spark, [dict(satisfaction=v) for v in ("x", "x", "y")])
    score = people(spark, [dict(satisfaction=s, degree=d) for s, d in ((None, "y"), ("y", "y"), (None, None))])
    filled = fills.fill_mode_from(score, train, ["satisfaction"])
    assert sorted(r.satisfaction for r in filled.collect()) == ["x", "x", "y"]
    own = fills.fill_mode(score, ["degree"])
    assert [r.degree for r in own.collect()] == ["y", "y", "y"]


def test_currency_parsing(spark):
    df = people(spark, [dict(extra_income=v) for v in ("12.5 EUR", "1250", "x EUR", "1,250.00 EUR", "12.5EUR", "nan", "")])
    lenient = [r.v for r in df.select(parsing.strip_currency("extra_income").alias("v")).collect()]
    assert lenient == [12.5, 1250.0, None, None, None, None, None]
    cut = [r.v for r in df.select(parsing.suffix_cut_number("extra_income").alias("v")).collect()]
    assert cut[:3] == [12.5, 1.0, None]


def test_strict_suffix_cut_fails_naming_column(spark):
    df = people(spark, [dict(extra_income="x EUR")])
    with pytest.raises(Exception, match="extra_income"):
        df.select(parsing.strict_suffix_cut_number("extra_income", "extra_income")).collect()


def test_to_numeric(spark):
    raw = ["5", "5.0", "6.5", "#NUM!", "bad", "-", "3 years", "1234567890123456789012", " 7 ", None]
    df = people(spark, [dict(work_experience=v) for v in raw])
    got = [r.v for r in df.select(parsing.to_numeric("work_experience").alias("v")).collect()]
    assert got == [5.0, 5.0, 6.5, None, None, None, None, 1.2345678901234568e21, 7.0, None]


def test_correlation_skips_nulls_pairwise(spark):
    pairs = [(1, 2), (2, 1), (3, 7), (None, 9), (8, None)]
    df = spark.createDataFrame([(a, b, 5) for a, b in pairs], "a int, b int, c int")
    got = {(r.col_a, r.col_b): r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert round(got[("a", "b")].corr, 6) == 0.777714
    assert got[("a", "b")].n_pairs == 3 and got[("b", "a")].corr == got[("a", "b")].corr
    assert got[("a", "a")].corr == 1.0
    assert got[("a", "c")].corr is None and got[("c", "c")].corr is None
    assert len(got) == 9


def test_smoothed_target_encoding(spark):
    train = people(spark, [dict(profession=p, income=i) for p, i in (("a", 10.0), ("a", 20.0), ("b", 60.0))])
    score = people(spark, [dict(instance=1, profession="a"), dict(instance=2, profession="b"), dict(instance=3, profession="z")])
    enc = _by_key(encoding.smoothed_target_encode(train, score, ["profession"]), "instance", "profession_enc")
    assert round(enc[1], 6) == 19.034121 and enc[2] == 30.0 and enc[3] == 30.0


def test_frequency_encodings(spark):
    df = people(spark, [dict(gender=g, housing=h) for g, h in (("a", "1"), ("a", "1"), ("a", "2"), (None, "1"))])
    fe = _by_key(encoding.frequency_encode(df, ["gender"]), "instance", "gender_fe_full")
    assert fe == {1: 0.75, 2: 0.75, 3: 0.75, 4: 0.25}
    cond = _by_key(encoding.conditional_frequency_encode(df, [("gender", "housing")]), "instance", "gender_housing")
    assert [round(cond[i], 6) for i in (1, 2, 3, 4)] == [round(2 / 3, 6), round(2 / 3, 6), round(1 / 3, 6), 1.0]


def test_patience_rule():
    assert patience_stop([9, 7, 8, 6, 6.5, 6.4, 5], 2) == (6, 3, True)
    assert patience_stop([5, 4, 3], 2) == (3, 2, False)


def test_number_rows_gap_free_across_buckets(spark):
    keys = [7, 9, 12, -5, 1000, 3, 44, 45, 46, 10**12]
    df = spark.createDataFrame([(k,) for k in keys], "instance long").repartition(3)
    for per_bucket in (2, 3, 100):
        got = {r.instance: r.row_id for r in rows.number_rows(df, rows_per_bucket=per_bucket).collect()}
        assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_split_is_stable_and_near_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "instance")
    a = rows.train_validation_split(df, 42, 0.25)
    b = rows.train_validation_split(df.repartition(7).orderBy(F.rand(3)), 42, 0.25)
    va = {r.instance for r in a.where("part = 'validation'").collect()}
    vb = {r.instance for r in b.where("part = 'validation'").collect()}
    assert va == vb
    assert abs(len(va) / 20000 - 0.25) < 0.01
    other = {r.instance for r in rows.train_validation_split(df, 7, 0.25).where("part = 'validation'").collect()}
    assert other != va


def test_folds_cover_keys_in_thirds(spark):
    df = spark.range(30000).withColumnRenamed("id", "instance")
    counts = {r.fold: r["count"] for r in rows.assign_folds(df).groupBy("fold").count().collect()}
    assert set(counts) == {1, 2, 3}
    assert all(abs(c / 30000 - 1 / 3) < 0.02 for c in counts.values())


def test_sentinels_and_aliases(spark):
    from earnwise.functions.recode import collapse_sentinels, recode_aliases

    df = people(spark, [
        dict(housing="nA", gender="unknown", hair_color="Unknown "),
        dict(housing="NA", gender="f", hair_color="nan"),
        dict(housing=None, gender=" female", hair_color="0"),
    ])
    out = collapse_sentinels(df).collect()
    assert [(r.housing, r.gender, r.hair_color) for r in out] == [
        ("unknownHS", "unknownG", "Unknown "), ("NA", "f", "unknownHC"), (None, " female", "unknownHC")
    ]
    assert [r.gender for r in recode_aliases(df).collect()] == ["unknown", "female", " female"]


def test_impute_mean_rejects_empty_feature(spark):
    df = people(spark, [dict(age=None), dict(age=None)])
    with pytest.raises(ValueError, match="age"):
        fills.impute_mean(df, [df], ["age"])


def test_log_label_and_exponent_round_trip(spark):
    df = people(spark, [dict(income=v) for v in (100.0, 0.0, -5.0, None, 123456.78)])
    got = [r.v for r in df.select(parsing.positive_log("income").alias("v")).collect()]
    assert got[1:4] == [None, None, None]
    assert math.isclose(math.exp(got[0]), 100.0, rel_tol=1e-12) and math.isclose(math.exp(got[4]), 123456.78, rel_tol=1e-12)


def test_log_target_stats_round_trip(spark, small, tmp_path):
    from earnwise.sources.survey import read_pair

    train, score = read_pair(spark, small)
    cleaned = presets.clean_log_target(train, score).rows
    stats_ = presets.fit_log_target_features(cleaned.where(F.col(ORIGIN) == "train"))
    stats_.save(str(tmp_path / "stats"))
    back = presets.LogTargetStats.load(spark, str(tmp_path / "stats"))
    a = presets.feature_table_log_target(cleaned, stats_).toPandas().sort_values(["origin", "instance"])
    b = presets.feature_table_log_target(cleaned, back).toPandas().sort_values(["origin", "instance"])
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))


def test_number_rows_splits_a_hot_key(spark):
    # One key holds a third of the rows; with small buckets it must be split across tasks.
    keys = [5] * 300 + list(range(100, 700))
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "instance long, payload long")
    numbered = rows.number_rows(df, rows_per_bucket=50)
    got = numbered.collect()
    assert sorted(r.row_id for r in got) == list(range(1, 901))
    by_row = sorted((r.row_id, r.instance) for r in got)
    assert [k for _, k in by_row] == sorted(keys)
    # Each task wrote the rows that it had sorted to a file of its own.
    files = numbered.groupBy(F.input_file_name()).count().collect()
    assert len(files) >= 9 and max(r["count"] for r in files) < 200


def test_number_rows_tells_large_keys_and_equal_rows_apart(spark):
    keys = [2**53 + 1, 2**53, 2**53 + 2, None, *[7] * 400]
    got = rows.number_rows(spark.createDataFrame([(k,) for k in keys], "instance long"), rows_per_bucket=30).collect()
    by_number = [r.instance for r in sorted(got, key=lambda r: r.row_id)]
    assert by_number == [*[7] * 400, 2**53, 2**53 + 1, 2**53 + 2, None]
    assert [r.row_id for r in rows.number_rows(spark.createDataFrame([], "instance long")).collect()] == []


def test_lookup_join_without_broadcast_gives_same_rows(spark, small):
    from earnwise.sources.survey import read_pair
    from tests.helpers import same_rows

    train, score = read_pair(spark, small)
    lookup = encoding.Lookup.build(encoding.mean_lookup(train))
    cols = encoding.ENCODED_COLUMNS
    wide = encoding.attach_lookup(score.select("instance", *cols), lookup, cols, True, {"mean_income": "_enc"})
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = encoding.attach_lookup(score.select("instance", *cols), lookup, cols, True, {"mean_income": "_enc"}, 0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        got = shuffled.toPandas()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert same_rows(wide.toPandas(), got) is None


def test_repeat_removal_with_a_hot_key(spark):
    # One instance carries a third of the rows, with varying incomes.
    hot = [dict(instance=1, profession="p", income=float(i % 3)) for i in range(300)]
    rest = [dict(instance=i, profession="q", income=5.0) for i in range(2, 602)]
    df = people(spark, hot + rest)
    kept = dedupe.drop_repeated_keys(df)
    assert kept.count() == 600 and kept.where("instance = 1").count() == 0
    groups = dedupe.distinct_rows(df).where("profession = 'p'").collect()
    assert sorted(r.income for r in groups) == [0.0, 1.0, 2.0] and {r.instance for r in groups} == {1}


def test_column_helpers_name_what_is_missing(spark):
    from earnwise.operators.columns import drop_columns, select_columns

    df = people(spark, [dict(instance=2, income=1.0), dict(instance=1, income=None)])
    assert select_columns(df, ["income", "instance"]).columns == ["income", "instance"]
    assert "wears_glasses" not in drop_columns(df, ["wears_glasses"]).columns
    with pytest.raises(ValueError, match="glases"):
        drop_columns(df, ["glases"])
    assert [r.instance for r in rows.sort_by_key(df).collect()] == [1, 2]
