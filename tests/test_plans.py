"""Plan shape: no Python in the hot path, filters and columns reach the scan, small lookups broadcast."""

from earnwise.operators import encoding
from earnwise.plans import batch, presets
from earnwise.schema import SURVEY_SCHEMA, TRAIN_TABLE
from earnwise.sources.survey import read_train, table_path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_encodings_run_without_python(spark, small):
    for job in (batch.target_encode_apply_job, batch.encode_both_tables_job, presets.clean_log_target_job,
                presets.feature_table_holdout_job, batch.correlation_matrix_job, batch.number_rows_job):
        plan = _plan(job(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    df = read_train(spark, small).where("income > 0").select("instance", "income")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(income), GreaterThan(income,0.0)]" in plan
    assert "ReadSchema: struct<instance:bigint,income:double>" in plan


def test_group_mean_is_one_aggregation(spark, small):
    stored = spark.read.schema(SURVEY_SCHEMA).parquet(table_path(small, TRAIN_TABLE))
    plan = _plan(encoding.group_mean(stored))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" not in plan


def test_aggregations_combine_before_the_shuffle(spark, small):
    from earnwise.operators import dedupe

    stored = spark.read.schema(SURVEY_SCHEMA).parquet(table_path(small, TRAIN_TABLE))
    for df in (encoding.group_mean(stored), dedupe.distinct_rows(stored)):
        plan = _plan(df)
        assert "partial_" in plan, plan
        assert "Window" not in plan


def test_rows_stay_in_place_when_repeated_keys_are_dropped(spark, small):
    from earnwise.operators import dedupe

    plan = _plan(dedupe.drop_repeated_keys(read_train(spark, small)))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "Exchange hashpartitioning" not in plan and "Aggregate" not in plan and "Window" not in plan


def test_broadcast_only_within_the_measured_bound(spark):
    from earnwise.operators.joins import LookupSize, maybe_broadcast, measure_lookups

    lookup = spark.createDataFrame(
        [("a", "x" * 10, 1.0), ("a", "y", 2.0), ("b", "z", 3.0)], "column_name string, value string, mean_income double"
    )
    sizes = measure_lookups(lookup, "column_name", "value")
    assert sizes["a"].rows == 2 and sizes["a"].bytes == 11 + 2 * 48
    small, big = maybe_broadcast(lookup, sizes["a"], 1000), maybe_broadcast(lookup, LookupSize(10**9, 10**12), 1000)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()
