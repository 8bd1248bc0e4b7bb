"""Laws: fills and dedupes are idempotent, encodings keep rows, parsing agrees with brute force."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earnwise.functions import parsing
from earnwise.functions.recode import collapse_sentinels, recode_aliases
from earnwise.operators import dedupe, encoding, fills
from earnwise.sources.survey import read_pair, tagged_union
from tests.helpers import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    return read_pair(spark, os.path.join(data_dir, request.param))


def _twice_equals_once(op, df):
    once = op(df)
    return same_rows(op(once).toPandas(), once.toPandas())


def test_fills_and_recodes_are_idempotent(tables):
    train, score = tables
    both = tagged_union(train, score)
    for op in (fills.fill_all_zero, fills.fill_constant, collapse_sentinels, recode_aliases):
        assert _twice_equals_once(op, both) is None, op.__name__


def test_dedupes_are_idempotent(tables):
    train, _ = tables
    assert _twice_equals_once(dedupe.drop_repeated_keys, train) is None
    once = dedupe.distinct_rows(train)
    again = dedupe.distinct_rows(once.withColumn("wears_glasses", F.lit(0)))
    assert same_rows(again.toPandas(), once.toPandas()) is None


def test_encodings_keep_rows(tables):
    train, score = tables
    assert encoding.target_encode_train(train).count() == train.count()
    assert encoding.target_encode_apply(train, score).count() == score.count()
    assert encoding.frequency_encode(train).count() == train.count()


def _brute_number(text):
    # The rule, written plainly in Python: optional sign, digits with at most one point, optional exponent.
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- xa", max_size=7), min_size=20, max_size=80))
def test_lenient_number_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parsing.lenient_number("t").alias("v")).collect()]
    assert got == [_brute_number(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="12.5 EURx,", max_size=9), min_size=20, max_size=80))
def test_currency_strip_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.s, r.v) for r in df.select(
        parsing.strip_currency_text("t").alias("s"), parsing.strip_currency("t").alias("v")
    ).collect()]
    want = [(t.replace(" EUR", ""), _brute_number(t.replace(" EUR", ""))) for t in texts]
    assert got == want
