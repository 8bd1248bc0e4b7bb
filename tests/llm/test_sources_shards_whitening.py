"""Source divergence against SQL, exact and uniform shuffles, and whitening against an eigenvalue solver."""

import os

import numpy as np
import pytest

from earnwise.llm import divergence, shards, whitening
from tests.helpers import duck, same_rows

SCHEMA = "doc_id long, text string, lang string, source string, shard string, part int, value int, rank int"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and long texts, with columns named like those of the results."""
    texts = [None, "", " \n1", "Éa ab AB aB", "Éa ab AB aB", "w " * 200_000 + "x" * 100_000, "ab"]
    rows = [(i, t, None if i % 3 == 0 else "en", ["web", None, "a"][i % 3], "s", i, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[0]], SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_divergence_equals_sql(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    expected = duck(folder).execute(divergence.SOURCE_DIVERGENCE_SQL).df()
    assert same_rows(divergence.document_sources(spark, folder).toPandas(), expected) is None


def test_source_divergence_of_odd_rows(spark, odd):
    found = divergence.source_divergence(odd, least=1).collect()
    pairs = {(r["lang"], r["source"], r["item"]) for r in found if r["part"] == "pair"}
    assert pairs == {("en", "", "a"), ("en", "a", "")}
    assert all(r["value"] > 0 for r in found if r["part"] == "term")
    assert divergence.source_divergence(odd, least=100).filter("value <> 0").isEmpty()
    assert divergence.source_divergence(odd.limit(0)).isEmpty()


def test_distances_do_not_depend_on_blocks(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    whole = divergence.source_divergence(docs).toPandas()
    monkeypatch.setattr(divergence, "CELLS", 500)
    monkeypatch.setattr(divergence, "HELD", 50)
    assert same_rows(divergence.source_divergence(docs).toPandas(), whole) is None


def test_shards_have_exact_sizes_and_gapless_slots(spark, odd):
    many = spark.range(1000, numPartitions=7).selectExpr("id", "if(id % 5 = 0, null, repeat('x', int(id))) AS text")
    for docs, n in ((many, 1000), (odd, 9), (odd.limit(0), 0)):
        placed = shards.shuffle_into_shards(docs, shards=4).toPandas()
        by = placed.groupby("shard")["slot"]
        assert len(placed) == n and (n == 0 or by.size().max() - by.size().min() <= 1)
        assert all(sorted(slots) == list(range(len(slots))) for _, slots in by)
        assert set(placed.columns) == {*docs.columns, "shard", "slot"}
    placed = shards.shuffle_into_shards(many, shards=4)
    assert placed.select("id", "text").exceptAll(many).isEmpty()
    # Neighbours end up far apart: places before and after are not correlated.
    rows = placed.orderBy("shard", "slot").toPandas()
    assert abs(np.corrcoef(rows["id"], np.arange(1000))[0, 1]) < 0.15


def test_blocks_of_a_shard_join_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 100)
    docs = spark.range(500).selectExpr("id", "repeat('x', 50) AS text")
    placed = shards.shuffle_into_shards(docs, shards=3).toPandas()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])


def test_numbers_dealt_to_shards_are_hypergeometric(monkeypatch):
    counts, sizes = np.array([3, 5, 0, 2]), np.array([4, 3, 3])
    tables = np.array([[shards.rows_to_shards(counts, sizes, i, seed) for i in range(4)] for seed in range(4000)])
    assert (tables.sum(axis=2) == counts).all() and (tables.sum(axis=1) == sizes).all()
    assert np.abs(tables.mean(axis=0) - np.outer(counts, sizes) / 10).max() < 0.08
    # The variance of drawing 5 of 10 rows, 4 of them good.
    assert abs(tables[:, 1, 0].var() - 5 * 0.4 * 0.6 * 5 / 9) < 0.06
    # Numbers too large for numpy follow the same law.
    monkeypatch.setattr(shards, "NUMPY_LIMIT", 0)
    draws = [shards.hypergeometric(np.random.default_rng(i), 400, 600, 300) for i in range(4000)]
    assert abs(np.mean(draws) - 120) < 0.6 and abs(np.std(draws) - 7.1) < 0.4
    assert shards.hypergeometric(np.random.default_rng(1), 3, 0, 2) == 2


def frame(spark, rows):
    return spark.createDataFrame([([float(x) for x in r],) for r in rows], "vector array<double>")


def test_whitening_equals_an_eigenvalue_solver(spark):
    random = np.random.default_rng(3)
    rows = random.standard_normal((400, 6)) @ random.standard_normal((6, 6)) * [1, 1, 1, 1, 100, 0.01] + 1e6
    fit = whitening.fit_whitening(frame(spark, rows).repartition(20), components=4)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(fit.eigenvalues, values[::-1][:4], rtol=1e-6) and np.isclose(fit.trace, values.sum())
    assert np.allclose(np.abs(np.sum(fit.components * vectors[:, ::-1][:, :4], axis=0)), 1)
    assert fit.identity_error < 1e-9
    assert np.allclose(np.cov(fit.apply(rows).T, bias=True), np.eye(4), atol=1e-8)


def test_whitening_leaves_out_directions_without_spread(spark):
    random = np.random.default_rng(4)
    rows = random.standard_normal((300, 3)) * [1e-3, 1, 1e3]
    fit = whitening.fit_whitening(frame(spark, np.c_[rows, rows[:, 0] + rows[:, 1], np.full(300, 7.0)]))
    assert len(fit.eigenvalues) == 3 and fit.identity_error < 1e-6
    assert whitening.fit_whitening(frame(spark, [[1, 2], [1, 2]])) is None
    assert whitening.fit_whitening(frame(spark, [[1, 2]]).limit(0)) is None


def test_whitened_embeddings_of_odd_tables(spark, tmp_path):
    vectors = [None, [1.0, None], [float("nan"), 1.0], [0.5, 1.0], [0.5, 1.0], [0.25, -1.0], [3.0, 0.0]]
    spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert sorted(found["vec_id"]) == [3, 3, 4, 4, 5, 5, 6, 6] and (found["n"] == 3).all()
    x = {3: (32, 64), 4: (32, 64), 5: (16, -64), 6: (192, 0)}
    assert all(d == (3 * x[i][0] - 240) ** 2 + (3 * x[i][1]) ** 2 for i, d in zip(found["vec_id"], found["deviation"]))
    # Beyond 64 bits there is no number to return.
    assert whitening.squared_deviations(np.array([[5, 1], [10**9, 1]]), 10**9, [5 * 10**9, 10**9]) == [0, None]
