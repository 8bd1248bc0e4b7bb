"""Archives, URL rules, chats and vector search, on small rows made up for the tests."""

import gzip
import io
import math
from collections import Counter

import numpy as np

from earnwise.llm import chats, urls, vectors, warc


def test_archives_give_pages_back(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://b/\r\nx", ""), (4, "http://c/", "<p>é</p>"), (4, "http://c/", "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    found = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode()) for r in rows)
    assert found == [
        ("<urn:page:1>", "revisit", "<urn:page:4>", None),
        ("<urn:page:2>", "revisit", "<urn:page:3>", None),
        ("<urn:page:3>", "response", None, b""),
        ("<urn:page:4>", "response", None, "<p>é</p>"),
        ("<urn:page:4>", "response", None, "<p>é</p>"),
    ]
    headers = warc.read_archives(spark, str(tmp_path / "a"), payloads=False).filter("record_type = 'revisit'")
    assert headers.count() == 2 and headers.filter("payload is not null").count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_archives_of_other_writers_are_read():
    records = [warc.record_bytes({"record_type": t, "record_id": f"<{i}>", "payload": b"x" * 99_999}) for i, t in enumerate(("response", "resource"))]
    plain = b"".join(map(gzip.decompress, records))
    for data in (b"".join(records), plain, b"".join(gzip.compress(gzip.decompress(r)) for r in records)):
        for wanted in ({}, {"record_type": {"resource"}}):
            rows = list(warc.read_records(io.BytesIO(data), wanted, True))
            assert [r[1] for r in rows] == (["<0>", "<1>"] if not wanted else ["<1>"])
            assert all(len(r[-1]) == 99_999 for r in rows)


def test_longest_rule_decides_and_others_are_scored(spark):
    rows = [
        ("http://A.example.NET/en/x?q=/fr/", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, None),
        ("http://b.org/fr/1#t", "b.org", "/fr/1", "org/fr/", "allow"),
        ("http://net", "net", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    frame = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id long, url string, host string")
    for row in urls.filter_urls(frame).collect():
        _, host, path, rule, verdict = rows[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ([verdict] if verdict else ["allow", "block"])
    assert urls.filter_urls(frame.limit(0)).count() == 0


def test_model_tells_accepted_from_rejected_urls(spark):
    known = [(i, f"http://shop{i}.{'net/deals' if i % 2 else 'org/fr/lesson'}/{i}") for i in range(400)]
    asked = [(1000, "http://school.com/fr/lesson/7"), (1001, "http://best.com/deals/9")]
    verdicts = {r["page_id"]: r["verdict"] for r in urls.filter_urls(spark.createDataFrame(known + asked, "page_id long, url string")).collect()}
    assert (verdicts[1000], verdicts[1001]) == ("allow", "block")


def test_events_fold_into_final_messages_and_any_text_is_read_back(spark):
    # Made-up turns that look like control strings.
    tricky = r"\l<turn user>\b </turn>" + "\n>"
    log = [
        (1, 0, 1, "delta", "user", "wrong"), (1, 0, 2, "edit", "user", tricky), (1, 0, 3, "delta", None, "!"),
        (1, 1, 4, "delta", "assistant", "draft"), (1, 1, 5, "regenerate", None, None), (1, 1, 6, "delta", None, "</turn>\n"), (1, 1, 7, "delta", None, None),
        (2, None, 1, "delta", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, event string, role string, text string")
    made = chats.render_chats(chats.fold_messages(events))
    rows = {r["conv_id"]: r for r in made.select("conv_id", chats.read_turns(chats.formatted()).alias("turns"), chats.trained_text().alias("said")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", tricky + "!"), ("assistant", "</turn>\n")]
    assert rows[1]["said"] == "</turn>\n" and [tuple(t) for t in rows[2]["turns"]] == [("", "")]
    assert chats.chat_digests(events.limit(0)).count() == 0


def test_vector_search_equals_brute_force(spark, monkeypatch):
    r = np.random.default_rng(2)
    values = r.integers(-9, 9, (700, 7))
    values[100:160] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(2000, None), (None, [1] * 7), (2001, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vectors.top_matches(frame, frame["vec_id"] % 100 == 0, top=5).toPandas()
    for query in range(0, 700, 100):
        scores = sorted((-int(v @ values[query]), i) for i, v in enumerate(values) if i != query)[:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(zip(-own["score"], own["vec_id"], strict=True)) == scores
    assert vectors.top_matches(frame.limit(0), frame["vec_id"] == 0).count() == 0


def test_broken_components_leave_no_vector(spark):
    frame = spark.createDataFrame([([0.5, -0.0001],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,)], "v array<float>")
    assert [r[0] for r in frame.select(vectors.whole_numbers("v")).collect()] == [[512, -1], None, None, None, None]


def test_url_scores_equal_a_plain_model(spark, monkeypatch):
    # Most n-grams are too rare to be broadcast here, so both ways to meet the model are taken.
    monkeypatch.setattr(urls, "BROADCAST_GRAMS", 20)
    known = [("http://a.net/x1", True), ("http://a.net/x2", True), ("http://b.com/ads?9", False), ("http://b.com/ads?8", False), ("ü", False)]
    grams = lambda url: [url[end - n : end] for end in range(1, len(url) + 1) for n in range(1, min(end, urls.ORDER) + 1)]
    counts = {side: Counter(g for url, accepted in known if accepted == side for g in grams(url)) for side in (True, False)}
    model = set(counts[True]) | set(counts[False])
    letters = sum(len(g) == 1 for g in model)

    def ratio(gram):
        of = {side: sum(n for g, n in counts[side].items() if g[:-1] == gram[:-1]) for side in counts}
        yes, no = ((counts[side][gram] + urls.SMOOTHING) / (of[side] + urls.SMOOTHING * letters) for side in (True, False))
        return math.log(yes / no)

    asked = ["http://a.net/ads", "http://b.com/x", "ftp://ü"]
    table = urls.learn_ratio(spark.createDataFrame(known, "url string, accepted boolean"))
    scores = urls.score_urls(spark.createDataFrame([*enumerate(asked)], "id long, url string"), table)
    found = {r["id"]: r["score"] for r in scores.collect()}
    for i, url in enumerate(asked):
        shifts = [ratio(g) - (ratio(g[1:]) if len(g) > 1 else 0) for g in grams(url) if g in model]
        assert math.isclose(found[i], sum(shifts) / len(url), abs_tol=1e-9)


def test_archive_addresses_of_spark_connectors():
    assert warc.store_address("s3a://bucket/a/s3a://b") == "s3://bucket/a/s3a://b"
    assert warc.store_address("s3n://bucket/a") == "s3://bucket/a"
    assert all(warc.store_address(p) == p for p in ("/tmp/a", "file:///tmp/a", "hdfs://host/a", "s3://bucket/a"))
