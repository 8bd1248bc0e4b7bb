"""Text operators against brute force, on small documents made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earnwise.llm import bpe, languages, neardups, packing, quality, repeats

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, kept string"


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abdefgiklmnorstu") for _ in range(r.randint(2, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, tiny, long and repeated texts, with columns named like those of the operators."""
    long = " ".join(prose(1, 30_000))
    texts = [None, "", " \n\t", "a", "¡! 123", "Hello world.", long, " ".join(prose(2, 80)), " ".join(prose(2, 80)), "字" * 500]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "web", None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[0]], SCHEMA)


def test_every_operator_takes_odd_rows_and_empty_tables(docs):
    for run in (
        lambda d: bpe.decode_ids(bpe.encode_texts(d, bpe.ranks_path()), bpe.ranks_path()),
        lambda d: d.select("doc_id", languages.identify_language(d, languages.learn_profiles(d))),
        neardups.duplicate_classes,
        quality.judge_quality,
        repeats.remove_repeats,
    ):
        assert run(docs).count() == 12
        assert run(docs.limit(0)).count() == 0
    assert packing.pack_documents(docs.limit(0), packing.ranks_path()).count() == 0


def test_encoding_equals_the_tokenizer_library_and_decodes_exactly(spark):
    r = random.Random(5)
    texts = ["".join(r.choice("ab'strevldm  \n\t1.,é漢 😀'") for _ in range(r.randint(0, 40))) for _ in range(3000)]
    texts += ["", "don't 'll''s x  's", "a" * 5000, "x   ", "\r\n \ty"]
    encoder = bpe.load_encoder(bpe.ranks_path())
    known = tiktoken.Encoding("known", pat_str=packing.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rows = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bpe.ranks_path())
    for row in bpe.decode_ids(rows, bpe.ranks_path()).collect():
        text = texts[row["doc_id"]]
        assert row["ids"] == known.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        assert (row["ends"] or [0])[-1] == len(text.encode())


def test_hilbert_keys_visit_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_holds_every_token_once_without_gaps(docs):
    pieces = packing.pack_documents(docs, packing.ranks_path(), length=64).toPandas()
    full = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (full["length"].sum()[:-1] == 64).all()
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() for _, g in full)
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] for r in docs.filter("doc_id <> 7 and doc_id <> 0").collect()}
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = pieces[pieces["doc_id"] == doc].sort_values("start")
        assert zlib.crc32(b"".join(own["ids"])) == zlib.crc32(ids)


def test_languages_of_held_out_texts(spark, small):
    rows = languages.document_languages(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id")
    tested = rows.filter("held_out and lang is not null and text rlike '[a-z]'").toPandas()
    assert len(tested) > 20 and (tested["lang"] == tested["lang_pred"]).mean() > 0.95
    assert tested["score"].between(0, 1).all()


def test_texts_without_letters_have_no_language(spark, docs):
    guessed = docs.select("doc_id", languages.identify_language(docs, languages.learn_profiles(docs)).alias("guess")).collect()
    assert {r["doc_id"] for r in guessed if r["guess"]["lang"] == "und"} == {0, 1, 2, 4}


def counted(text: str | None) -> tuple[int, ...]:
    """The statistics of one text, counted plainly."""
    text = text or ""
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(x in lines[:i] for i, x in enumerate(lines)), len(covered)


def test_text_statistics_equal_plain_counts():
    r = random.Random(3)
    texts = [None, "", "a b  c", "x\n\nx\n x", *("".join(r.choice("ab #\n|é ") for _ in range(r.randint(0, 120))) for _ in range(500))]
    assert [quality.text_statistics(t) for t in texts] == [counted(t) for t in texts]


def test_outliers_of_a_group_are_rejected(spark):
    clean = [(i, " ".join(prose(i, 60 + i % 50)), "en", "web") for i in range(300)]
    # Made-up junk: every word ends in symbols.
    junk = [(1000 + i, " ".join(w + "###" for w in prose(i + 5000, 80)), "en", "web") for i in range(20)]
    kept = quality.judge_quality(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")).toPandas().set_index("doc_id")["kept"]
    assert kept[kept.index < 1000].all() and not kept[kept.index >= 1000].any()


def test_near_duplicates_equal_all_pairs(spark):
    texts = {}
    for family in range(12):
        base = prose(family, 200)
        for copy in range(6):
            words = base.copy()
            for i in range(copy):
                words[17 + 31 * i] = f"changed{copy}{i}"
            texts[family * 10 + copy] = " ".join(words)
    classes = neardups.duplicate_classes(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(196)} for i, t in texts.items()}
    roots = {i: i for i in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    roots[a] = min(roots[a], roots[b])
    assert {r["doc_id"]: r["class_id"] for r in classes} == roots


def test_copies_with_edits_of_their_own_join_the_original(spark):
    original = prose(60, 200)
    texts = [(0, " ".join(prose(61, 200))), (150, " ".join(original))]
    for i in [*range(1, 150), *range(151, 400)]:
        r, words = random.Random(i), list(original)
        for at in (r.randint(5, 60), r.randint(70, 120), r.randint(130, 190)):
            words[at] = f"edit{i}at{at}"
        texts.append((i, " ".join(words)))
    classes = neardups.duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in classes} == {i: min(i, 1) for i in range(400)}


def test_no_link_is_lost_in_a_large_group_of_unlike_texts(spark):
    # All texts share most words, and only those of one pair share enough of them.
    common = prose(70, 168)
    texts = [(i, " ".join(common + prose(7000 + i // 2, 16) + prose(8000 + i, 16))) for i in range(600)]
    classes = neardups.duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in classes} == {i: i - i % 2 for i in range(600)}


def test_one_text_of_each_pair_is_kept_in_a_large_group_of_unlike_texts(spark):
    common = prose(71, 168)
    texts = [(i, " ".join(common + prose(7000 + i // 2, 16) + prose(8000 + i, 16))) for i in range(600)]
    kept = neardups.keep_one_of_each(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 600, 2))


def test_links_form_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 40)] + [(100, 90), (90, 95)], "a long, b long")
    assert {(r["id"], r["root"]) for r in neardups.components(links).collect()} == {(i, 1) for i in range(2, 41)} | {(100, 90), (95, 90)}


def test_repeated_passages_are_cut_and_the_rest_is_left(spark):
    passage = " ".join(prose(77, 120))
    rows = [(i, f"{' '.join(prose(i, 90))} {passage}, {' '.join(prose(i + 500, 90))}") for i in range(5)] + [(9, " ".join(prose(9, 200)))]
    out = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0]["text"] == rows[0][1] and out[9]["text"] == rows[5][1]
    for i, text in rows[1:5]:
        (run,) = out[i]["removed"]
        assert run["first_id"] == 0 and text[: run["start"]] + text[run["end"] :] == out[i]["text"]
        assert len(text[run["start"] : run["end"]]) > 0.6 * len(passage) and text[run["start"] : run["end"]].strip(", ") in passage


def plain_repeats(texts: dict[int, str], least: int) -> dict[int, str]:
    """Texts without the lines, of at least so many words, that an earlier line equals in its words."""
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        lines = [(line, tuple(w.lower() for w in re.findall(r"\w+", line))) for line in text.split("\n")]
        kept = []
        for line, words in lines:
            if len(words) < least or words not in seen:
                kept.append(line)
            seen.add(words)
        left[i] = "\n".join(kept)
    return left


def test_repeated_lines_go_as_in_a_plain_search(spark):
    # Made-up lines of 15 to 19 words, too short to be found as passages; some with the capital dotted I, whose
    # lower case is longer.
    r = random.Random(8)
    lines = [" ".join([*prose(900 + i, 15 + i % 5 - (i % 3 == 0)), "İİ"[: i % 3]]).strip() for i in range(30)]
    texts = {i: "\n".join(r.choice(lines) for _ in range(r.randint(1, 4))) for i in range(60)}
    out = {x["doc_id"]: x["text"] for x in repeats.remove_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    expected = plain_repeats(texts, repeats.LEAST_LINE)
    words = lambda t: re.findall(r"\w+", t)
    assert {i: words(t) for i, t in out.items()} == {i: words(t) for i, t in expected.items()}


def test_large_groups_of_unlike_texts_stay_apart_in_few_comparisons(spark, monkeypatch):
    # Texts that share two thirds of their words are candidates of each other, but no near duplicates.
    common, compared = prose(40, 160), []
    texts = [(i, " ".join(common + prose(4000 + i, 50))) for i in range(500)]
    linked = neardups.linked_pairs
    monkeypatch.setattr(neardups, "linked_pairs", lambda pairs, *a: compared.append(pairs.count()) or linked(pairs, *a))
    rows = neardups.duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows.filter("doc_id <> class_id").isEmpty()
    assert 0 < sum(compared) < 50 * len(texts)


def test_a_large_group_of_edited_copies_is_joined_in_few_comparisons(spark, monkeypatch):
    # Copies with edits, cuts and additions of their own or in common; many are too unlike the original to join it.
    original, texts, compared = prose(80, 160), {}, []
    for i in range(700):
        r, words = random.Random(i), list(original)
        for at in r.sample(range(5, 155), r.choice((0, 1, 2, 2, 3, 3, 4, 5))):
            words[at] = f"edit{r.randrange(3) if i % 5 == 0 else i}at{at}"
        if i % 9 == 0:
            words = words[: r.randint(110, 160)]
        if i % 7 == 0:
            words += prose(90 + i % 3, 40)[: r.randint(10, 40)]
        texts[i] = " ".join(words)
    linked = neardups.linked_pairs
    monkeypatch.setattr(neardups, "linked_pairs", lambda pairs, *a: compared.append(pairs.count()) or linked(pairs, *a))
    classes = neardups.duplicate_classes(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    roots = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if roots[a] != roots[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = {i: low if root == high else root for i, root in roots.items()}
    assert {r["doc_id"]: r["class_id"] for r in classes} == roots
    assert len(set(roots.values())) > 50 and compared[-1] < 5 * len(texts)


def test_verdicts_hardly_change_as_a_group_grows(spark):
    # A rare language with long words beside a common one with short words.
    short = [(i, " ".join(prose(i, 60 + i % 50)), "en", "web") for i in range(400)]
    long = [(1000 + i, " ".join(a + b + "xyz" for a, b in zip(prose(i, 50), prose(i + 7, 50))), "fi", "web") for i in range(140)]
    # Made-up junk: every word ends in symbols.
    junk = [(2000 + i, " ".join(w + "###" for w in prose(i, 60)), "fi", "web") for i in range(4)]
    for n in (3, 60, 99, 100, 140):
        rows = spark.createDataFrame(short + long[:n] + junk[: n // 30], "doc_id long, text string, lang string, source string")
        kept = quality.judge_quality(rows).toPandas().set_index("doc_id")["kept"]
        assert kept[kept.index < 2000].mean() > 0.99 and not kept[kept.index >= 2000].any()


def test_very_long_runs_of_blanks_are_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), packing.ranks_path()).orderBy("start").collect()
    ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4")
    assert packing.load_tokenizer(packing.ranks_path()).decode(ids[:-1].tolist()) == text and ids[-1] == packing.END_OF_TEXT


def test_the_pipeline_and_its_stages_take_odd_tables(spark, docs, tmp_path):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    stages = [languages.keep_identified, quality.keep_good, neardups.keep_one_of_each, repeats.cut_repeats, packing.pack_corpus]
    rows = docs.withColumnRenamed("kept", "guess")
    for stage in stages[:-1]:
        out = stage(spark, rows, "")
        assert out.columns == rows.columns and out.count() <= 12 and stage(spark, rows.limit(0), "").count() == 0
    assert {r["doc_id"] for r in languages.keep_identified(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()} == {3, 5, 6, 7, 8, 9}
    for stage in stages:
        rows = stage(spark, rows, "")
    assert {"ids", "sequence_id"} < set(rows.columns) and rows.count() > 0


def test_random_letters_are_in_no_language(spark, small):
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    noise = random.Random(6)
    junk = [(-i, " ".join("".join(noise.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(noise.randint(2, 9))) for _ in range(80)), None) for i in range(1, 6)]
    left = {r["doc_id"] for r in languages.keep_identified(spark, stored.unionByName(spark.createDataFrame(junk, stored.schema)), "").collect()}
    assert left == {r["doc_id"] for r in stored.filter("text rlike '\\\\p{L}'").collect()}


def test_digests_of_documents(spark, small):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in bpe.document_tokens(spark, small).collect():
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
