"""URL filter: host and path rules, and a character language-model ratio for URLs that no rule covers.

Two smoothed variable-order Markov models, of accepted and of rejected URLs, are learned as one table:
for every frequent n-gram of characters, how much its last character shifts the log-likelihood ratio
beyond what the n-gram without its first character says. A URL's score is then a plain sum over its
n-grams, divided by its length; the threshold is calibrated on URLs kept out of learning.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
# (host and path start, verdict); a rule also covers the host's subdomains.
RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]
ORDER = 5
# The most frequent n-grams up to this number, a few megabytes, are broadcast; the others meet the URLs in a shuffle.
BROADCAST_GRAMS = 100_000
SMOOTHING = 0.5


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """A URL's host (A-Z lower-cased) and its path up to the query or fragment; empty if it has none."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that covers the host and path, as a struct (rule, verdict); null if none does."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(url: str) -> Column:
    """Every n-gram of the URL up to ``ORDER`` characters, one for each last character and length."""
    ends = F.sequence(F.lit(1), F.length(url))
    upto = lambda end: F.transform(F.sequence(F.lit(1), F.least(end, F.lit(ORDER))), lambda n: F.col(url).substr(end - n + 1, n))
    return F.explode(F.when(F.length(url) > 0, F.flatten(F.transform(ends, upto))))


def learn_ratio(urls: DataFrame) -> DataFrame:
    """The table (gram, n, shift) learned from all rows (url, accepted) of ``urls``: every n-gram that occurs."""
    sides = [F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")]
    counts = cut_lineage(urls.select("accepted", _grams("url").alias("gram")).groupBy("gram").agg(*sides), "url-grams")
    counts = counts.withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)"))
    totals = counts.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    letters = counts.filter(F.length("gram") == 1).count()
    share = lambda n, of: (F.col(n) + SMOOTHING) / (F.col(of) + SMOOTHING * letters)
    ratios = counts.join(totals, "context").select("gram", (F.col("yes") + F.col("no")).alias("n"), F.log(share("yes", "all_yes") / share("no", "all_no")).alias("ratio"))
    shorter = ratios.select(F.col("gram").alias("rest"), F.col("ratio").alias("known"))
    shifts = ratios.withColumn("rest", F.expr("substring(gram, 2)")).join(shorter, "rest", "left")
    return shifts.select("gram", "n", (F.col("ratio") - F.coalesce("known", F.lit(0.0))).alias("shift"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Length-normalised log-likelihood ratio (accepted over rejected) of every row (id, url), by id."""
    grams = urls.select("id", F.length("url").alias("size"), _grams("url").alias("gram"))
    frequent = cut_lineage(model.orderBy(F.desc("n"), "gram").limit(BROADCAST_GRAMS).select("gram", "shift"), "frequent-grams")
    met = grams.join(F.broadcast(frequent), "gram", "left")
    rare = met.filter("shift is null").select("gram", "id", "size").join(model.select("gram", "shift"), "gram")
    found = met.filter("shift is not null").select("id", "size", "shift").unionByName(rare.select("id", "size", "shift"))
    return found.groupBy("id").agg((F.sum("shift") / F.max("size")).alias("score"))


def calibrated_threshold(scores: DataFrame) -> float | None:
    """The score between accepted and rejected URLs, as many deviations from either mean; null if one is missing."""
    sides = {r["accepted"]: r for r in scores.groupBy("accepted").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if True not in sides or False not in sides:
        return None
    yes, no = sides[True], sides[False]
    spread = (yes["spread"] + no["spread"]) or 1.0
    weight = no["spread"] / spread if yes["spread"] + no["spread"] else 0.5
    return no["mean"] + (yes["mean"] - no["mean"]) * weight


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict on the URL of every row: id, host, path, rule, verdict, score.

    The longest rule that covers a URL decides. The URLs decided so teach the two models, which
    judge the rest: a score below the calibrated threshold blocks. URLs without a score (null or
    empty), and all if the rules teach only one side, are allowed. Rows with repeated ids are
    judged one by one.
    """
    host, path = host_and_path("url")
    rows = pages.select(F.col(id).alias("page"), F.col(url).alias("url"))
    rows = rows.select("page", "url", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("found"))
    rows = cut_lineage(rows.withColumn("id", F.monotonically_increasing_id()), "urls")
    known = rows.filter("found is not null and url is not null").select("id", "url", (F.col("found.verdict") == ALLOW).alias("accepted"))
    aside = F.crc32(F.col("url").cast("binary")) % 5 == 0
    model = cut_lineage(learn_ratio(known.filter(~aside)), "url-model")
    scores = cut_lineage(score_urls(rows, model), "url-scores")
    threshold = calibrated_threshold(scores.join(known.filter(aside), "id"))
    method = F.when(F.col("score") < F.lit(threshold), BLOCK).otherwise(ALLOW)
    judged = rows.join(scores, "id", "left")
    return judged.select(F.col("page").alias(id), "host", "path", "found.rule", F.coalesce("found.verdict", method).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
