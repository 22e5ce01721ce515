"""Judging URLs by host and path rules, and by a character language model where no rule fits.

Two variable-order Markov models, one of URLs that rules allow and one of URLs that rules
block, give each character a probability from its two, one or no preceding characters,
blended by how much was seen after that context. A URL passes if its mean log-likelihood
ratio lies above a threshold calibrated on rule-labelled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize, packed, read, unpacked

#: Site rules: verdict, host and path prefix.
SITE_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that the models tell apart: letters, a digit, ``.``, ``/``, ``-``, any other, and the start mark.
SYMBOLS = 32


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of ``url``; both empty for null or text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule for a host or its parent domains whose path the URL's path starts with, as a struct; else null."""
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    ]
    return F.coalesce(*fits)


def grams(urls: DataFrame) -> DataFrame:
    """One row per character of ``host`` + ``path`` with the two symbols before it; the other columns stay."""
    text = F.regexp_replace(F.translate(F.concat("host", "path"), UPPER, LOWER), "[0-9]", "0")
    marked = F.concat(F.lit("^^"), F.regexp_replace(text, r"(?s)[^a-z0./-]", "_"))
    pieces = F.transform(F.sequence(F.lit(1), F.length("marked") - 2), lambda i: F.substring("marked", i, F.lit(3)))
    return urls.withColumn("marked", marked).where(F.length("marked") > 2).withColumn("gram", F.explode(pieces)).drop("marked")


def log_ratios(counts: DataFrame) -> DataFrame:
    """Score of every gram: log probability of its last character under the allowed model minus the blocked one.

    ``counts`` has ``gram``, ``allow`` and ``block`` (how often each class has it, maybe 0). An
    order's estimate is its count plus the number of distinct followers times the shorter
    order's estimate, over their sum (Witten-Bell smoothing); the shortest falls back on 1 / SYMBOLS.
    There are at most ``SYMBOLS ** 3`` grams, however many URLs there are.
    """
    scored = counts.withColumns({"p_allow": F.lit(1.0 / SYMBOLS), "p_block": F.lit(1.0 / SYMBOLS)})
    for order in (1, 2, 3):
        context, symbol = F.substring("gram", 4 - order, order - 1), F.substring("gram", 4 - order, order)
        for label in ("allow", "block"):
            same, after = Window.partitionBy(symbol), Window.partitionBy(context)
            followers = F.size(F.collect_set(F.when(F.col(label) > 0, F.substring("gram", 3, 1))).over(after))
            seen, total = F.sum(label).over(same), F.sum(label).over(after)
            blend = (seen + followers * F.col(f"p_{label}")) / F.nullif(total + followers, F.lit(0))
            scored = scored.withColumn(f"p_{label}", F.coalesce(blend, F.col(f"p_{label}")))
    return scored.select("gram", (F.ln("p_allow") - F.ln("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every row, replacing columns of those names.

    ``score`` is the URL's mean log-likelihood ratio (0 for an empty host and path). Where no
    rule fits, the verdict is ``allow`` if the score reaches the threshold. Without both an
    allowed and a blocked URL to learn from, such URLs are allowed. Each distinct host and
    path is scored once, however many rows share it.
    """
    host, path = url_parts(F.col("url"))
    rows = packed(pages, host=host, path=path)
    urls = rows.select("host", "path").distinct().withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    urls = materialize(urls.withColumn("held_out", F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0), "urls")

    spelled = grams(urls.select("host", "path", F.when(~F.col("held_out"), F.col("fit.verdict")).alias("label")))
    counts = spelled.groupBy("gram").agg(*[F.count(F.when(F.col("label") == label, 1)).alias(label) for label in ("allow", "block")])
    ratios = log_ratios(materialize(counts, "url-grams"))
    per_url = grams(urls).join(F.broadcast(ratios), "gram").groupBy("host", "path", "fit", "held_out").agg(F.avg("ratio").alias("score"))
    scores = materialize(per_url, "url-scores")

    means = {r.verdict: r.mean for r in scores.where("held_out and fit is not null").groupBy("fit.verdict").agg(F.avg("score").alias("mean")).collect()}
    threshold = (means["allow"] + means["block"]) / 2 if len(means) == 2 else float("-inf")
    joined = rows.join(scores.select("host", "path", "score"), ["host", "path"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    judged = joined.withColumns({"rule": fit["rule"], "verdict": F.coalesce(fit["verdict"], by_model)})
    return unpacked(judged, pages.columns, "host", "path", "rule", "verdict", "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
