"""URL verdicts: listed rules by host and path, and association rules over URL tokens.

Labelled documents say which of their pages' URLs led to bad text. FP-growth
finds the combinations of URL tokens that come with a bad label often enough
and surely enough, and more often than chance would have it. A rule is filed under one of its tokens, so a URL meets only
rules that share that token with it, and then needs all the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.io import materialize, read_table

#: Bad URLs that a combination must have, however many are labelled, and the share of its URLs that must be bad.
MIN_URLS = 10
MIN_CONFIDENCE = 0.6
#: Standard errors by which that share must lie above the share of bad URLs among all; many combinations are tried.
CLEARLY = 3.3
BAD = "label=bad"
#: Verdict, host and start of the path.
LISTED = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL: scheme, host and its parents, path parts, file ending and query keys.

    Numbers in the path tell pages apart, not kinds of pages, and are left out.
    """
    text, labels = F.coalesce(F.col(url), F.lit("")), F.split(host_of(url), r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")),
    )
    parts = F.filter(F.split(path_of(url), "/"), lambda p: (p != "") & ~p.rlike("^[0-9]+([.].*)?$"))
    named = [
        F.array(F.concat(F.lit("scheme="), F.substring_index(text, "://", 1))),
        parents,
        F.transform(parts, lambda p: F.concat(F.lit("path="), p)),
        F.transform(F.regexp_extract_all(path_of(url), F.lit(r"[.]([A-Za-z]+)$"), F.lit(1)), lambda e: F.concat(F.lit("ending="), e)),
        F.transform(F.regexp_extract_all(text, F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda k: F.concat(F.lit("query="), k)),
    ]
    return F.when(host_of(url) == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(*named)))


def lower_bound(share: Column, n: Column, errors: float = CLEARLY) -> Column:
    """Wilson's lower confidence bound of a share seen in n cases."""
    z = errors * errors
    spread = errors * F.sqrt(share * (1 - share) / n + z / (4 * n * n))
    return (share + z / (2 * n) - spread) / (1 + z / n)


def mine_rules(labelled: DataFrame, urls: int = MIN_URLS, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mark bad URLs: ``rule_id``, ``tokens``, ``confidence`` and ``support``.

    ``labelled`` has ``url`` and ``bad``. A combination is left out when a part
    of it is as sure on its own, or when it is not clearly worse than all URLs.
    """
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = materialize(labelled.select(F.concat(url_tokens("url"), label).alias("items")).filter(F.size("items") > 0))
    total, bad = baskets.select(F.count("*"), F.count_if(F.array_contains("items", BAD))).first()
    share = min(1.0, (urls - 0.5) / max(total, 1))  # half a URL less, as the share is rounded up to a number again
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=confidence).fit(baskets)
    matched = F.col("support") * total / F.col("confidence")
    found = materialize(
        model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD)))
        .filter((F.col("support") * total > urls - 0.5) & (lower_bound(F.col("confidence"), matched) > bad / max(total, 1)))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
        .withColumn("rule_id", F.xxhash64("tokens"))
    )
    parts = found.select("rule_id", "tokens", "confidence", F.explode("tokens").alias("dropped")).select(
        "rule_id", "confidence", F.xxhash64(F.array_remove("tokens", F.col("dropped"))).alias("part_id")
    )
    simpler = found.select(F.col("rule_id").alias("part_id"), F.col("confidence").alias("part_confidence"))
    needless = parts.join(simpler, "part_id").filter("part_confidence >= confidence").select("rule_id")
    return found.join(needless, "rule_id", "left_anti")


def matched_rules(urls: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """``key`` and the surest confidence among the rules whose tokens its URL has."""
    frequency = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    uses = rules.select("rule_id", "tokens", "confidence", F.explode("tokens").alias("token")).join(frequency, "token")
    filed = uses.groupBy("rule_id").agg(
        F.first("tokens").alias("rule_tokens"), F.first("confidence").alias("confidence"), F.min(F.struct("uses", "token")).alias("least")
    ).select(F.col("least.token").alias("token"), "rule_tokens", "confidence")
    tokens = urls.select(key, url_tokens("url").alias("tokens"))
    met = tokens.select(key, "tokens", F.explode("tokens").alias("token")).join(filed, "token")
    met = met.filter(F.size(F.array_except("rule_tokens", "tokens")) == 0)
    return met.groupBy(key).agg(F.max("confidence").alias("confidence"))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Verdict and name of the longest listed rule that fits; null if none does.

    A rule fits its host and all subdomains where the path starts as the rule's.
    """
    longest_first = sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1])), reverse=True)
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in longest_first
    ]
    return F.coalesce(*fits)


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = LISTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the mined ``confidence`` for every page.

    A listed rule decides first; else a page is blocked if a mined rule matches.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows and null ids give a row each; an empty table gives an
    empty result, and without labelled pages no rule is mined. Other columns are
    ignored.
    """
    urls = pages.select("page_id", "url").withColumns({"host": host_of("url"), "path": path_of("url")})
    distinct = urls.filter("host <> ''").select(F.col("url").alias("key"), "url").distinct()
    matched = matched_rules(distinct, "key", mine_rules(labelled))
    judged = urls.join(matched, F.col("url") == F.col("key"), "left")
    judged = judged.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined = F.when(F.col("confidence").isNull(), "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", mined).alias("verdict"), "confidence",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all ``pages``. A URL's path names its document, whose label says if the page was bad."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    number = F.regexp_extract(path_of("url"), r"/([0-9]{1,18})(?:[./]|$)", 1)
    named = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    return url_verdicts(pages, named.join(labels, "doc_id").select("url", bad.alias("bad")))
