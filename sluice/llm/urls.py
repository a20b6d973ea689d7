"""Allow or block web addresses by host and path rules.

An address is expanded into every host suffix combined with every path prefix
that a rule could name. The expressions meet the rules in an equi-join on a
short hash prefix; the full digest then confirms a match, and the longest rule
decides. Addresses that no rule names are judged by the words of their host and
the segments of their path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH_PREFIX = 8

# Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
# Words in the hosts of advertising, betting, adult and spam sites. With "*", a
# term also fits at the beginning or end of a longer word, such as "bestcasino".
_HOST_TERMS = """
ad ads adclick adclicks adserver adservers adserving adtech adtrack adtracker adtracking *advert *adserv banners popads popunder *doubleclick
bet bets betting bookie bookmaker bookmakers *casino *gambling gamble jackpot jackpots lottery *poker *roulette slots *sportsbook
adult adults camgirls cams erotic erotica escort escorts fetish hentai milf naked nude nudes *porn sex sexy *sexcam webcams xxx
*cialis *levitra pill pills steroids *viagra
malware payday phishing spam spammer spammers warez
""".split()
# Whole path segments of such pages.
_PATH_TERMS = """
/adclick /ads /adserver /adverts /banners /betting /casino /cialis /escorts /gambling /poker /porn /roulette /slots /sportsbook /viagra /warez /xxx
""".split()
# Harmless pairs of host words.
_HARMLESS_TERMS = """
adult-education adult-learning adult-literacy adult-learners anti-spam no-spam stop-spam spam-filter anti-malware
anti-phishing sex-education national-lottery
""".split()
UNWANTED_TERMS = [*((term, "block") for term in _HOST_TERMS + _PATH_TERMS), *((term, "allow") for term in _HARMLESS_TERMS)]
_MIN_AFFIX = 4


def url_host(url: str) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table with ``rule_host``, ``rule_path`` and ``verdict``."""
    rows = [F.struct(F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def term_table(spark: SparkSession, terms: Iterable[tuple[str, str]]) -> DataFrame:
    """Terms as a table with ``term`` and ``verdict``."""
    return spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(t).alias("term"), F.lit(v).alias("verdict")) for t, v in terms))))


def match_terms(places: DataFrame, terms: DataFrame) -> DataFrame:
    """The verdict of the longest term in each distinct ``host, path`` of ``places`` that has one.

    A term is a host's word, or two with "-" between them; "*" and the beginning
    or end of a run of letters in the host; or "/" and a whole path segment, A-Z lower-cased.
    Returns ``host, path, verdict``.
    """
    # No longer beginning or end of a host's words can match.
    longest = (terms.agg(F.max(F.length("term"))).first()[0] or 0) - 1
    words = F.filter(F.split("host", "[^a-z0-9]+"), lambda w: w != "")
    pairs = F.transform(words, lambda w, i: F.concat_ws("-", w, F.get(words, i + 1)))
    sizes = lambda w: F.when(F.least(F.length(w), F.lit(longest)) >= _MIN_AFFIX, F.sequence(
        F.lit(_MIN_AFFIX), F.least(F.length(w), F.lit(longest)))).otherwise(F.array().cast("array<int>"))
    letters = F.filter(F.split("host", "[^a-z]+"), lambda w: w != "")
    affixes = F.flatten(F.transform(letters, lambda w: F.flatten(F.transform(sizes(w), lambda n: F.array(
        F.concat(F.lit("*"), F.substring(w, F.lit(1), n)), F.concat(F.lit("*"), F.substring(w, F.length(w) - n + 1, n)))))))
    segments = F.transform(F.split(F.translate("path", _UPPER, _LOWER), "/"), lambda s: F.concat(F.lit("/"), s))
    expressions = (places.select("host", "path").distinct()
                   .select("host", "path", F.explode(F.array_distinct(F.concat(words, pairs, affixes, segments))).alias("found"))
                   .select("host", "path", F.sha2("found", 256).alias("digest")).withColumn("short", F.left("digest", F.lit(_HASH_PREFIX))))
    known = terms.withColumn("term_digest", F.sha2("term", 256)).withColumn("short", F.left("term_digest", F.lit(_HASH_PREFIX)))
    return (expressions.join(known, "short").where("digest = term_digest").groupBy("host", "path")
            .agg(F.max_by("verdict", F.struct(F.length("term"), F.col("verdict"))).alias("verdict")))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct ``host, path`` of ``places`` that has one.

    A rule fits its host and all subdomains. Its path, which ends with "/" or is
    a whole path, must begin the address's path. The longest host wins, then
    the longest path. Returns ``host, path, rule, verdict``.
    """
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels, segments = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth[0] or 1))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    # As many leading segments as any rule has; the whole path is one more expression.
    prefixes = F.transform(F.sequence(F.lit(1), F.least(F.size(segments), F.lit(depth[1] or 1))),
                           lambda n: F.concat(F.array_join(F.slice(segments, 1, n), "/"), F.when(n < F.size(segments), "/").otherwise("")))
    digest = F.sha2(F.concat_ws("\n", "host_suffix", "path_prefix"), 256)
    expressions = (places.select("host", "path").distinct()
                   .select("host", "path", F.explode(suffixes).alias("host_suffix"), prefixes.alias("prefixes"))
                   .select("host", "path", "host_suffix", F.explode(F.array_distinct("prefixes")).alias("path_prefix"))
                   .select("host", "path", digest.alias("digest")).withColumn("short", F.left("digest", F.lit(_HASH_PREFIX))))
    known = rules.select("*", F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256).alias("rule_digest"))
    known = known.withColumn("short", F.left("rule_digest", F.lit(_HASH_PREFIX)))
    length = F.struct(F.length("rule_host"), F.length("rule_path"), F.col("verdict"))
    best = F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), length)
    return (expressions.join(known, "short").where("digest = rule_digest")
            .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*"))


def judge_urls(pages: DataFrame, rules: DataFrame, unwanted: DataFrame | None = None, terms: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits ``url``, and a ``verdict``.

    Where none of ``rules`` fits, ``rule`` is null, and the verdict is that of
    ``unwanted``, a block list in the form of ``rules``, else that of ``terms``,
    else "allow". A null address or one without
    ``://`` has an empty host and path and is allowed. All rows and other
    columns are kept; columns with these four names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host("url"), "path": url_path("url")})
    places = pages.select("host", "path")
    ruled = match_rules(places, rules).withColumnRenamed("verdict", "ruled")
    verdicts = ["ruled"]
    for name, match, table in (("listed", match_rules, unwanted), ("termed", match_terms, terms)):
        if table is not None:
            ruled = ruled.join(match(places, table).select("host", "path", F.col("verdict").alias(name)), ["host", "path"], "full")
            verdicts.append(name)
    return (pages.join(ruled, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce(*verdicts, F.lit("allow")))
            .select(*pages.columns, "rule", "verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str, unwanted: DataFrame | None = None) -> DataFrame:
    """Judge the address of every page, by the block list ``unwanted`` too where one is given."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES), unwanted, term_table(spark, UNWANTED_TERMS)).drop("url")
