"""URL filtering by host and path rules, with verdicts shared between aliases of a page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracegraph.operators.components import component_labels, cut

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

RULE_SCHEMA = "rule_host string, rule_path string, rule_verdict string"

# Targets of <link rel="canonical" href="..."> and <meta http-equiv="refresh"
# content="0; url=...">, with attributes in any order.
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

# Query parameters that say where a visitor came from, not which page is meant.
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


def _lower(text: F.Column) -> F.Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: F.Column) -> F.Column:
    """What stands between the first :// and the next /, ? or #, with A-Z folded; empty without ://."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: F.Column) -> F.Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: F.Column) -> F.Column:
    """The form that a URL shares with its plain variants: no scheme, fragment, tracking or final slash."""
    rest = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), _TRACKING, "")
    return F.when(url.contains("://"), F.concat(host_of(url), F.regexp_replace(rest, r"(?:/?[?&]?|/index\.html?)$", "")))


def resolved(target: F.Column, scheme: F.Column, host: F.Column, path: F.Column) -> F.Column:
    """The absolute form of a link target on the page scheme://host + path; null for schemes without ://, such as mailto:."""
    site = F.concat(scheme, F.lit("://"), host)
    own, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.when(own.startswith("/"), "").when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    # A final . or .. names a folder.
    steps = F.split(F.regexp_replace(F.concat(folder, own), r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step:
                       F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                       .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(own == "", F.concat(site, path, rest))
            .otherwise(F.concat(site, F.lit("/"), F.array_join(kept, "/"), rest)))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each of ``urls`` (host, path): host, path, rule, verdict; no row where none fits.

    A rule fits its host and all subdomains when the path starts with its own.
    Of rules of equal length the one with the longer host wins, then allow.
    Rules are found by equality on the host's suffixes and on the path cut to
    the lengths in use there, so the rule list may be of any size.
    """
    rules = rules.select(F.col("rule_host").alias("suffix"), F.col("rule_path").alias("start"), "rule_verdict").distinct()
    lengths = rules.select("suffix", F.length("start").alias("n")).distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    best = F.max(F.struct((F.length("suffix") + F.length("start")).alias("n"), F.length("suffix").alias("host_length"),
                          (F.col("rule_verdict") == "allow").alias("allows"),
                          F.concat("suffix", "start").alias("rule"), F.col("rule_verdict").alias("verdict")))
    return (urls.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes)).join(lengths, "suffix")
            .withColumn("start", F.expr("substring(path, 1, n)")).filter(F.length("start") == F.col("n"))
            .join(rules, ["suffix", "start"]).groupBy("host", "path").agg(best.alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block every one of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict.

    ``rules`` holds rule_host, rule_path and rule_verdict (allow or block).
    A page that a rule fits gets the longest rule's verdict. The others take
    the verdict of their aliases: addresses joined by redirects (meta refresh)
    and canonical links form components, and one member under an allow rule
    allows the rest, else one under a block rule blocks it. Link targets count
    as members even if they are not among the pages. Whatever is left is
    allowed.

    A null url, or one without ://, has an empty host and path and no aliases.
    Null html has no links. Repeated rows are judged alike. Other columns of
    ``pages`` are not read.
    """
    url = F.col("url").cast("string")
    pages = pages.select("page_id", url.alias("url"), F.col("html").cast("string").alias("html"),
                         host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    found = F.array(*[F.regexp_extract("html", p, 1) for p in (_CANONICAL, _REFRESH)])
    scheme = F.regexp_extract("url", r"(?s)^(.*?)://", 1)
    target = resolved(F.col("target"), scheme, F.col("host"), F.col("path"))
    links = cut(pages.filter(F.col("address").isNotNull() & F.col("html").rlike(r"(?i)canonical|http-equiv"))
                .select("url", "host", "path", "address", F.explode(found).alias("target")).filter("target <> ''")
                .select("url", "address", target.alias("target")).filter(F.col("target").contains("://")).distinct())
    ends = links.select(F.col("address").alias("a"), address(F.col("target")).alias("b")).distinct()
    groups = component_labels(ends)

    named = links.select("url").unionByName(links.select(F.col("target").alias("url")))
    members = (pages.select("url").unionByName(named).distinct()
               .select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address(F.col("url")).alias("node")))
    decided = cut(match_rules(members, rules))
    shared = cut(members.join(groups, "node").join(decided, ["host", "path"]).groupBy("component")
                 .agg(F.max(F.col("verdict") == "allow").alias("allows")))
    by_alias = groups.join(shared, "component").select(F.col("node").alias("address"), "allows")
    return (pages.select("page_id", "host", "path", "address").join(decided, ["host", "path"], "left")
            .join(by_alias, "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("allows") | F.col("allows").isNull(), "allow").otherwise("block")).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every row of the pages table under the default rules."""
    rules = spark.sql("VALUES " + ", ".join(str(rule) for rule in RULES)).toDF("rule_host", "rule_path", "rule_verdict")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
