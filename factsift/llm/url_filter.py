"""URL filters: allow and block rules for hosts and paths, matched by hashed expressions.

A rule such as ``example.org/en/`` covers its host, all subdomains, and every
path that starts with the rule's. Each URL is expanded into the host-suffix and
path-prefix expressions that rules can have. These meet the rules in an
equi-join on the first four bytes of their SHA-256; the full digest then
confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.session import read_table, settle

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"

#: The house rules: host, path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with the host (A-Z lower-cased) and path of url; both empty if it is null or has no ``://``."""
    host = F.translate(F.regexp_extract("url", HOST, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", F.coalesce(host, F.lit(""))).withColumn(
        "path", F.coalesce(F.regexp_extract("url", PATH, 1), F.lit(""))
    )


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge each row of ``pages``: page_id, host, path, rule, verdict.

    ``pages`` needs page_id and url, ``rules`` host, path and verdict (allow or
    block); other columns are ignored, and rules with a null are too. A URL that
    no rule fits has a null rule and the verdict ``otherwise``. Of equally long
    rules a blocking one wins. Rows are judged one by one, so repeated rows all return.
    """
    parts = url_parts(pages.select("page_id", "url"))
    rules = rules.select("host", "path", "verdict").dropna()
    labels = F.size(F.split("host", r"\."))
    # The shapes rules have (labels in the host, characters in the path) are few, and they
    # bound how many expressions even a very long URL is expanded into.
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("characters")).distinct().collect()
    if not shapes:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    expressions = F.array(*[
        F.when(
            (labels >= s.labels) & (F.length("path") >= s.characters),
            F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.characters)),
        )
        for s in shapes
    ])
    urls = parts.select("host", "path").distinct()
    tried = urls.select("host", "path", F.explode(F.array_distinct(expressions)).alias("rule")).where("rule is not null")
    tried = tried.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, 8))
    # The rules of one short prefix are a list, so the join knows prefixes only and whole digests are compared after it.
    rule = F.struct(F.sha2(F.concat("host", "path"), 256).alias("digest"), "verdict")
    known = rules.select(rule.alias("rule")).groupBy(F.substring("rule.digest", 1, 8).alias("short")).agg(F.collect_set("rule").alias("known"))
    fits = tried.join(known, "short").withColumn("known", F.filter("known", lambda k: k["digest"] == F.col("digest")))
    fits = fits.select("host", "path", "rule", F.explode("known.verdict").alias("verdict"))
    rank = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = settle(fits.groupBy("host", "path").agg(F.max(rank).alias("best")))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A short rule list as a table whose size Catalyst knows."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The house rules' verdict on every page's URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"), rule_table(spark, RULES))


#: The same verdicts in plain SQL, by comparing each URL with every rule.
JUDGED_URLS_SQL = r"""
WITH rules(host, path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
  SELECT page_id, lower(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), '')) AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages
)
SELECT p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
