"""Allow and block rules for URLs as a sort-merge range join.

A rule names a host and a path prefix; it fits that host and its subdomains.
Written with the host's labels reversed, `example.net` + `/en/` becomes the
key `net.example///en/`, and every URL the rule fits has, for one of its parent
domains, a key that starts with the rule's key. A rule is therefore an interval
in key order, and two intervals are nested or apart.

URLs and rules are sorted together and swept once. Each rule carries the stack
of rules open at its start; a URL reads the stack of the last rule before it
and keeps the rules whose interval has not ended. The sweep runs in many
independent lanes: URLs are dealt over the lanes by row, so one busy host
spreads evenly, and the rules are repeated in each lane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.llm.tables import read_table, shuffle_partitions

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty when there is none."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; empty when there is no `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column, path: Column) -> Column:
    # A host holds no slash, so the first `//` always ends it.
    return F.concat(F.array_join(labels, "."), F.lit("//"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per distinct rule: its key, label count and the rules around it, outermost first, itself last.

    Rules without a host are ignored; a null path is the empty prefix. When
    one key is both blocked and allowed, `block` stands.
    """
    clean = (
        rules.where(F.col("host").isNotNull())
        .select(
            F.translate("host", UPPER, UPPER.lower()).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "action",
        )
        .groupBy("host", "path")
        .agg(F.max("action").alias("action"))
        .select(
            _key(_reversed_labels(F.col("host")), F.col("path")).alias("key"),
            F.size(F.split("host", r"\.", -1)).alias("labels"),
            F.concat("host", "path").alias("rule"),
            F.length("host").alias("host_length"),
            "action",
        )
    )
    prefixes = clean.select(
        F.col("key").alias("inner_key"),
        F.col("labels").alias("inner_labels"),
        F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"),
    ).select("inner_key", "inner_labels", F.expr("left(inner_key, n)").alias("key"))
    entry = F.struct(F.length("rule").alias("size"), "host_length", "key", "rule", "action")
    return (
        prefixes.join(clean, "key")
        .groupBy("inner_key", "inner_labels")
        .agg(F.sort_array(F.collect_list(entry)).alias("stack"))
        .select(F.col("inner_key").alias("key"), F.col("inner_labels").alias("labels"), "stack")
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
    lanes: int | None = None,
) -> DataFrame:
    """The longest fitting rule and its verdict for every URL.

    `rules` has host, path and action. Returns the id column, host, path,
    rule (host and path as one text, null when none fits) and verdict
    (`default` when none fits), one row per input row. Repeated rows stay
    repeated; a null URL, or one without `://`, has an empty host and path and
    gets the default. Rules of equal length are ranked by the longer host.
    Other input columns are ignored.
    """
    lanes = lanes or shuffle_partitions(pages.sparkSession)
    stacks = rule_stacks(rules)
    depth = stacks.agg(F.coalesce(F.max("labels"), F.lit(1))).first()[0]
    urls = pages.select(
        F.col(id_column).alias("id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("lane", F.pmod(F.xxhash64("row"), F.lit(lanes)).cast("int"))
    labels = _reversed_labels(F.col("host"))
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))),
        lambda n: _key(F.slice(labels, 1, n), F.col("path")),
    )
    swept = urls.withColumn("key", F.explode(domains)).withColumn("open", F.lit(None).cast(stacks.schema["stack"].dataType))
    starts = stacks.select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), "key", F.col("stack").alias("open")
    )
    sweep = Window.partitionBy("lane").orderBy("key", F.col("row").asc_nulls_first())
    fitting = F.filter(F.last("open", ignorenulls=True).over(sweep), lambda r: F.startswith(F.col("key"), r["key"]))
    best = (
        swept.unionByName(starts, allowMissingColumns=True)
        .withColumn("best", F.try_element_at(fitting, F.lit(-1)))
        .where(F.col("row").isNotNull())
        .groupBy("lane", "row")
        .agg(F.first("id").alias("id"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("best").alias("best"))
    )
    return best.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the site rules for every crawled page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, action string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)


PAGE_VERDICTS_SQL = r"""
WITH cut AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM cut
), judged AS (
    SELECT *, CASE
        WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/' END AS rule
    FROM parts
)
SELECT page_id, coalesce(host, '') AS host, coalesce(path, '') AS path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""
