"""URL filtering with allow and block rules on hosts and paths, using only DataFrame operations."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    reverse,
    split,
    struct,
    try_element_at,
)

from basketlens.llm.columns import ascii_lower, nested_literal, url_host, url_path
from basketlens.llm.prefix_sweep import with_matching_prefixes
from basketlens.operators.joins import splittable_join
from basketlens.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    records = [
        dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules
    ]
    rule_array = nested_literal(
        records, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``, and may be of any size. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins;
    ties go to the longer host and then to ``block``. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Hosts are compared literally
    apart from ASCII case, so a port is part of the last label. A rule with a null path matches
    all paths; one without a host or a known verdict is ignored. URLs are never truncated,
    duplicate rows are preserved, empty input gives an empty result, and existing columns with the
    output names are overwritten. Pass only the columns needed downstream, since the rows are
    joined to their verdicts.
    """
    rules = materialize(_deduplicate_rules(rules), "url-rules")
    parsed_pages = pages.withColumns(
        {"host": url_host(url_col), "path": url_path(url_col)}
    )
    distinct_urls = parsed_pages.select("host", "path").distinct()

    # Hosts and paths never contain "?" or "#", so both are safe key delimiters. The suffix after
    # "#" matches no rule; it salts the key to spread a hot host or path across range partitions.
    host_matches = with_matching_prefixes(
        distinct_urls.withColumn(
            "key", concat_ws("#", _reversed_host(col("host")), "path")
        ),
        rules.select(
            col("site").alias("prefix"), col("site").alias("value")
        ).distinct(),
    ).select("host", "path", explode("stack").alias("site"))
    site_path = concat_ws("?", "site", "path")
    path_matches = with_matching_prefixes(
        host_matches.select(
            "host", "path", concat_ws("#", site_path, "host").alias("key")
        ),
        rules.select(site_path.alias("prefix"), "value"),
    )

    best_matches = (
        path_matches.groupBy("host", "path")
        .agg(F.max(try_element_at("stack", lit(-1))).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    joined = splittable_join(
        parsed_pages.drop("rule", "verdict"), best_matches, "host", "path"
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _reversed_host(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.`` so that parent domains are prefixes."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per reversed host (``site``) and path; ``value`` sorts by precedence."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = host.rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]")
    unique_rules = (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    site = _reversed_host(col("host"))
    return unique_rules.select(site.alias("site"), "path", precedence.alias("value"))
