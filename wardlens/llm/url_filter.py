"""Allow or block URLs by host and path rules, using only built-in Spark SQL functions.

Each URL is expanded into lookup expressions: a host suffix followed by a path prefix. These are
joined to the rules on the first four bytes of their SHA-256, then verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    sha2,
    startswith,
    struct,
    substring,
    translate,
)

from wardlens.llm.batches import columns_except
from wardlens.llm.documents import stored
from wardlens.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host: string, path: string, verdict: string"

# After the first "://", capture the host (up to "/", "?" or "#") and the path (up to "?" or "#").
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _count_host_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _with_hash_prefix(
    df: DataFrame, host: Column, path: Column, prefix_bytes: int
) -> DataFrame:
    # "#" is a safe delimiter because it cannot appear in a URL's host.
    df = df.withColumn("digest", sha2(concat(host, lit("#"), path), 256))
    prefix = conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    return df.withColumn("prefix", prefix)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one valid rule per host and path, preferring block over allow."""
    return (
        rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lower_ascii("host").alias("host"), coalesce("path", lit("")).alias("path")
        )
        .agg(max_by("verdict", col("verdict") == BLOCK).alias("verdict"))
    )


def _expand_lookup_expressions(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Explode each URL into one row per lookup expression.

    Only host label counts and path lengths that occur in the rules are used, so the fan-out is
    bounded by the rules regardless of URL length.
    """
    sizes = rules.agg(
        collect_set(_count_host_labels("host")), collect_set(length("path"))
    ).first()
    label_counts, path_lengths = (
        lit(sorted(size)).cast("array<int>") for size in sizes
    )
    expanded = (
        urls.withColumn("labels", explode(label_counts))
        .filter(col("labels") <= _count_host_labels("host"))
        .withColumn("characters", explode(path_lengths))
        .filter(col("characters") <= length("path"))
    )
    host_suffix = expr("substring_index(host, '.', -labels)")
    return _with_hash_prefix(
        expanded, host_suffix, left("path", "characters"), prefix_bytes
    )


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each matched URL with its highest-precedence ``rule`` and that rule's ``verdict``."""
    rule_index = _with_hash_prefix(
        rules, col("host"), col("path"), prefix_bytes
    ).select(
        "prefix",
        col("digest").alias("rule_digest"),
        length("host").alias("host_length"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    precedence = struct(length("rule"), "host_length", "rule", "verdict")
    return (
        lookup_join(
            _expand_lookup_expressions(urls, rules, prefix_bytes),
            rule_index,
            ["prefix"],
        )
        # Unlike "=", startswith stays a post-join filter instead of becoming a wide extra join key.
        .filter(startswith("digest", "rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url``.

    A rule (see ``RULES_SCHEMA``) matches its host and all subdomains when the URL path starts with
    the rule's path. The longest rule takes precedence, then the longer host, then block over allow.
    Unmatched URLs get the ``default`` verdict. Host matching is ASCII case-insensitive, and a port
    or username is treated as part of the host. Rules with no host or an unknown verdict are
    ignored, and a rule with no path matches every path.

    All rows are returned, including duplicates. A null URL, or one without ``://``, has an empty
    host and path. ``prefix_bytes`` must be between 1 and 7 and does not affect the result.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix has 1 to 7 bytes.")
    url = coalesce("url", lit(""))
    parsed = pages.select(
        struct(*columns_except(pages, "host", "path", "rule", "verdict")).alias("page"),
        _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    urls = parsed.select("host", "path").distinct()
    matches = stored(
        _match_rules(urls, stored(_deduplicate_rules(rules)), prefix_bytes)
    )
    return lookup_join(parsed, matches, ["host", "path"]).select(
        "page.*",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )
