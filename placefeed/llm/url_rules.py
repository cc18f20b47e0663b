"""URL filtering by host and path allow/block rules, using only built-in Spark functions.

Each URL is expanded into lookup expressions: every host suffix combined with every directory prefix
of its path. These are equi-joined to the rules on the first four bytes of their SHA-256 digests.
Candidate matches are verified against the full digest and rule path, and the longest rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    startswith,
    struct,
    substring,
    transform,
    translate,
    when,
)

from placefeed.functions.common import all_not_null
from placefeed.llm.frames import join_skewed, unique_column_name
from placefeed.operators.skew import salt

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame for `apply_url_rules` from a small list of (verdict, host, path) tuples."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    typed = rule_structs.cast("array<struct<verdict:string,host:string,path:string>>")
    return spark.range(1, numPartitions=1).select(inline(typed))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict` to rows with `page_id` and `url`.

    A rule has a `verdict`, a `host` and a `path` that is empty or starts with a slash. It matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest matching
    rule wins, with ties going to the longer host, then to block over allow. If no rule matches,
    `rule` is null and the verdict is `default`. A null URL, or one without `://`, has an empty host
    and path. Duplicate rules and rules with a null, an empty host or an unknown verdict are ignored.
    """
    rule_index = _index_rules(rules, prefix_bytes)
    max_labels, max_depth = rule_index.agg(F.max("labels"), F.max("folders")).first()
    urls = pages.select("url", salt("page_id")).distinct()
    expressions = _url_lookup_expressions(
        col("host"), col("path"), max_labels or 1, max_depth or 0
    )
    lookup_keys = (
        urls.withColumns({"host": url_host("url"), "path": url_path("url")})
        .select("url", "salt", "path", explode(expressions).alias("expression"))
        .withColumn("digest", sha2("expression", 256))
        .withColumn("prefix", _prefix("digest", prefix_bytes))
    )
    candidates = join_skewed(
        lookup_keys, rule_index.drop("labels", "folders"), "prefix"
    )
    is_match = (col("digest") == col("rule_digest")) & startswith("path", "rule_path")
    url_col, salt_col, match_col = (
        unique_column_name(pages, name) for name in ("url", "salt", "winner")
    )
    best_matches = candidates.groupBy("url", "salt").agg(
        F.max(when(is_match, col("precedence")))
    )
    join_condition = (col("url") == col(url_col)) & (salt("page_id") == col(salt_col))
    result = pages.join(
        best_matches.toDF(url_col, salt_col, match_col), join_condition, "left"
    ).withColumns(
        {
            "host": url_host("url"),
            "path": url_path("url"),
            "rule": col(match_col)["rule"],
            "verdict": coalesce(col(match_col)["verdict"], lit(default)),
        }
    )
    return result.drop(url_col, salt_col, match_col)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; '' if absent."""
    return _lower_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment; '' if absent."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Index each valid rule by the digest of its host and its path through the last slash."""
    valid_rules = rules.filter(
        all_not_null("path") & (col("host") != "") & rules.verdict.isin(ALLOW, BLOCK)
    )
    distinct_rules = valid_rules.select(
        "verdict", _lower_ascii("host").alias("host"), "path"
    ).distinct()
    rule = concat("host", "path")
    digest = sha2(concat("host", regexp_extract("path", "(?s)^(.*/)", 1)), 256)
    precedence = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return distinct_rules.select(
        _prefix(digest, prefix_bytes).alias("prefix"),
        digest.alias("rule_digest"),
        col("path").alias("rule_path"),
        precedence.alias("precedence"),
        _label_count("host").alias("labels"),
        _folder_count("path").alias("folders"),
    )


def _url_lookup_expressions(
    host: Column, path: Column, max_labels: int, max_depth: int
) -> Column:
    """Build a URL's host-suffix/path-prefix combinations, up to the rules' label and depth limits."""
    label_counts = sequence(lit(1), least(lit(max_labels), _label_count(host)))
    depths = sequence(lit(0), least(lit(max_depth), _folder_count(path)))

    def path_prefix(depth: Column) -> Column:
        directory = call_function("substring_index", path, lit("/"), depth)
        return when(depth > 0, concat(directory, lit("/"))).otherwise("")

    def expand_host_suffix(label_count: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -label_count)
        return transform(depths, lambda depth: concat(suffix, path_prefix(depth)))

    return flatten(transform(label_counts, expand_host_suffix))


def _label_count(host: Column | str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _folder_count(path: Column | str) -> Column:
    return regexp_count(path, lit("/"))


def _prefix(digest: Column | str, num_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * num_bytes), 16, 10).cast("long")


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
