"""URL allowlists and blocklists, matched by hash prefix using only DataFrame functions.

Each URL is expanded into lookup expressions, each a host suffix followed by a path prefix. These
are joined to the rules on the first four bytes of their SHA-256, and matches are verified against
the full digest. The cost per URL therefore does not grow with the number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from tickerloom.llm.columns import ascii_lower
from tickerloom.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 100


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path). Read long lists from files."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _digest_columns(
    expression: Column, digest_name: str, prefix_bytes: int
) -> list[Column]:
    digest = unhex(sha2(expression, 256))
    return [
        substring(digest, 1, prefix_bytes).alias("prefix"),
        digest.alias(digest_name),
    ]


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per host and path. Conflicts resolve to the max verdict, ``block``."""
    path = coalesce("path", lit(""))
    return (
        rules.filter(col("host").rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)"))
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy(ascii_lower(col("host")).alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )


def _expand_lookup_expressions(
    host_paths: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Combine each host suffix with each path prefix, using only sizes that occur in the rules."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(lit(sizes).cast("array<int>"), lambda size: size <= max_size)

    host, path = col("host"), col("path")
    suffixes = transform(
        filter_sizes(label_counts, _label_count(host)),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    prefixes = transform(
        filter_sizes(path_lengths, length(path)), lambda size: left(path, size)
    )
    return (
        host_paths.withColumn("host_suffix", explode(suffixes))
        .withColumn("path_prefix", explode(prefixes))
        .select(
            "host", "path", concat("host_suffix", "path_prefix").alias("expression")
        )
    )


def _label_count(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _find_best_matching_rules(
    host_paths: DataFrame, rules: DataFrame, prefix_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Return the highest-precedence rule and its verdict for each host and path with a match."""
    rule_key = concat("host", "path")
    # Both sets are bounded by the length of the longest rule.
    label_counts, path_lengths, estimated_bytes = rules.agg(
        collect_set(_label_count(col("host"))),
        collect_set(length("path")),
        coalesce(F.sum(octet_length(rule_key) + _RULE_OVERHEAD_BYTES), lit(0)),
    ).first()
    precedence = struct(
        length(rule_key), length("host"), rule_key.alias("rule"), "verdict"
    )
    hashed_rules = rules.select(
        *_digest_columns(rule_key, "rule_digest", prefix_bytes),
        precedence.alias("match")
    )
    probes = _expand_lookup_expressions(host_paths, label_counts, path_lengths).select(
        "host", "path", *_digest_columns(col("expression"), "digest", prefix_bytes)
    )
    if estimated_bytes <= broadcast_bytes:
        candidates = probes.join(broadcast(hashed_rules), "prefix")
    else:
        candidates = salted_join(probes, hashed_rules, ["prefix"], ["host", "path"])
    return (
        candidates.filter(col("digest") == col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
        .select("host", "path", "match.rule", "match.verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return page_id, url, host, path, the matched rule (or null) and verdict for each input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    ``rules`` has host, path and verdict columns. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path; a null path matches any path. The longest rule takes
    precedence, then the longer host, then ``block``. Unmatched URLs get the ``default`` verdict.
    Rules with no host, an unknown verdict, or a non-empty path that does not start with ``/`` are
    ignored. Rule sets larger than ``broadcast_bytes`` use a salted shuffle join. Rows with null or
    duplicate ids are classified normally, and other columns are ignored.
    """
    url_or_empty = coalesce(col(url), lit(""))
    parsed = pages.select(
        col(page_id).alias("page_id"),
        col(url).alias("url"),
        ascii_lower(regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 1)).alias(
            "host"
        ),
        regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host_paths = parsed.select("host", "path").distinct()
    best_matches = _find_best_matching_rules(
        host_paths, _deduplicate_rules(rules), prefix_bytes, broadcast_bytes
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return salted_join(
        parsed, best_matches, ["host", "path"], ["page_id", "url"], "left"
    ).select("page_id", "url", "host", "path", "rule", verdict)
