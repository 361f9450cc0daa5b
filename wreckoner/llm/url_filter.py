"""Allow or block pages by URL, using rules and blocklists of any size.

Rules and blocklisted URLs are combined into one table of canonical entries. Each URL is expanded
into the few lookup keys that could match it. A blocked Bloom filter on the table discards nearly
all keys before the shuffle, and an exact hash join on the rest removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
)

from wreckoner.llm.bloom import build_bloom_filter
from wreckoner.llm.columns import row_struct
from wreckoner.operators.skew import skew_aware_join
from wreckoner.sources.storage import checkpointed

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_ENTRY_COLUMNS = ("is_rule", "entry")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    default: str = ALLOW,
    bits_per_entry: float = 16,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has host, path and verdict columns. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest combined host and path takes precedence,
    then the longer host, then ``block``. If no rule matches, a URL is blocked when its canonical
    form equals that of a ``url`` in ``blocklist``, and otherwise gets the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path and gets the default. All rows
    are returned, including duplicates. Rules and blocklist entries are deduplicated. A null rule
    path is treated as empty. Rules without a host or verdict, and blocklisted URLs without a host,
    are ignored.
    """
    rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    entries_df = checkpointed(_build_filter_entries(rules, blocklist))
    might_contain = build_bloom_filter(
        entries_df, *_ENTRY_COLUMNS, bits_per_entry=bits_per_entry
    )

    urls_df = pages.select("url").filter(extract_host("url") != "")
    parsed_df = urls_df.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    candidates_df = parsed_df.select("url", inline(_build_lookup_keys(rules))).filter(
        might_contain(*_ENTRY_COLUMNS)
    )
    matches_df = skew_aware_join(
        candidates_df.distinct(),
        entries_df,
        _ENTRY_COLUMNS,
        "url",
        strategy="shuffle_hash",
    )
    precedence = struct("is_rule", length("entry"), "host_length", "verdict", "entry")
    verdicts_df = checkpointed(
        matches_df.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select(
            "url", expr("if(best.is_rule, best.entry, null) AS rule"), "best.verdict"
        )
    )

    rows_df = pages.select(
        row_struct(pages, without=("host", "path", "rule", "verdict")), "url"
    )
    return skew_aware_join(
        rows_df, verdicts_df, ["url"], to_json("row"), "left"
    ).select(
        "row.*",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: str | Column) -> Column:
    """Normalize a URL so that variants of the same page compare equal.

    Removes the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(extract_path(url), lit("/"))
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat_ws("?", concat(host, path), query)


def _build_filter_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    entries_df = rules.select(
        lit(True).alias("is_rule"),
        concat("host", "path").alias("entry"),
        length("host").alias("host_length"),
        "verdict",
    )
    if blocklist is not None:
        urls_df = blocklist.filter(extract_host("url") != "").select(
            canonicalize_url("url").alias("entry")
        )
        entries_df = entries_df.union(
            urls_df.select(lit(False), "entry", lit(0), lit(BLOCK))
        )
    return entries_df.distinct()


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Build a URL's join keys: its canonical form, and its host and path truncated per rule shape.

    A rule shape is a distinct (host label count, path length) pair in ``rules``.
    """
    n_labels = size(split("host", r"\."))
    rule_shapes = rules.select(array(n_labels, length("path"))).distinct().collect()

    def build_rule_key(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        entry = concat(host, left("path", shape[1]))
        return struct(lit(True).alias("is_rule"), entry.alias("entry"))

    rule_keys = transform(
        lit([row[0] for row in rule_shapes]).cast("array<array<int>>"), build_rule_key
    )
    canonical_key = struct(
        lit(False).alias("is_rule"), canonicalize_url("url").alias("entry")
    )
    return concat(rule_keys, array(canonical_key))


def _extract_url_part(url: str | Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: str | Column) -> Column:
    return translate(text, _UPPER, _LOWER)
