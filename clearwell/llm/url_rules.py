"""Match URLs to allow and block rules with a sort-merge range join, using built-in functions.

The rule (``example.org``, ``/es/``) has the key ``org.example#/es/``, and all keys with that prefix
form an interval. A URL has one probe key per parent domain. In sorted order the intervals are
properly nested, and the innermost interval containing a key is its longest matching rule.

Keys are range-partitioned evenly, even within a single host, and each interval is replicated to
every partition it overlaps. Both the URLs and the rules can therefore be large or skewed.
"""

import json
from base64 import b64encode
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from clearwell.functions.expressions import ColumnOrName
from clearwell.operators.joins import join_skewed
from clearwell.session import get_shuffle_partitions

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::[0-9]*)?\z"
# Sentinel bytes that never occur in UTF-8: the first ends a path, the second sorts after all keys.
_END_OF_PATH, _AFTER_ALL = b"\xfe", b"\xff"
_SAMPLES_PER_RANGE = 20


def apply_url_rules(
    rows: DataFrame, rules: DataFrame, default: str = "allow", bare_hosts: bool = False
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row's ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. With ``bare_hosts``, credentials,
    the port and a trailing dot are stripped from the host.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches URLs on its host and
    all subdomains by path prefix, treating a null path as empty. The longest rule takes precedence,
    with ties broken by the longer host and then by the greater verdict (block over allow). Rules
    with a null host or verdict are ignored. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Duplicate rows are preserved, and the four output columns replace existing ones.
    """
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))
    host = regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare_hosts else host
    url_parts = {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    parsed_df = rows.drop("rule", "verdict").withColumns(url_parts)

    intervals_df = _build_rule_intervals(rules)
    probes_df = _build_probe_keys(
        parsed_df.select("host", "path").distinct(), intervals_df
    )
    best_rules_df = (
        _match_probes_to_intervals(probes_df, intervals_df)
        .groupBy("host", "path")
        .agg(F.max("rule").alias("rule"))
    )
    joined_df = join_skewed(parsed_df, best_rules_df, ["host", "path"], "left")
    verdict = coalesce("rule.verdict", lit(default))
    return joined_df.withColumns({"rule": col("rule.text"), "verdict": verdict})


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each rule's ``key``, ``labels`` count and a ``rule`` struct ordered by precedence."""
    group_keys = (
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    valid_df = rules.dropna(subset=["host", "verdict"])
    deduped_df = valid_df.groupBy(*group_keys).agg(F.max("verdict").alias("verdict"))
    text = concat("host", "path")
    n_labels = size(_reverse_host_labels())
    rule = struct(length(text), length("host"), text.alias("text"), "verdict")
    return deduped_df.select(
        _build_sort_key(n_labels).alias("key"),
        n_labels.alias("labels"),
        rule.alias("rule"),
    )


def _build_probe_keys(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build a probe ``key`` for each parent domain of a URL with as many labels as some rule host.

    The host is appended to the key so that a path shared by many hosts can span several partitions.
    """
    depths = [
        n_labels for (n_labels,) in intervals.select("labels").distinct().collect()
    ]
    probes_df = urls.withColumn("labels", explode(lit(depths).cast("array<int>")))
    key = concat(
        _build_sort_key(col("labels")), lit(_END_OF_PATH), col("host").cast("binary")
    )
    valid_df = probes_df.filter(col("labels") <= size(_reverse_host_labels()))
    return valid_df.select("host", "path", key.alias("key"))


def _match_probes_to_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the probes that fall in an interval, each with the ``rule`` of the innermost one.

    Window functions simulate a stack of open intervals. Its height is the running sum of pushes
    and pops, and its top is the rule most recently pushed at that height.
    """
    bounds = _sample_range_bounds(probes.select("key").union(intervals.select("key")))
    key = col("key")
    end = concat("key", lit(_AFTER_ALL))
    range_id = explode(
        sequence(_find_range_partition(key, bounds), _find_range_partition(end, bounds))
    )
    push, pop = (
        struct(endpoint.alias("key"), lit(step).alias("step"), rule.alias("rule"))
        for endpoint, step, rule in ((key, 1, col("rule")), (end, -1, lit(None)))
    )
    endpoints_df = intervals.withColumn("range", range_id).select(
        "range", inline(array(push, pop))
    )
    lookups_df = probes.withColumns(
        {"range": _find_range_partition(key, bounds), "step": lit(0)}
    )
    events_df = endpoints_df.unionByName(lookups_df, allowMissingColumns=True)

    running_window = Window.orderBy("key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stack_df = events_df.withColumn(
        "height", F.sum("step").over(running_window.partitionBy("range"))
    )
    top_rule = last("rule", ignorenulls=True).over(
        running_window.partitionBy("range", "height")
    )
    return stack_df.filter("height > 0").withColumn("rule", top_rule).filter("step = 0")


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Estimate bounds for one equally sized range per shuffle partition from a limited sample."""
    sample_df = keys.orderBy(xxhash64("key")).limit(
        get_shuffle_partitions(keys) * _SAMPLES_PER_RANGE
    )
    sorted_keys = sorted(
        bytes(key) for (key,) in sample_df.select(substring("key", 1, 512)).collect()
    )
    return sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range_partition(key: Column, bounds: list[bytes]) -> Column:
    """Binary-search for the partition index of ``key``: the number of bounds <= ``key``."""
    bounds_json = json.dumps([b64encode(bound).decode() for bound in bounds])
    bounds_array = from_json(lit(bounds_json), "array<binary>")
    strides = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _build_sort_key(n_labels: Column) -> Column:
    domain = array_join(F.slice(_reverse_host_labels(), 1, n_labels), ".")
    return concat(domain, lit("#"), "path").cast("binary")


def _reverse_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
