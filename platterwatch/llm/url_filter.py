"""Point-in-time filtering of captured URLs against blocklists and allowlists.

Lists are given as a changelog of ``list_name, pattern, action, effective_at, expires_at``. A
``block`` or ``allow`` entry is valid from its effective time until it expires or is superseded by
the same list's next entry for that pattern, which may be a ``remove``. A pattern is a host, which
also matches its subdomains, with an optional path, which also matches everything below it.

The as-of join is implemented as an equi-join on time buckets. Each interval is assigned to the one
or two buckets (``cell``) it overlaps, at the finest granularity (``grid``) whose buckets are at
least as long as the interval. A capture probes one bucket per granularity used by its pattern. A
list's intervals for a pattern do not overlap, so a bucket holds at most 17 of them. The cost for a
host with many captures and a long history is therefore the sum of the two, not their product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    timestamp_micros,
    translate,
    trim,
    try_url_decode,
    unix_micros,
    when,
)

from platterwatch.operators.joins import null_safe_join, lookup_join, unique_column_name
from platterwatch.scratch import materialize

# Ordered by ascending tie-break priority.
ACTIONS = ("remove", "allow", "block")

# Groups 1 and 2 capture the host and path, excluding scheme, user, port, query and fragment.
_URL = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)[^/?#]*([^?#]*)"
_IP_ADDRESS = r"^(\[.*|[0-9.]+)$"
# Timestamps are epoch microseconds clamped to these bounds, about 18,000 years either side of 1970.
_EVER, _NEVER = -(1 << 59), 1 << 59
_ENTRY_KEY = ["list_name", "pattern"]


def _to_micros(time_col: str, default: int) -> Column:
    micros = coalesce(unix_micros(col(time_col).cast("timestamp")), lit(default))
    return least(greatest(micros, lit(_EVER)), lit(_NEVER))


def _to_timestamp(micros_col: str) -> Column:
    return when(F.abs(micros_col) < _NEVER, timestamp_micros(micros_col)).alias(
        micros_col
    )


def _part(url_col: str, group: int) -> Column:
    return regexp_extract(translate(trim(url_col), "\\\t\r\n", "/"), _URL, group)


def _host_labels(url_col: str) -> Column:
    """Split the host into lowercase labels. An IP address is a single label."""
    host = lower(_part(url_col, 1))
    labels = when(host.rlike(_IP_ADDRESS), array(host)).otherwise(split(host, r"\."))
    return array_remove(labels, "").alias("labels")


def _path_segments(url_col: str) -> Column:
    """Split the path into percent-decoded segments, resolving dot segments."""
    path = _part(url_col, 2)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    segments = array_remove(array_remove(split(decoded, "/"), ""), ".")
    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    has_double_dot = col(url_col).rlike(r"(?i)(\.|%2e){2}")
    return when(has_double_dot, resolved).otherwise(segments).alias("segments")


def _pattern(n_labels: Column, n_segments: Column) -> Column:
    """Build a pattern from the last ``n_labels`` labels and the first ``n_segments`` segments."""
    host = array_join(F.slice("labels", -n_labels, n_labels), ".")
    return concat_ws("/", host, F.slice("segments", 1, n_segments)).alias("pattern")


def _with_next_date(events: DataFrame) -> DataFrame:
    """Add ``next_at``, the next event's time, without sending a pattern's full history to one task.

    The time range of n events is split into about sqrt(n) periods. Each window partition sorts
    either one period of a pattern's events, or one timestamp per period.
    """
    iqr_expr = (
        "percentile_approx(valid_from, 0.75) - percentile_approx(valid_from, 0.25)"
    )
    dated_events = events.filter(col("valid_from") > _EVER)
    period_length = dated_events.selectExpr(
        f"ceil(try_divide(2 * ({iqr_expr}), sqrt(count(*))))"
    ).first()[0]
    events = events.withColumn("period", expr(f"valid_from div {period_length or 1}"))
    event_window = Window.partitionBy(*_ENTRY_KEY, "period").orderBy("valid_from")
    period_window = Window.partitionBy(*_ENTRY_KEY).orderBy("period")
    next_period_starts = (
        events.groupBy(*_ENTRY_KEY, "period")
        .agg(F.min("valid_from").alias("first"))
        .select(
            *_ENTRY_KEY,
            "period",
            lead("first", 1, _NEVER).over(period_window).alias("later"),
        )
    )
    events = events.withColumn("sooner", lead("valid_from").over(event_window))
    joined = null_safe_join(events, next_period_starts, [*_ENTRY_KEY, "period"])
    return joined.withColumn("next_at", coalesce("sooner", "later"))


def _build_intervals(entries: DataFrame) -> DataFrame:
    n_labels = size("labels")
    n_segments = size("segments")
    ranked_action = struct(
        array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
        _to_micros("expires_at", _NEVER).alias("expiry"),
        "action",
    )
    events = (
        entries.filter(col("action").isin(*ACTIONS))
        .select(
            "list_name",
            _host_labels("pattern"),
            _path_segments("pattern"),
            _to_micros("effective_at", _EVER).alias("valid_from"),
            ranked_action.alias("outcome"),
        )
        .filter(n_labels > 0)
        .groupBy(
            "list_name",
            _pattern(n_labels, n_segments),
            n_labels.alias("n_labels"),
            n_segments.alias("n_segments"),
            "valid_from",
        )
        .agg(F.max("outcome").alias("outcome"))
    )
    return (
        _with_next_date(materialize(events))
        .select(
            *_ENTRY_KEY, "n_labels", "n_segments", "valid_from", "next_at", "outcome.*"
        )
        .withColumn("valid_to", least("next_at", "expiry"))
        .filter("action != 'remove' AND valid_from < valid_to")
        .drop("next_at", "expiry")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to ``list_name, pattern, action, valid_from, valid_to`` intervals.

    ``valid_to`` is exclusive, and null means unbounded. An entry with a null ``effective_at`` has
    no lower bound. Ties on list, pattern and time are broken by action (block, then allow, then
    remove) and then by latest expiry. Duplicates have no effect. Entries with no host or an unknown
    action are skipped, and a null ``list_name`` is treated as its own list.
    """
    return _build_intervals(entries).select(
        *_ENTRY_KEY, "action", _to_timestamp("valid_from"), _to_timestamp("valid_to")
    )


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Assign intervals to time buckets of width 2^``grid``. Widths grow 16x per granularity."""
    endpoint_buckets = (
        "array(shiftright(valid_from, grid), shiftright(valid_to - 1, grid))"
    )
    with_grid = intervals.selectExpr(
        "*", "4 * length(hex(valid_to - 1 - valid_from)) AS grid"
    )
    return with_grid.selectExpr(
        "*", f"explode(array_distinct({endpoint_buckets})) AS cell"
    )


def _match_rules(lookup_keys: DataFrame, bucketed_intervals: DataFrame) -> DataFrame:
    """Return ``url, at, ruling`` for each distinct ``url, at`` that matches an active entry.

    URLs are expanded to parent hosts and paths only within the range of depths the patterns use.
    """
    depth_bounds = bucketed_intervals.agg(
        F.min("n_labels"), F.max("n_labels"), F.max("n_segments")
    )
    min_labels, max_labels, max_segments = depth_bounds.fillna(1).first()
    probes = (
        lookup_keys.select("url", "at", _host_labels("url"), _path_segments("url"))
        .filter(size("labels") >= min_labels)
        .selectExpr(
            "*",
            f"explode(sequence({min_labels}, least(size(labels), {max_labels}))) AS up",
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_segments}))) AS down"
        )
        .select("url", "at", _pattern(col("up"), col("down")))
    )
    matched_probes = lookup_join(
        probes, bucketed_intervals.select("pattern", "grid").distinct(), ["pattern"]
    )
    bucketed_probes = matched_probes.selectExpr("*", "shiftright(at, grid) AS cell")
    rule = struct(
        *_ENTRY_KEY, "action", _to_timestamp("valid_from"), _to_timestamp("valid_to")
    )
    precedence = struct("n_labels", "n_segments", "strength", "valid_from", "list_name")
    return (
        lookup_join(bucketed_probes, bucketed_intervals, ["pattern", "grid", "cell"])
        .filter("valid_from <= at AND at < valid_to")
        .groupBy("url", "at")
        .agg(max_by(rule, precedence).alias("ruling"))
    )


def annotate_captures(
    captures: DataFrame, entries: DataFrame, column: str = "ruling"
) -> DataFrame:
    """Annotate each ``url, fetched_at`` row with its highest-precedence matching entry, or null.

    ``column`` holds a :func:`validity_intervals` row and replaces any existing column of that name.
    Entries active at fetch time are ranked by longest host, then longest path, then block over
    allow, then most recent, then greatest list name. All rows and columns are preserved, including
    duplicate rows. Null URLs and URLs without a host never match. A capture with a null
    ``fetched_at`` is matched against open-ended entries. An empty list matches nothing.
    """
    fetch_time = least(_to_micros("fetched_at", _NEVER), lit(_NEVER - 1))
    lookup_keys = captures.select("url", fetch_time.alias("at"))
    matches = _match_rules(
        lookup_keys, materialize(_bucket_intervals(_build_intervals(entries)))
    )
    fields = matches.schema["ruling"].dataType.names
    time_col, *rule_cols = (
        unique_column_name(name, captures) for name in ("at", *fields)
    )
    flattened = matches.select("url", "at", "ruling.*").toDF(
        "url", time_col, *rule_cols
    )
    rule = struct(*(col(name).alias(field) for name, field in zip(rule_cols, fields)))
    return (
        lookup_join(
            captures.withColumn(time_col, fetch_time),
            flattened,
            ["url", time_col],
            "left",
        )
        .withColumn(column, when(rule["action"].isNotNull(), rule))
        .drop(time_col, *rule_cols)
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time, preserving all columns."""
    rule_col = unique_column_name("ruling", captures)
    annotated = annotate_captures(captures, entries, rule_col)
    return annotated.filter(~col(rule_col)["action"].eqNullSafe("block")).drop(rule_col)
