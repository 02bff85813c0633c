"""Point-in-time filtering of captured URLs against blocklists and allowlists as of fetch time.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    expr,
    lead,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import drop_consecutive_duplicates
from tillhouse.sources.scratch import materialize

# An optional scheme and user, then the host, an optional port, and the path.
URL_PATTERN = (
    r"^[\x00-\x20]*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-f:.]++\]|[^/?#:\x00-\x20]++)(?::[0-9]*+)?+(?=[/?#]|[\x00-\x20]*+$)([^?#]*+)"
)
ENTRY_KEY = ("list_name", "effect", "target")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a list changelog into validity intervals (SCD Type 2) for each pattern.

    ``entries`` has ``list_name``, ``effect`` ("block" or "allow"), ``pattern`` (a host, optionally
    with a path), ``action`` ("add" or "remove") and the date ``effective_on``. The result has
    ``list_name``, ``effect``, the normalized ``target``, ``valid_from`` and the exclusive
    ``valid_to``, which is null while the entry is active.

    Adding a listed pattern or removing an unlisted one is a no-op, as are duplicate rows. An add
    takes precedence over a remove on the same day. Rows with a null or invalid effect, action,
    pattern or date are ignored; a null list name is treated as a regular name. Changes are first
    aggregated by day, so a window partition never holds more than one row per date.
    """
    host, path = _parse_host_and_path(col("pattern"))
    changes = entries.select(
        "list_name",
        "effect",
        concat(nullif(host, lit("")), path).alias("target"),
        col("effective_on").cast("date").alias("valid_from"),
        "action",
    ).filter("effect IN ('block', 'allow') AND action IN ('add', 'remove')")
    daily_changes = changes.dropna(subset=["target", "valid_from"]).groupBy(
        *ENTRY_KEY, "valid_from"
    )
    window = Window.partitionBy(*ENTRY_KEY).orderBy("valid_from")
    transitions = drop_consecutive_duplicates(
        daily_changes.agg(expr("bool_or(action = 'add') AS listed")), window, "listed"
    )
    intervals = transitions.withColumn("valid_to", lead("valid_from").over(window))
    return intervals.filter("listed").drop("listed")


def screen_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the matching entry's ``list_name``, ``target`` and ``valid_from``.

    An entry (see :func:`build_validity_intervals`) matches its host and subdomains, and its path
    and subpaths, on label and segment boundaries. Case, scheme, user, port, query and fragment are
    ignored. Among entries valid on the fetch date, in the session time zone, the longest host and
    then the longest path takes precedence. Ties prefer block over allow, then the latest entry,
    then the greatest list name.

    Unmatched captures are not blocked and have nulls in the other output columns. The same applies
    when the URL or fetch time is null or the URL has no host. Every input row, including
    duplicates, produces one output row. Existing columns pass through, except that those with the
    same name as an output column are overwritten.

    Hosts and paths are truncated to the maximum entry depth, so very long URLs need no extra
    lookups and a high-volume site is looked up once per URL prefix and day.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_labels, max_segments = intervals.agg(
        F.max(size(split(substring_index("target", "/", 1), r"\."))),
        F.max(size(split("target", "/"))),
    ).first()
    host, path = _parse_host_and_path(col(url_col))
    host = substring_index(host, ".", -(max_labels or 1))
    path = substring_index(path, "/", max_segments or 1)
    lookup_col = f"_lookup_{uuid4().hex}"
    match_col = f"_winner_{uuid4().hex}"
    fetch_date = col(fetched_at_col).cast("date")
    keyed = captures.withColumn(
        lookup_col,
        struct(host.alias("host"), path.alias("path"), fetch_date.alias("day")),
    )
    matches = _join_entries_as_of(keyed.select(f"{lookup_col}.*").distinct(), intervals)
    joined = skew_join(
        keyed, matches.toDF(lookup_col, match_col), lookup_col, how="left"
    )
    entry_columns = {
        name: col(match_col)[name] for name in ("list_name", "target", "valid_from")
    }
    blocked = coalesce(col(match_col)["blocks"], lit(False))
    return joined.withColumns({"blocked": blocked, **entry_columns}).drop(
        lookup_col, match_col
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host without outer dots or wildcards, and the path without redundant slashes."""
    lowercase_url = lower(url)
    host = btrim(regexp_extract(lowercase_url, URL_PATTERN, 1), lit(".*"))
    path = regexp_replace(regexp_extract(lowercase_url, URL_PATTERN, 2), "/{2,}", "/")
    return host, rtrim(path, lit("/ \t\r\n"))


def _join_entries_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each host, path and day to the most specific entry valid on that day."""
    candidates = (
        lookups.withColumn(
            "labels", expr(r"explode(sequence(1, size(split(host, '\\.'))))")
        )
        .withColumn("segments", expr("explode(sequence(1, size(split(path, '/'))))"))
        .withColumn(
            "target",
            expr(
                "substring_index(host, '.', -labels) || substring_index(path, '/', segments)"
            ),
        )
    )
    active = skew_join(candidates, intervals, "target").filter(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    precedence = (
        "labels, segments, effect = 'block' AS blocks, valid_from, list_name, target"
    )
    return active.groupBy(struct("host", "path", "day")).agg(
        expr(f"max(struct({precedence}))")
    )
