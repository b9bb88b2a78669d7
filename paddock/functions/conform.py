"""Column functions that turn raw feed text into typed values.

Everything here is a plain Catalyst expression, so it stays inside
whole-stage codegen and is pushed through the optimizer like any built-in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the comma-separated feed (source1) uses for "no value".
# They are the default missing-value tokens of pandas.read_csv, which the
# upstream producer of that feed relied on; the empty string is included.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Feeds whose text fields use the markers above; other feeds only know real nulls.
MARKER_FEEDS = ("source1",)

# Feed precedence for "first row in file order": source1 lines come before source2 lines.
FEED_PRECEDENCE = ("source1", "source2")

# A post time is a date and a time to the second, 'T' or a space between,
# optionally followed by 'Z' or '+HH:MM'. The zone is dropped, not applied.
POST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+[0-9]{2}:[0-9]{2})?\z"

# A cloth number is a plain decimal number; its integer part is the value.
CLOTH_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def present(value: Column, feed: Column | str = "feed") -> Column:
    """The value, or null where it is missing for its feed.

    In marker feeds an empty field or a missing-value marker is null; other
    feeds only treat a real null as missing.
    """
    feed = F.col(feed) if isinstance(feed, str) else feed
    is_marker = feed.isin(*MARKER_FEEDS) & value.isin(*MISSING_MARKERS)
    return F.when(is_marker, F.lit(None).cast("string")).otherwise(value)


def wall_clock(text: Column) -> Column:
    """Parse a post time into a zoneless timestamp, or null when unusable.

    The result is the clock time as written: a trailing 'Z' or '+HH:MM' is
    dropped without shifting, so the value does not depend on any time zone.
    Impossible dates or times (Feb 30, hour 24) give null.
    """
    clock = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(POST_TIME_PATTERN), clock.try_cast("timestamp_ntz"))


def cloth_int(text: Column) -> Column:
    """Integer part of a plain decimal cloth number ('7.0' is 7), else null."""
    whole = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(CLOTH_PATTERN), whole.try_cast("int"))


def feed_rank(feed: Column | str = "feed") -> Column:
    """Precedence of a feed in file order; unknown feeds sort last."""
    feed = F.col(feed) if isinstance(feed, str) else feed
    rank = F.lit(len(FEED_PRECEDENCE) + 1)
    for position, name in reversed(list(enumerate(FEED_PRECEDENCE, start=1))):
        rank = F.when(feed == name, F.lit(position)).otherwise(rank)
    return rank


def file_order(feed: str = "feed", file_day: str = "file_day", seq: str = "seq") -> Column:
    """A sortable struct giving a feed line's position in file order."""
    return F.struct(feed_rank(feed).alias("rank"), F.col(file_day).alias("day"), F.col(seq).alias("seq"))
