"""Predicates and derived columns for activity events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, timestamp_millis, when

from playstar.functions import utc

PLAY_PAGE = "NextSong"

# Clients report track length as a string. Only plain decimal seconds are valid.
_LENGTH_PATTERN = r"\A[0-9]{1,5}(\.[0-9]+)?\z"


def is_play() -> Column:
    """Return true for play events, which a client sends when it starts a song."""
    return col("page") == PLAY_PAGE


def is_signed_in() -> Column:
    """Return true for signed-in users. Guests share the empty ID and cannot be distinguished."""
    return col("user_id") != ""


def signed_in_user_id() -> Column:
    """Return the user ID, or null for guests so that distinct counts exclude them."""
    return when(is_signed_in(), col("user_id"))


def event_time() -> Column:
    """Convert the event's epoch milliseconds to a timestamp."""
    return timestamp_millis("ts")


def event_date() -> Column:
    """Return the UTC date of the event."""
    return utc.to_utc_date(event_time())


def track_seconds() -> Column:
    """Parse the track length in seconds, returning null unless it is a plain decimal number."""
    return _valid_length().cast("double")


def truncated_track_seconds() -> Column:
    """Return the integer part of :func:`track_seconds`, truncating the string to avoid rounding."""
    return substring_index(_valid_length(), ".", 1).cast("bigint")


def _valid_length() -> Column:
    return when(col("length").rlike(_LENGTH_PATTERN), col("length"))
