"""Display labels and text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, trim

TRACK_SEPARATOR = " — "


def track_label(title: Column | str, artist: Column | str) -> Column:
    """Return 'Title — Artist', or null if either is null."""
    return concat(title, lit(TRACK_SEPARATOR), artist)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Return 'First Last', or null if either is null."""
    return concat(first_name, lit(" "), last_name)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, trim it and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")
