"""Spark session setup for the CLI, and temporary configuration defaults for any session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only if not already set by the cluster or spark-submit.
DEFAULT_SETTINGS = {
    # Results never depend on the session time zone; this only makes timestamps display in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[int, str]] = Counter()


def get_or_create_session(app_name: str = "playstar") -> SparkSession:
    """Get or create a session and apply any :data:`DEFAULT_SETTINGS` that are not already set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply missing settings, and unset them when the last thread using them exits."""
    with _SETTINGS_LOCK:
        managed_keys = [
            key
            for key in settings
            if _SETTING_REF_COUNTS[id(spark), key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            _SETTING_REF_COUNTS[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _SETTING_REF_COUNTS[id(spark), key] -= 1
                if not _SETTING_REF_COUNTS[id(spark), key]:
                    del _SETTING_REF_COUNTS[id(spark), key]
                    spark.conf.unset(key)
