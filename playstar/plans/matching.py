"""Fuzzy matching for plays whose title and artist have no exact match in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnull, lit

from playstar.functions.events import is_play
from playstar.functions.rows import all_not_null
from playstar.functions.text import normalize_text
from playstar.operators.edit_distance import find_nearest_text
from playstar.plans.star import TRACK, select_catalog_tracks
from playstar.sources.scratch import materialize


def unmatched_spellings(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each played (song, artist) pair missing from the catalog, with its ``play_count``."""
    by_track = log.filter(is_play() & all_not_null(*TRACK)).groupBy(TRACK)
    counts = by_track.agg(count("*").alias("play_count"))
    # Avoid an anti join: Spark would push it below the aggregation, where popular songs cause skew.
    catalog_tracks = (
        select_catalog_tracks(catalog).distinct().withColumn("is_listed", lit(True))
    )
    return (
        counts.join(catalog_tracks, TRACK, "left")
        .filter(isnull("is_listed"))
        .drop("is_listed")
    )


def find_normalized_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the minimum matching song id for each spelling that differs only in case or spacing."""
    # Keep the join keys non-nullable, or Spark would push a null check down to the log scan and
    # normalize every play.
    join_keys = {
        f"folded_{column}": coalesce(normalize_text(column), lit(""))
        for column in TRACK
    }
    songs = (
        select_catalog_tracks(catalog, "song_id")
        .filter(all_not_null("song_id", *TRACK))
        .withColumns(join_keys)
    )
    candidates = songs.groupBy(*join_keys).agg(
        F.min("song_id").alias("song_id"),
        count_distinct("song_id").alias("candidate_songs"),
    )
    matches = (
        unmatched_spellings(log, catalog)
        .withColumns(join_keys)
        .join(candidates, list(join_keys))
    )
    return matches.select(*TRACK, "song_id", "candidate_songs", "play_count")


def suggest_typo_corrections(
    log: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched title, suggest the artist's closest title within ``max_distance`` edits."""
    titles = select_catalog_tracks(catalog).filter(all_not_null(*TRACK)).distinct()
    spellings = materialize(unmatched_spellings(log, catalog))
    matches = find_nearest_text(spellings, titles, ["artist"], "song", max_distance)
    return matches.select(
        *TRACK, col("nearest").alias("suggested_title"), "distance", "play_count"
    )
