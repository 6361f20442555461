"""Recommender inputs: implicit feedback, song transitions and a popularity baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
)

from playstar.concurrency import map_concurrently
from playstar.functions.events import is_signed_in
from playstar.functions.rows import bit, all_not_null
from playstar.operators.joins import lookup
from playstar.operators.numbering import number_rows
from playstar.operators.ranking import top_n_per_group
from playstar.plans import sessions
from playstar.sources.scratch import materialize

RANKS_PER_PAGE = 64
_HALF_PAGE = RANKS_PER_PAGE // 2


def heard_pairs(songplays: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``song_id``) pairs from plays by signed-in users."""
    return _filter_identified_plays(songplays).select("user_id", "song_id").distinct()


def user_song_matrix(songplays: DataFrame) -> DataFrame:
    """Count plays per user and song, with contiguous zero-based indices for both, ordered by id."""
    plays = _filter_identified_plays(songplays)

    def build_index(entity: str) -> DataFrame:
        ids = plays.select(f"{entity}_id").distinct()
        return number_rows(ids, f"{entity}_index", [asc(f"{entity}_id")], start=0)

    users, songs = map_concurrently(
        songplays.sparkSession, build_index, ["user", "song"]
    )
    interactions = plays.groupBy("user_id", "song_id").agg(
        count("*").alias("play_count"), F.max("start_time").alias("last_played")
    )
    interactions = lookup(interactions, users, ["user_id"], profile=plays)
    return lookup(interactions, songs, ["song_id"], profile=plays).select(
        "user_id", "song_id", "user_index", "song_index", "play_count", "last_played"
    )


def next_songs(songplays: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent next songs for each song, with their transition probabilities."""
    pairs = materialize(sessions.transitions(songplays))
    totals = pairs.groupBy("song_id").agg(F.sum("transitions").alias("total"))
    top = top_n_per_group(
        pairs, ["song_id"], [desc("transitions"), asc("next_song_id")], top_n
    )
    probability = (col("transitions") / col("total")).alias("probability")
    with_totals = top.join(totals, "song_id")
    return with_totals.select(
        "song_id", "position", "next_song_id", "transitions", probability
    )


def popular_unheard_songs(user_songs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the unplayed songs with the most listeners for each user in :func:`heard_pairs`.

    The global song ranking is split into pages, with one bitmask of played songs per user and page.
    A page is dense if the user has played more than half of it. Only dense pages increase the
    search depth, so most users need just the first page, and no group is larger than a page.
    """
    songs = user_songs.groupBy("song_id").agg(count("*").alias("listeners"))
    ranking = number_rows(songs, "rank", [desc("listeners"), asc("song_id")], start=0)
    ranks = materialize(
        _first_unheard_ranks(_build_heard_bitmaps(user_songs, ranking, top_n), top_n)
    )
    return lookup(ranks, ranking, ["rank"]).select(
        "user_id", "position", "song_id", "listeners"
    )


def _build_heard_bitmaps(
    user_songs: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Build a ``mask`` for each user's first ``page``, and for later pages if they need more."""
    rank = col("rank")
    mask = coalesce(bit_or("bit"), lit(0)).alias("mask")
    song_bits = ranking.select(
        "song_id",
        floor(rank / RANKS_PER_PAGE).alias("page"),
        bit(rank % RANKS_PER_PAGE).alias("bit"),
    )
    # The broadcast is limited to one page of songs.
    joined = user_songs.join(
        broadcast(song_bits.filter(rank < RANKS_PER_PAGE)), "song_id", "left"
    )
    first_pages = materialize(joined.groupBy("user_id").agg(lit(0).alias("page"), mask))

    multi_page_users = first_pages.filter(
        _is_dense_page() | lit(top_n > _HALF_PAGE)
    ).select("user_id")
    history = lookup(
        user_songs, materialize(multi_page_users), ["user_id"], "left_semi"
    )
    later_bits = lookup(
        history,
        song_bits.filter(rank >= RANKS_PER_PAGE),
        ["song_id"],
        profile=user_songs,
    )
    return first_pages.union(later_bits.groupBy("user_id", "page").agg(mask))


def _first_unheard_ranks(bitmaps: DataFrame, top_n: int) -> DataFrame:
    """Return each user's ``top_n`` smallest zero-based ranks that are not set in their bitmaps."""
    last_page = count_if(_is_dense_page()) + (top_n - 1) // _HALF_PAGE
    page_limits = bitmaps.groupBy("user_id").agg(last_page.alias("last"))
    pages = page_limits.select(
        "user_id", explode(sequence(lit(0), "last")).alias("page")
    )
    page_masks = pages.join(bitmaps, ["user_id", "page"], "left").fillna(0, "mask")

    offsets = sequence(lit(0), lit(RANKS_PER_PAGE - 1))
    unheard_offsets = F.filter(offsets, lambda offset: bit_get("mask", offset) == 0)
    candidates = page_masks.withColumn(
        "place", explode(F.slice(unheard_offsets, 1, top_n))
    )
    rank = (col("page") * RANKS_PER_PAGE + col("place")).alias("rank")
    return top_n_per_group(
        candidates.select("user_id", rank), ["user_id"], [asc("rank")], top_n
    )


def _is_dense_page() -> Column:
    return bit_count("mask") > _HALF_PAGE


def _filter_identified_plays(songplays: DataFrame) -> DataFrame:
    return songplays.filter(is_signed_in() & all_not_null("song_id"))
