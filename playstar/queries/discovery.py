"""Song and artist graph analytics, recommendations, and listener models."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playstar.jobs.recommend import train_and_recommend
from playstar.models import churn, embeddings, segments
from playstar.plans import feedback, graphs
from playstar.sources.scratch import materialize
from playstar.sources.tables import read_catalog, read_log, read_star_table
from playstar.sources.warehouse import Warehouse

# Models train on data before these cutoffs; later data is held out for evaluation.
TRAIN_BEFORE = datetime(2025, 8, 1, tzinfo=UTC)
CHURN_CUT = date(2026, 1, 4)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs into connected components linked by shared names, across renames."""
    return graphs.artist_identity_groups(read_catalog(spark, data_dir))


ARTIST_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE credits AS (
        SELECT DISTINCT artist_id, artist_name FROM song_data WHERE artist_id IS NOT NULL),
    reach(artist_id, reached) AS (
        SELECT artist_id, artist_id FROM credits
        UNION
        SELECT reach.artist_id, b.artist_id FROM reach, credits a, credits b
        WHERE a.artist_id = reached AND b.artist_name = a.artist_name AND a.artist_name <> '')
    SELECT artist_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank on the song transition graph, to seed radio."""
    return graphs.song_pagerank(_read_songplays(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities from shared listeners, as a proxy for genres the catalog lacks."""
    return graphs.artist_communities(_read_songplays(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by Jaccard similarity of their listeners."""
    return graphs.similar_artists(_read_songplays(spark, data_dir))


SIMILAR_ARTISTS_SQL = """
    WITH fans AS (
        SELECT *, count(*) OVER (PARTITION BY artist_id) AS audience
        FROM (SELECT DISTINCT artist_id, user_id FROM dwh_songplays WHERE user_id <> ''))
    SELECT artist_id, row_number() OVER (
        PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id)::INT AS position,
        similar_artist_id, shared_listeners, similarity
    FROM (
        SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_listeners,
            count(*) / (a.audience + b.audience - count(*)) AS similarity
        FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
        GROUP BY a.artist_id, a.audience, b.artist_id, b.audience HAVING count(*) >= 2)
    QUALIFY position <= 10"""


def user_song_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-song feedback matrix with the contiguous integer indices models require."""
    return feedback.user_song_matrix(_read_songplays(spark, data_dir))


USER_SONG_MATRIX_SQL = """
    SELECT user_id, song_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
        dense_rank() OVER (ORDER BY song_id) - 1 AS song_index, count(*) AS play_count,
        make_timestamp(max(epoch_us(start_time))) AS last_played
    FROM dwh_songplays WHERE user_id <> '' AND song_id IS NOT NULL GROUP BY user_id, song_id"""


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs most often played after each song, for autoplay."""
    return feedback.next_songs(_read_songplays(spark, data_dir))


SONG_TRANSITIONS_SQL = """
    SELECT song_id, row_number() OVER (
        PARTITION BY song_id ORDER BY count(*) DESC, next_song_id)::INT AS position,
        next_song_id, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability
    FROM (
        SELECT song_id, lead(song_id) OVER (
            PARTITION BY user_id, session_id ORDER BY start_time, songplay_id) AS next_song_id
        FROM dwh_songplays
        WHERE user_id <> '' AND start_time NOTNULL AND session_id NOTNULL AND song_id NOTNULL)
    WHERE song_id <> next_song_id GROUP BY song_id, next_song_id QUALIFY position <= 5"""


def popular_unheard_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unplayed songs, ranked by distinct listener count."""
    user_song_pairs = materialize(
        feedback.heard_pairs(_read_songplays(spark, data_dir))
    )
    return feedback.popular_unheard_songs(user_song_pairs)


POPULAR_UNHEARD_SONGS_SQL = """
    WITH heard AS (
        SELECT DISTINCT user_id, song_id FROM dwh_songplays
        WHERE user_id <> '' AND song_id IS NOT NULL),
    chart AS (
        SELECT song_id, count(*) AS listeners,
            row_number() OVER (ORDER BY count(*) DESC, song_id) AS place
        FROM heard GROUP BY song_id),
    offers AS (
        SELECT user_id, unnest(generate_series(1, count(*) + 10)) AS place FROM heard GROUP BY 1)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS position,
        song_id, listeners
    FROM offers JOIN chart USING (place) ANTI JOIN heard USING (user_id, song_id)
    QUALIFY position <= 10"""


def song_recommendations(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train and save a recommender, then recommend ten unplayed songs per user."""
    songplays = _read_songplays(spark, data_dir)
    return train_and_recommend(songplays, train_before, Warehouse.temporary(spark))


def song_embeddings(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train 32-dimensional, unit-length song embeddings from session co-occurrence."""
    train_df = _read_songplays(spark, data_dir).filter(col("start_time") < train_before)
    return embeddings.song_embeddings(train_df)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUT
) -> DataFrame:
    """Return each recent listener's churn probability and outcome (no plays for four weeks)."""
    return churn.backtest_churn(read_log(spark, data_dir), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by volume, subscription, variety and weekend activity."""
    return segments.segment_listeners(read_log(spark, data_dir))


def _read_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star_table(spark, data_dir, "songplays")
