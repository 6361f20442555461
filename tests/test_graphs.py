"""Test graph and similarity operators against brute-force results on small synthetic graphs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from playstar.operators import similarity
from playstar.operators.components import find_connected_components
from playstar.operators.edit_distance import generate_candidate_pairs, find_nearest_text
from playstar.operators.pagerank import page_rank
from playstar.operators.similarity import find_similar_sets
from playstar.plans import graphs
from playstar.queries import discovery, quality
from playstar.queries.discovery import TRAIN_BEFORE
from playstar.sources.tables import read_star_table
from tests import made_up
from tests.compare import (
    assert_rows_equal,
    records_of,
    collect_rows,
    get_session_plays,
    get_song_transitions,
)


def exact_page_rank(edges: list[tuple]) -> dict:
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - transition.T, teleport))
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_connected_components_handle_long_chain_and_hub(far_spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(300, 400))]
    edges += [(1, 1), (2, 3), (3, 2), (3, 2)]
    roots = find_connected_components(
        made_up.frame(far_spark, "one int, other int", edges)
    )
    expected = [(node, 100) for node in range(101, 160)] + [(3, 2)]
    assert_rows_equal(
        roots, expected + [(node, 300) for node in [*range(301, 400), 500]]
    )


def test_page_rank_matches_exact_solution_with_hub_rank_sink_and_dangling_nodes(spark):
    rng = random.Random(2)
    edges = [(node, 0, 5) for node in range(1, 60)] + [
        (0, 70, 1),
        (70, 71, 1),
        (71, 70, 9),
    ]
    edges += [(*rng.sample(range(66), 2), 1) for _ in range(80)] + [
        (5, 80, 2),
        (6, 6, 1),
    ]
    scores = dict(
        collect_rows(page_rank(made_up.frame(spark, "a int, b int, weight int", edges)))
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_song_pagerank_uses_session_transitions(spark, data_dirs):
    transitions = Counter(
        get_song_transitions(records_of(data_dirs["awkward"], "dwh_songplays"))
    )
    expected = exact_page_rank([(*pair, count) for pair, count in transitions.items()])
    scores = dict(collect_rows(discovery.song_pagerank(spark, data_dirs["awkward"])))
    assert scores == pytest.approx(expected, rel=1e-3)


def test_similar_sets_match_brute_force(spark):
    rng = random.Random(4)
    members = range(300)
    popularity = [1 / (member + 1) for member in members]
    sizes = rng.choices([1, 2, 3, 5, 9, 30, 200], k=400)
    sets = [set(rng.choices(members, popularity, k=size)) for size in sizes]
    sets += [{0, 1}] * 12 + [{250, 251, 252}] * 6 + [set(members)]

    expected = []
    for set_id, left in enumerate(sets):
        ranked = sorted(
            (
                -Fraction(len(left & right), len(left | right)),
                other_id,
                len(left & right),
            )
            for other_id, right in enumerate(sets)
            if other_id != set_id and len(left & right) >= 2
        )
        for position, (neg_jaccard, other_id, overlap) in enumerate(ranked[:4], 1):
            expected.append((set_id, position, other_id, overlap, float(-neg_jaccard)))
    memberships = [
        (set_id, member) for set_id, items in enumerate(sets) for member in items
    ]
    actual = find_similar_sets(
        made_up.frame(spark, "id int, member int", memberships), 4, min_shared=2
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("data, share", [("sf0.1", 0.65), ("broad listeners", 0.8)])
def test_similar_artists_generate_fewer_pairs_than_naive_self_join(
    spark, data_dirs, monkeypatch, data, share
):
    pair_counts = []

    def with_pair_count(generate_pairs):
        def wrapper(*args):
            pairs = generate_pairs(*args)
            pair_counts.append(pairs.count())
            return pairs

        return wrapper

    for name in ("pairs_within_bands", "further_pairs"):
        monkeypatch.setattr(
            similarity, name, with_pair_count(getattr(similarity, name))
        )
    plays = spark.range(200 * 60).selectExpr(
        "string(id % 200) AS user_id", "id DIV 200 AS artist_id"
    )
    if data != "broad listeners":
        plays = read_star_table(spark, data_dirs[data], "songplays")
    graphs.similar_artists(plays)
    user_artists = (
        plays.filter("user_id <> ''").select("user_id", "artist_id").dropna().distinct()
    )
    naive_count = sum(
        size * (size - 1) // 2
        for _, size in collect_rows(user_artists.groupBy("user_id").count())
    )
    assert sum(pair_counts) <= share * naive_count


def synthetic_audiences() -> dict[str, set[str]]:
    """Generate listeners by artist: a long tail, a few hot keys, two users of most artists."""
    rng = random.Random(6)
    listeners = [f"fan{i}" for i in range(900)]
    sizes = [*rng.choices([1, 2, 3, 6, 12, 40], k=150), 79, 80, 81, 130, 300, 600, 900]
    return {
        f"artist{i}": {
            *rng.sample(listeners, size),
            *["bar", "gym"][: rng.randrange(4)],
        }
        for i, size in enumerate(sizes)
    }


def test_similar_artists_are_exact_with_skew_nulls_and_duplicates(far_spark):
    audiences = synthetic_audiences()
    rows = [
        (user, artist) for artist, users in audiences.items() for user in sorted(users)
    ]
    rows += [*rows[::7], ("fan1", None), ("fan2", None), (None, None)]
    rows += [
        (missing_id, artist)
        for missing_id in ("", None)
        for artist in [*audiences, "unheard"]
    ]

    expected = []
    for artist, left in audiences.items():
        ranked = sorted(
            (
                -Fraction(len(left & right), len(left | right)),
                other_artist,
                len(left & right),
            )
            for other_artist, right in audiences.items()
            if other_artist != artist and len(left & right) >= 2
        )
        for position, (neg_jaccard, other_artist, overlap) in enumerate(ranked[:10], 1):
            expected.append(
                (artist, position, other_artist, overlap, float(-neg_jaccard))
            )
    plays = made_up.frame(far_spark, "user_id string, artist_id string", rows)
    assert_rows_equal(graphs.similar_artists(plays), expected)
    assert_rows_equal(graphs.similar_artists(plays.filter("user_id = ''")), [])


def test_similar_sets_avoid_per_band_replication_and_colocate_small_set_pairs(
    far_spark, monkeypatch, capsys
):
    original_lookup = similarity.lookup
    probe_counts = []

    def spy_lookup(facts, dimension, keys, *args, **kwargs):
        if "member" in keys:
            probe_counts.append(facts.count())
        return original_lookup(facts, dimension, keys, *args, **kwargs)

    monkeypatch.setattr(similarity, "lookup", spy_lookup)
    rows = [
        (artist, user)
        for artist, users in synthetic_audiences().items()
        for user in users
    ]
    find_similar_sets(
        made_up.frame(far_spark, "id string, member string", rows), 10, 2
    ).explain()
    assert sum(probe_counts) < 3 * len(rows)
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(set#\w+, \d+\), REPARTITION_BY_NUM", plan)
    assert re.search(r"hashpartitioning\(member#\w+, \d+\), REPARTITION_BY_NUM", plan)
    assert re.search(r"hashpartitioning\(set#\w+, size#\w+, other_set#", plan)


def test_many_disconnected_communities_are_not_merged(spark):
    rng = random.Random(8)
    rows = [
        (f"{group}-fan{listener}", f"{group}-{artist}")
        for group in range(200)
        for listener in range(20)
        for artist in rng.sample(range(8), 6)
    ]
    actual = graphs.artist_communities(
        made_up.frame(spark, "user_id string, artist_id string", rows)
    )
    assignments = {
        (artist.split("-")[0], community)
        for artist, community, *_ in collect_rows(actual)
    }
    assert len(assignments) == len({community for _, community in assignments}) == 200


def test_artist_communities_match_ground_truth(spark):
    rng = random.Random(5)
    groups = {group: [f"{group}{i}" for i in range(8)] for group in "abc"}
    rows = [
        (f"{group}-fan{listener}", artist)
        for group, artists in groups.items()
        for listener in range(30)
        for artist in rng.sample(artists, 6)
    ]
    rows += [("venue", artist) for artists in groups.values() for artist in artists]
    rows += [*rows[:20], ("", "guests-only"), (None, "a0"), ("a-fan0", None)]
    songplays = made_up.frame(spark, "user_id string, artist_id string", rows)
    actual = graphs.artist_communities(songplays)

    communities = defaultdict(list)
    for artist, community, size, listeners, loyalty in sorted(collect_rows(actual)):
        communities[community].append(artist)
        assert listeners == len(
            {user for user, artist_id in rows if user and artist_id == artist}
        )
        assert size == 8 and loyalty > 0.9
    assert sorted(communities.values()) == list(groups.values())


def test_holdout_sessions_stay_within_training_communities(spark, data_dirs):
    songplays = read_star_table(spark, data_dirs["sf0.1"], "songplays")
    communities = graphs.artist_communities(
        songplays.filter(songplays.start_time < TRAIN_BEFORE)
    )
    community_by_artist = dict(
        collect_rows(communities.select("artist_id", "community_id"))
    )

    plays = get_session_plays(records_of(data_dirs["sf0.1"], "dwh_songplays"))
    holdout = [
        p
        for p in plays
        if p.start_time >= TRAIN_BEFORE and p.artist_id in community_by_artist
    ]
    same_community = [
        community_by_artist[a.artist_id] == community_by_artist[b.artist_id]
        for a, b in pairwise(holdout)
        if a.session_id == b.session_id and a.artist_id != b.artist_id
    ]
    play_counts = Counter(community_by_artist[play.artist_id] for play in holdout)
    random_baseline = sum((count / len(holdout)) ** 2 for count in play_counts.values())
    assert np.mean(same_community) > 3 * random_baseline


@pytest.mark.parametrize("max_distance", [1, 2])
def test_nearest_text_matches_brute_force(spark, max_distance):
    rng = random.Random(6)

    def generate_texts(count: int) -> list[tuple]:
        lengths = rng.choices(range(9), k=count)
        words = ("".join(rng.choices("aAé🎵", k=length)) for length in lengths)
        return sorted({(rng.randrange(4), word) for word in words})

    queries = generate_texts(500)
    references = generate_texts(120)
    expected = []
    for key, text in queries:
        candidates = (ref_text for ref_key, ref_text in references if ref_key == key)
        distance, nearest = min(
            (edit_distance(text, ref_text), ref_text) for ref_text in candidates
        )
        if distance <= max_distance:
            expected.append((key, text, nearest, distance))
    dfs = [
        made_up.frame(spark, "key int, text string", rows)
        for rows in (queries, references)
    ]
    assert_rows_equal(find_nearest_text(*dfs, ["key"], "text", max_distance), expected)


def test_nearest_text_is_exact_for_titles_with_shared_pattern(spark):
    rng = random.Random(7)

    def add_typos(title: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(title))
            width = rng.randrange(2)
            title = title[:pos] + rng.choice(["", "7", "🎵"]) + title[pos + width :]
        return title

    titles = [f"Opus 🎵 {number} in C" for number in rng.sample(range(1000, 4000), 400)]
    queries = sorted({add_typos(title) for title in titles[:120]})
    nearest = {
        text: min((edit_distance(text, title), title) for title in titles)
        for text in queries
    }
    expected = [
        (text, title, distance)
        for text, (distance, title) in nearest.items()
        if distance <= 2
    ]
    dfs = [
        made_up.frame(spark, "text string", zip(texts)) for texts in (queries, titles)
    ]
    assert_rows_equal(find_nearest_text(*dfs, [], "text", 2), expected)


def test_candidate_pairs_grow_near_linearly_for_titles_with_shared_prefix(spark):
    def count_pairs(num_titles: int) -> int:
        titles = spark.range(num_titles).selectExpr(
            "concat('Symphony No. ', left(md5(string(id)), 9)) AS text"
        )
        return generate_candidate_pairs(titles, titles, [], "text", 2).count()

    small_count = count_pairs(1_000)
    large_count = count_pairs(2_000)
    assert small_count < 30 * 1_000 and large_count < 3 * small_count


def test_exploded_segments_of_small_table_are_not_broadcast(spark):
    titles = spark.range(20).selectExpr("md5(string(id)) AS text")
    pairs = generate_candidate_pairs(titles, titles, [], "text", 2)
    assert len({row.text for row in pairs.collect() if row.text == row.nearest}) == 20
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_typo_suggestions_match_brute_force_per_artist(spark, data_dirs, data):
    titles = defaultdict(set)
    for record in records_of(data_dirs[data], "song_data"):
        if None not in (record.artist_name, record.title):
            titles[record.artist_name].add(record.title)
    plays = (
        event
        for event in records_of(data_dirs[data], "log_data")
        if event.page == "NextSong"
    )

    expected = []
    for (song, artist), count in Counter(
        (play.song, play.artist) for play in plays
    ).items():
        if song is not None and titles[artist] and song not in titles[artist]:
            distance, title = min(
                (edit_distance(song, title), title) for title in titles[artist]
            )
            if distance <= 2:
                expected.append((song, artist, title, distance, count))
    assert expected
    assert_rows_equal(quality.title_typo_suggestions(spark, data_dirs[data]), expected)
