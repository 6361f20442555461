"""Exact top-k Jaccard similarity search that avoids pairing all sets that share a member.

Two optimizations reduce the number of candidate pairs without changing the result:

* Sets are bucketed into power-of-two size bands. A first pass within each band gives a set a lower
  bound (``floor``) on the similarity of its neighbours. The bound prunes distant bands and gives
  the minimum overlap required in the others. First-pass overlaps are reused, so no member generates
  the same pair twice.
* The most frequent members, which would generate the most pairs, are stored in a bitmask per set,
  and their contribution to an overlap is a bit count. They generate a pair only if frequent members
  alone reach the required overlap, and then only the least frequent shared one does.

The ``broad`` and ``ordinary`` columns count shared frequent and infrequent members, respectively.

For these size and prefix filters see Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
Search", WWW 2007.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from playstar.functions.rows import bit, named_struct
from playstar.operators.frames import get_shuffle_partitions
from playstar.operators.joins import lookup
from playstar.operators.numbering import number_rows
from playstar.operators.ranking import most_frequent, top_n_per_group
from playstar.sources.scratch import materialize, release

BROAD_MEMBERS = 63
# Prevents floating-point error from pruning a candidate that ties with the lower bound.
_FLOOR_MARGIN = 1 - 1e-9
# A task with at most this many of a set's members rarely generates duplicate pairs for that set.
_FEW_MEMBERS_PER_TASK = 16


def find_similar_sets(memberships: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Return each set's ``count`` nearest neighbours, given distinct (set id, member) rows.

    The columns are ``id``, ``position``, ``other``, ``shared`` and ``similarity``. Neighbours must
    share at least ``min_shared`` members; ties are broken by the smallest id.
    """
    entries, sets = _build_set_metadata(
        materialize(memberships.toDF("id", "member")), count
    )
    band_overlaps = materialize(
        _aggregate_overlaps(pairs_within_bands(entries), min_shared)
    )
    with_bounds = materialize(
        lookup(
            entries, _compute_similarity_bounds(band_overlaps, count), ["set"], "left"
        )
    )
    release(entries)
    max_band = sets.agg(F.max("own_band")).first()[0] or 0
    pairs = further_pairs(with_bounds, max_band, min_shared).union(band_overlaps)
    neighbours = _select_top_neighbours(
        _aggregate_overlaps_by_set(pairs, min_shared), count
    )

    with_ids = lookup(
        neighbours, sets.select("set", "id"), ["set"], profile=with_bounds
    )
    other_ids = sets.select("set", "id").toDF("other_set", "other")
    with_ids = lookup(
        with_ids, other_ids, ["other_set"], profile=_as_partners(with_bounds)
    )
    return with_ids.select("id", "position", "other", "shared", "similarity")


def _build_set_metadata(
    memberships: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the memberships enriched with set metadata, and the per-set metadata itself.

    Ids are replaced by ``set``, a row number in id order, to keep the pair rows narrow.
    """
    frequency_rank = array_position(
        most_frequent(memberships, "member", BROAD_MEMBERS), col("member")
    )
    with_bits = memberships.withColumn(
        "bit", when(frequency_rank > 0, bit(frequency_rank - 1))
    )

    sets = with_bits.groupBy("id").agg(
        F.count("*").alias("size"),
        coalesce(bit_or("bit"), lit(0)).alias("mask"),
        (length(F.bin(F.count("*"))) - 1).alias("own_band"),
    )
    # On frequent members alone, sets with the same mask differ only in size, and smaller sets score
    # higher. Only the smallest few per mask can therefore qualify as neighbours this way.
    top_per_mask = top_n_per_group(sets, ["mask"], [asc("size"), asc("id")], count + 1)
    top_per_mask = top_per_mask.select("id", lit(True).alias("leads_its_mask"))
    sets = number_rows(sets.join(top_per_mask, "id", "left"), "set", [asc("id")])

    num_more_frequent = bit_count(col("mask").bitwiseAND(col("bit") - 1))
    entries = lookup(with_bits, sets, ["id"]).withColumns(
        {"broad_from_here": num_more_frequent + 1, "band": col("own_band")}
    )
    return materialize(entries.drop("id")), sets


def pairs_within_bands(entries: DataFrame) -> DataFrame:
    """Pair sets in the same band, emitting one row per shared infrequent member."""
    pairs = _join_on_infrequent_members(entries, ["member", "band"])
    return _as_overlaps(pairs.filter(col("set") < col("other_set")), ordinary=1)


def _compute_similarity_bounds(band_overlaps: DataFrame, count: int) -> DataFrame:
    """Compute the lower bound (``floor``) for each set with ``count`` neighbours in its band."""
    lower_bound = (col("similarity") * _FLOOR_MARGIN).alias("floor")
    return materialize(
        _select_top_neighbours(band_overlaps, count)
        .filter(col("position") == count)
        .select("set", lower_bound)
    )


def further_pairs(entries: DataFrame, max_band: int, min_shared: int) -> DataFrame:
    """Generate the remaining candidates: cross-band pairs and frequent-member pairs."""
    cross_band_pairs = _generate_cross_band_pairs(entries, min_shared)
    return cross_band_pairs.union(
        _generate_frequent_member_pairs(entries, max_band, min_shared)
    )


def _generate_cross_band_pairs(entries: DataFrame, min_shared: int) -> DataFrame:
    """Pair each set with sets in higher bands, emitting one row per shared infrequent member.

    Most sets can match in most bands, so adding the band to the join key would replicate each row
    once per band.
    """
    pairs = _join_on_infrequent_members(entries, ["member"])
    pairs = pairs.filter(
        (col("own_band") < col("band")) & _can_reach_similarity_bound(min_shared)
    )
    return _as_overlaps(pairs, ordinary=1)


def _join_on_infrequent_members(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Self-join infrequent-member entries on ``keys``; ``band`` comes from the right side."""
    infrequent = entries.filter(_is_infrequent_member())
    left = infrequent.select(*keys, *infrequent.drop("member", "band").columns)
    return lookup(
        left, _as_partners(infrequent), keys, tasks=get_shuffle_partitions(entries)
    )


def _generate_frequent_member_pairs(
    entries: DataFrame, max_band: int, min_shared: int
) -> DataFrame:
    """Generate pairs whose frequent members alone reach the overlap required by either set."""
    frequent = materialize(entries.filter(col("broad_from_here") >= min_shared))
    min_set_size = bit(col("band"))
    overlap_ratio = col("floor") / (1 + col("floor"))
    min_overlap = greatest(
        ceil((col("size") + min_set_size) * overlap_ratio), lit(min_shared)
    )
    probes = frequent.withColumn("band", explode(sequence(lit(0), lit(max_band))))
    probes = probes.withColumn("needed", min_overlap)
    probes = probes.filter(
        col("needed") <= least("broad_from_here", 2 * min_set_size - 1)
    )
    index = _as_partners(frequent.filter("leads_its_mask"))
    pairs = lookup(probes, index, ["member", "band"], profile=frequent)

    shared_mask = col("mask").bitwiseAND(col("other_mask"))
    should_emit = (shiftright(shared_mask, 1) < col("bit")) & (
        bit_count(shared_mask) >= col("needed")
    )
    is_different_set = col("set") != col("other_set")
    pairs = pairs.filter(
        is_different_set & should_emit & _can_reach_similarity_bound(min_shared)
    )

    is_in_order = expr("own_band < band OR (own_band = band AND set < other_set)")
    swaps = {
        "set": "other_set",
        "other_set": "set",
        "size": "other_size",
        "other_size": "size",
    }
    ordered_columns = {
        a: when(is_in_order, col(a)).otherwise(col(b)) for a, b in swaps.items()
    }
    return _as_overlaps(pairs.withColumns(ordered_columns), ordinary=0)


def _can_reach_similarity_bound(min_shared: int) -> Column:
    """Check whether a pair's maximum overlap meets ``min_shared`` and either set's lower bound.

    The maximum is the number of shared frequent members plus the smaller infrequent-member count.
    """
    max_infrequent = expr(
        "least(size - bit_count(mask), other_size - bit_count(other_mask))"
    )
    max_overlap = expr("bit_count(mask & other_mask)") + max_infrequent
    lower_bound = least(zeroifnull("floor"), zeroifnull("other_floor"))
    return (max_overlap >= min_shared) & (
        max_overlap >= lower_bound * (col("size") + col("other_size") - max_overlap)
    )


def _as_overlaps(pairs: DataFrame, ordinary: int) -> DataFrame:
    """Project pairs to the overlap schema.

    In every pair, ``set`` must be the one in the lower band, or the lower-numbered within a band.
    """
    return pairs.select(
        "set",
        "size",
        "other_set",
        "other_size",
        bit_count(col("mask").bitwiseAND(col("other_mask"))).alias("broad"),
        lit(ordinary).cast("bigint").alias("ordinary"),
    )


def _aggregate_overlaps(pairs: DataFrame, min_shared: int) -> DataFrame:
    """Aggregate to one row per pair, keeping pairs that share at least ``min_shared`` members."""
    per_pair = pairs.groupBy("set", "size", "other_set", "other_size", "broad")
    overlaps = per_pair.agg(F.sum("ordinary").alias("ordinary"))
    return overlaps.filter(col("ordinary") + col("broad") >= min_shared)


def _aggregate_overlaps_by_set(pairs: DataFrame, min_shared: int) -> DataFrame:
    """Run :func:`_aggregate_overlaps` with each small set's pairs colocated in one partition.

    These pairs rarely repeat within a map task. Colocated, they compress well, and the top-k limit
    applies before the next shuffle. Pairs of large sets do repeat, so they are aggregated map-side
    and partitioned by pair, which also avoids skew from a set that contains every member.
    """
    num_partitions = get_shuffle_partitions(pairs)
    is_small = col("size") <= _FEW_MEMBERS_PER_TASK * num_partitions
    # Partial and final aggregation share a task's memory here, so double the partition count.
    small_set_pairs = pairs.filter(is_small).repartition(2 * num_partitions, "set")
    large_set_pairs = pairs.filter(~is_small)
    return _aggregate_overlaps(small_set_pairs, min_shared).union(
        _aggregate_overlaps(large_set_pairs, min_shared)
    )


def _select_top_neighbours(overlaps: DataFrame, count: int) -> DataFrame:
    """Return each set's top ``count`` neighbours by Jaccard similarity."""
    left = col("set")
    right = col("other_set")
    shared = col("ordinary") + col("broad")
    scored = overlaps.select(
        inline(
            array(
                named_struct(set=left, other_set=right),
                named_struct(set=right, other_set=left),
            )
        ),
        shared.alias("shared"),
        (shared / (col("size") + col("other_size") - shared)).alias("similarity"),
    )
    return top_n_per_group(
        scored, ["set"], [desc("similarity"), asc("other_set")], count
    )


def _as_partners(entries: DataFrame) -> DataFrame:
    set_columns = [
        column
        for column in ("set", "size", "mask", "floor")
        if column in entries.columns
    ]
    return entries.select(
        "member", "band", *(col(c).alias(f"other_{c}") for c in set_columns)
    )


def _is_infrequent_member() -> Column:
    return isnull("broad_from_here")
