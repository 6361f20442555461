"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs independent minhashes for each hash table. Here each document has a left and
a right collection of half keys, and every (left, right) pair is the key for one table, so 576
tables of eight minhashes cost 192 hashes instead of 4,608. See Andoni and Indyk, "Efficient
Algorithms for Substring Near Neighbor Problem", SODA 2006. Every candidate pair is verified against
the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playstar.llm import clusters
from playstar.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    sizes_to_offsets,
    is_run_start,
)
from playstar.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    store,
    with_arrow_columns,
)
from playstar.llm.shared_keys import shared_records
from playstar.llm.text import split_words
from playstar.sources.scratch import release

_SHINGLES_PER_PARITY_WORD = 24
_MAX_PARITY_WORDS = 128


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity for two documents to match, as a percentage.
        halves: Number of half keys in each of the two collections.
        hashes_per_half: Number of minhashes per half key.
        crowded: Bucket size above which prefix filtering replaces all-pairs comparison.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 24
    hashes_per_half: int = 4
    crowded: int = 16

    def miss_probability(self, similarity: float) -> float:
        """Return the LSH false negative rate at ``similarity`` (6e-6 at 0.8 with the defaults)."""
        return 1 - (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and compared in full. A text that is
    null or has no words matches nothing. A row is kept if its id equals its component id. Rows with
    duplicate ids are each clustered by their own text. Rows with a null id are excluded from
    clustering: they are kept and get a null component id.
    """
    texts = select_keyed_texts(docs)
    sketches = store(_compute_sketches(texts, config))
    # Collapse all documents with identical shingle sets into a single graph node.
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    nodes = store(
        valid_sketches.groupBy("digest")
        .agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first"), first("halves").alias("halves")
        )
        .select(
            "digest", "first.*", "halves", monotonically_increasing_id().alias("node")
        )
    )
    half_keys = store(_find_shared_half_keys(nodes, config))
    candidate_keys = nodes.join(half_keys, "node", "left_semi").select(
        "node", *DOCUMENT_KEY
    )
    candidates = store(texts.join(candidate_keys, DOCUMENT_KEY).select("node", "text"))
    roots = clusters.cluster_candidates(
        _assign_lsh_buckets(half_keys),
        lambda pairs: _verify_pairs(pairs, candidates, config),
        lambda unresolved: _verify_pairs(
            _remaining_pairs(unresolved, candidates, config), candidates, config
        ),
    )

    clustered = store(
        clusters.with_root(nodes.select("node", "digest", "doc_id"), roots)
    )
    component_ids = store(
        clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    component_by_digest = clustered.join(component_ids, "root").select(
        "digest", "component_id"
    )
    doc_digests = sketches.select(*DOCUMENT_KEY, "digest", "n_shingles").distinct()
    results = store(
        doc_digests.join(component_by_digest, "digest", "left").drop("digest")
    )
    release(sketches, nodes, half_keys, candidates, roots, clustered, component_ids)

    def component_id(result: Column) -> Column:
        return when(
            result["doc_id"].isNotNull(),
            least(result["component_id"], result["doc_id"]),
        )

    return join_document_results(
        docs,
        results,
        n_shingles=lambda result: result["n_shingles"],
        component_id=component_id,
        kept=lambda result: component_id(result).eqNullSafe(result["doc_id"]),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    words_remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(hashes)
    )
    shingles = hashes
    for shift in range(1, shingle_words):
        shingles = mix64(shingles) + np.roll(hashes, -shift) * (words_remaining > shift)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        doc_shingles = np.sort(
            shingles[start:end][: max(end - start - shingle_words + 1, 1)]
        )
        sets.append(doc_shingles[is_run_start(doc_shingles)])
    return sets


def compute_half_keys(sets: list[np.ndarray], config: MinHashConfig) -> np.ndarray:
    """Return one row per set with its left half keys, then its right. Empty sets get zeros."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    values = np.concatenate(sets).astype(np.uint32)
    permuted = np.empty_like(values)
    multipliers = (
        mix64(np.arange(2 * config.halves * config.hashes_per_half)).astype(np.uint32)
        | 1
    )
    minhashes = np.array(
        [
            np.minimum.reduceat(np.multiply(values, m, out=permuted), starts)
            for m in multipliers
        ]
    )
    keys = np.arange(2 * config.halves, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    for minhash_block in np.split(minhashes, config.hashes_per_half):
        keys = mix64(keys + minhash_block)
    result = np.zeros((len(sets), len(keys)), np.int64)
    result[sizes > 0] = keys.T.astype(np.int64)
    return result


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def compute_batch(batch: pa.Array) -> dict:
        sets = shingle_sets(batch, config.shingle_words)
        keys = compute_half_keys(sets, config)
        return {
            "n_shingles": [len(shingle_set) for shingle_set in sets],
            "digest": [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in sets
            ],
            "halves": to_list_array(
                keys.ravel(), np.arange(len(sets) + 1) * keys.shape[1]
            ),
        }

    schema = "n_shingles long, digest binary, halves array<long>"
    return with_arrow_columns(texts, "text", compute_batch, schema).drop("text")


def _find_shared_half_keys(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each node's shared ``left`` and ``right`` half keys; unique keys cannot match."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {
            "key": batch["halves"].flatten().to_numpy(),
            "owner": np.repeat(batch["node"].to_numpy(), 2 * config.halves),
            "is_left": np.tile(
                np.arange(2 * config.halves) < config.halves, len(batch)
            ),
        }

    shared = shared_records(
        nodes.select("node", "halves"),
        extract_keys,
        [("key", "i8"), ("owner", "i8"), ("is_left", "?")],
        nodes.count() * 2 * config.halves,
        lambda records: {
            "node": records["owner"],
            "key": records["key"],
            "is_left": records["is_left"],
        },
        "node long, key long, is_left boolean",
    )
    keys_by_node = shared.groupBy("node").agg(
        collect_list(when(col("is_left"), col("key"))).alias("left"),
        collect_list(when(~col("is_left"), col("key"))).alias("right"),
    )
    return keys_by_node.filter((size("left") > 0) & (size("right") > 0))


def _assign_lsh_buckets(half_keys: DataFrame) -> DataFrame:
    pairs = half_keys.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    return pairs.select(xxhash64("left", "right").alias("bucket"), "node")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * overlap >= config.percent * (len(a) + len(b) - overlap)

    def compute_batch(*text_columns: pa.Array) -> dict:
        sets = [shingle_sets(texts, config.shingle_words) for texts in text_columns]
        return {"is_link": list(map(is_similar, *sets))}

    text_pairs = clusters.with_both_ends(pairs, candidates)
    compared = with_arrow_columns(
        text_pairs, "a_text", compute_batch, "is_link boolean", "b_text"
    )
    return compared.filter("is_link").select("a", "b")


def _remaining_pairs(
    unresolved: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return cross-component pairs: all from small buckets, prefix-filtered from large buckets."""
    is_large_bucket = col("size") > config.crowded
    large_bucket_nodes = store(
        unresolved.filter(is_large_bucket).select("node", "root").distinct()
    )
    if large_bucket_nodes.isEmpty():
        return clusters.cross_component_pairs(unresolved)
    large_bucket_flags = large_bucket_nodes.select("node", lit(True).alias("in_crowd"))
    small_buckets = unresolved.filter(~is_large_bucket).join(
        large_bucket_flags, "node", "left"
    )
    pairs = clusters.cross_component_pairs(
        small_buckets, expr("x.in_crowd IS NULL OR y.in_crowd IS NULL")
    )
    return pairs.union(
        _prefix_filtered_pairs(large_bucket_nodes.join(candidates, "node"), config)
    )


def _prefix_filtered_pairs(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return a superset of the matching cross-component pairs (Xiao et al., WWW 2008).

    With shingles sorted by ascending document frequency, the overlap of two sets is bounded by the
    length of either suffix (``left``) starting at their first common shingle. Only rare shingles
    can therefore produce candidates, and boilerplate shared by all nodes produces none. Parity
    bitmaps prune most pairs that share a rare shingle by chance.
    """

    def compute_batch(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, config.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        return {
            "n": sizes,
            "set": to_list_array(
                np.concatenate(sets).view(np.int64), sizes_to_offsets(sizes)
            ),
            "parity": [_parity_bitmap(shingle_set) for shingle_set in sets],
        }

    def meets_threshold(overlap: Column, size_col: str, other_size_col: str) -> Column:
        total_size = col(size_col) + col(other_size_col)
        return overlap * (100 + config.percent) >= config.percent * total_size

    schema = "n long, set array<long>, parity array<long>"
    sets = store(with_arrow_columns(nodes, "text", compute_batch, schema).drop("text"))
    shingles = sets.select("node", "root", "n", explode("set").alias("bucket"))
    shingle_stats = shingles.groupBy("bucket").agg(
        count("*").alias("users"), F.min("n").alias("least_n")
    )
    shingle_stats = store(shingle_stats.filter("users > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("users"), "bucket")
    suffix_len = col("left")
    prefixes = (
        shingles.join(shingle_stats, "bucket")
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(
            (100 * suffix_len >= config.percent * col("n"))
            & meets_threshold(suffix_len, "n", "least_n")
        )
    )
    unresolved = clusters.find_unresolved_members(prefixes.drop("users", "least_n"))
    with_bitmaps = store(unresolved.join(sets.select("node", "parity"), "node"))
    release(sets, shingle_stats, unresolved)
    passes_positional_filter = meets_threshold(least("x.left", "y.left"), "x.n", "y.n")
    max_overlap = (
        col("x.n")
        + col("y.n")
        - _symmetric_difference_lower_bound("x.parity", "y.parity")
    ) / 2
    return clusters.cross_component_pairs(
        with_bitmaps,
        passes_positional_filter & meets_threshold(max_overlap, "x.n", "y.n"),
    )


def _parity_bitmap(shingle_set: np.ndarray) -> np.ndarray:
    """Hash the set into a power-of-two number of bins and set a bit for each odd count."""
    n_words = min(
        1 << (len(shingle_set) // _SHINGLES_PER_PARITY_WORD).bit_length(),
        _MAX_PARITY_WORDS,
    )
    counts = np.bincount(
        (shingle_set % (64 * n_words)).astype(np.intp), minlength=64 * n_words
    )
    return np.packbits(counts % 2).view(np.int64)


def _symmetric_difference_lower_bound(left_col: str, right_col: str) -> Column:
    """Lower-bound the symmetric difference size by the Hamming distance of two parity bitmaps.

    Each differing bit implies a shingle that is in only one of the sets. A bitmap that is twice as
    long as the other is XOR-folded in half (Sandes et al., Inf. Syst. 2020).
    """
    n_words = least(size(left_col), size(right_col))

    def xor_fold(bitmap_col: str, index: Column) -> Column:
        return get(bitmap_col, index).bitwiseXOR(
            zeroifnull(get(bitmap_col, index + n_words))
        )

    def add_differing_bits(acc: Column, index: Column) -> Column:
        return acc + bit_count(
            xor_fold(left_col, index).bitwiseXOR(xor_fold(right_col, index))
        )

    distance = aggregate(sequence(lit(0), n_words - 1), lit(0), add_differing_bits)
    return when(size(left_col) + size(right_col) <= 3 * n_words, distance).otherwise(0)
