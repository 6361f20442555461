"""Remove exact and near-duplicate lines across a corpus.

Each normalised line gets a SimHash of its words (Charikar, STOC 2002), split into blocks. By the
pigeonhole principle, two hashes share a block if their Hamming distance is less than the number of
blocks. Most near-duplicates differ in more bits than that, so candidates are also generated from
the blocking keys in :mod:`playstar.llm.line_segments`. Candidate pairs are verified by edit
similarity, and only the first occurrence in each connected component is kept.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playstar.llm import clusters, line_pairs
from playstar.llm.arrays import mix64, indices_within_groups, is_run_start
from playstar.llm.corpus import (
    COMPACT_PARQUET_OPTIONS,
    DOCUMENT_KEY,
    join_document_results,
    bucketed,
    select_keyed_texts,
    store,
    with_arrow_columns,
)
from playstar.llm.edit_similarity import are_similar
from playstar.llm.expressions import bind
from playstar.llm.line_segments import LENGTH_BANDS, segment_keys
from playstar.llm.shared_keys import shared_records
from playstar.llm.text import (
    LETTER_OR_DIGIT,
    chunk_batches,
    split_words,
    to_string_list,
)
from playstar.operators.frames import get_shuffle_partitions, union_all
from playstar.sources.scratch import release

_SPACE = ord(" ")
_SIGNS_TO_SPACES = bytes(
    b if LETTER_OR_DIGIT[b] or b == ord("\n") else _SPACE for b in range(256)
)
_WORD_BITS = 32
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_VOTES_PER_BYTE = 255
_CHARS_PER_BUCKET = 1 << 24
_KEYS_PER_SENDER = 2_000_000
# Shuffle size of one key record, expressed in characters of line text.
_CHARS_PER_KEY = 8
_MAX_BUCKETS = 100_000
_MIN_WAVE_CHARS = 1 << 27


@dataclass(frozen=True)
class LineDedupConfig:
    """Matching criteria for near-duplicate lines.

    Attributes:
        percent: Minimum edit similarity between normalised lines, as a percentage.
        blocks: Number of 32-bit SimHash blocks. Must be even. More blocks improve recall for less
            similar lines.
        max_distance: Maximum Hamming distance over the first 64 bits. Avoids computing the edit
            distance for chance block collisions. Does not apply to lines that share a segment.
    """

    percent: int = 80
    blocks: int = 16
    max_distance: int = 20


def remove_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``removed_lines`` columns.

    Lines are split on line feeds and numbered from 0. For comparison, they are lowercased, ASCII
    punctuation is replaced with spaces, and whitespace is collapsed. Each cluster keeps its first
    occurrence by ``doc_id`` and line number, so duplicates within a document are also removed.
    Lines without a letter or digit are always kept.

    Null text stays null and has zero lines. Identical rows get the same result and are not
    deduplicated against each other. Rows with a null ID are unchanged and do not affect other rows.
    """
    texts = select_keyed_texts(docs).dropna(subset="doc_id")
    lines = _normalised_lines(texts).withColumn("node", monotonically_increasing_id())
    lines = store(lines.withColumn("chars", length("line")), **COMPACT_PARQUET_OPTIONS)
    # Collapse exact duplicates into a single graph node.
    nodes = lines.groupBy("digest").agg(count("*"), F.min("node"), F.min("chars"))
    nodes = store(nodes.toDF("digest", "n", "node", "chars"), **COMPACT_PARQUET_OPTIONS)
    occurrences = store(
        lines.select(*DOCUMENT_KEY, "line_no", "digest"), **COMPACT_PARQUET_OPTIONS
    )
    total_chars = nodes.agg(F.sum("chars")).first()[0] or 0
    n_buckets = min(
        max(get_shuffle_partitions(docs), total_chars // _CHARS_PER_BUCKET),
        _MAX_BUCKETS,
    )
    distinct_lines = lines.select("node", "chars", "line").repartition(
        n_buckets, "node"
    )
    distinct_lines = distinct_lines.join(
        nodes.hint("shuffle_hash"), "node", "left_semi"
    )
    with bucketed(distinct_lines, n_buckets, "node", order="chars") as node_lines:
        release(lines)
        roots = _cluster_similar_lines(
            node_lines, nodes.select("node", "chars"), total_chars, config
        )
    removals = _find_lines_to_remove(occurrences, nodes, roots)
    release(occurrences, nodes, roots)

    return join_document_results(
        docs,
        removals,
        text=lambda result: _remove_lines(col("text"), result["removed"]),
        n_lines=lambda _: zeroifnull(regexp_count("text", lit("\n")) + 1).cast("long"),
        removed_lines=lambda result: coalesce(result["removed"], array()),
    )


def compute_simhashes(lines: pa.Array, n_blocks: int) -> np.ndarray:
    """Return the SimHash of each non-empty line's distinct words as a row of 32-bit blocks."""
    words = split_words(lines)
    row_word_keys = np.sort(
        words.rows.astype(np.uint64) << _WORD_BITS | words.hashes() >> _WORD_BITS
    )
    row_word_keys = row_word_keys[is_run_start(row_word_keys)]
    features = mix64(row_word_keys << _WORD_BITS)
    word_counts = np.bincount((row_word_keys >> _WORD_BITS).astype(np.int64))

    # Pack eight one-byte bit counters into each uint64. Sum words in chunks to avoid overflow.
    positions = indices_within_groups(word_counts)
    chunk_starts = np.flatnonzero(positions % _VOTES_PER_BYTE == 0)
    bit_counts = np.empty((len(chunk_starts), n_blocks // 2, 8), np.uint64)
    for part in range(n_blocks // 2):
        features = mix64(features)
        for bit in range(8):
            bit_counts[:, part, bit] = np.add.reduceat(
                features >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_starts
            )
    bit_counts = bit_counts.reshape(len(chunk_starts), -1).view(np.uint8)
    is_first = positions[chunk_starts] == 0
    totals = bit_counts[is_first].astype(np.int32)
    np.add.at(totals, np.cumsum(is_first)[~is_first] - 1, bit_counts[~is_first])
    return np.packbits(
        totals > (word_counts // 2).astype(np.int32)[:, None], axis=1
    ).view(np.uint32)


def _normalise(texts: pa.Array) -> list[list[bytes]]:
    """Split each text into lines of lowercase words separated by single spaces."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(
        b"\0".join(text.translate(_SIGNS_TO_SPACES) for text in lowered), np.uint8
    )
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] > _SPACE
    collapsed = data[keep_mask].tobytes().split(b"\0")
    return [[line.rstrip(b" ") for line in text.split(b"\n")] for text in collapsed]


def _normalised_lines(texts: DataFrame) -> DataFrame:
    def explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, size=1 << 18):
            records = [
                (row, line_no, line)
                for row, lines in enumerate(_normalise(batch["text"]))
                for line_no, line in enumerate(lines)
                if line
            ]
            if not records:
                continue
            rows, line_numbers, lines = zip(*records)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(pa.array(rows)) for name in DOCUMENT_KEY},
                    "line_no": pa.array(line_numbers, pa.int32()),
                    "digest": [
                        hashlib.blake2b(line, digest_size=16).digest() for line in lines
                    ],
                    "line": pa.array(lines, pa.string()),
                }
            )

    schema = "doc_id long, text_hash long, line_no int, digest binary, line string"
    return texts.mapInArrow(explode_lines, schema)


def _find_lines_to_remove(
    occurrences: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each document's ``removed`` line numbers. Only duplicated lines are considered."""
    clustered = roots.union(roots.select("root", "root").distinct())
    duplicate_nodes = nodes.join(clustered, "node", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicate_nodes = duplicate_nodes.select(
        "digest", coalesce("root", "node").alias("root")
    )
    duplicates = store(
        occurrences.join(duplicate_nodes, "digest").drop("digest"),
        **COMPACT_PARQUET_OPTIONS,
    )
    sort_key = struct("doc_id", "line_no", "text_hash")
    first_occurrences = store(
        duplicates.groupBy("root").agg(F.min(sort_key).alias("keeper"))
    )
    to_remove = duplicates.join(first_occurrences, "root").filter(
        sort_key != col("keeper")
    )
    removed = sort_array(collect_set("line_no")).alias("removed")
    removals = store(to_remove.groupBy(*DOCUMENT_KEY).agg(removed))
    release(duplicates, first_occurrences)
    return removals


def _cluster_similar_lines(
    node_lines: DataFrame, sizes: DataFrame, chars: int, config: LineDedupConfig
) -> DataFrame:
    """Map each near-duplicate ``node`` to its cluster ``root``.

    Large shuffles run in sequential batches to limit disk usage.
    """
    rule = line_pairs.MatchRule(config.percent, config.max_distance)
    batch_chars = max(chars * 3 // 4, _MIN_WAVE_CHARS)
    candidate_dfs = [
        store(
            _simhash_candidates(node_lines, sizes.count(), config, rule),
            **COMPACT_PARQUET_OPTIONS,
        )
    ]
    for bands, n_keys in _plan_shuffle_batches(
        sizes, rule.percent, batch_chars // _CHARS_PER_KEY
    ):
        candidate_dfs.append(
            store(
                _segment_candidates(node_lines, rule, bands, n_keys),
                **COMPACT_PARQUET_OPTIONS,
            )
        )
    candidates = union_all(
        [df.withColumn("family", lit(i)) for i, df in enumerate(candidate_dfs)]
    )
    members = candidates.filter("a IS NULL").drop("a", "b")
    pairs = candidates.filter("a IS NOT NULL").select("a", "b").distinct()
    edge_dfs = []

    def verify(pairs: DataFrame) -> DataFrame:
        edge_dfs.extend(
            batches := _verify_pairs(pairs, node_lines, config, batch_chars)
        )
        return union_all(batches)

    initial_roots = clusters.cluster_by_leaders(members, verify, pairs)
    clustered = clusters.with_root(members, initial_roots)
    cross_edges = line_pairs.find_cross_component_edges(
        clustered, node_lines, rule, batch_chars
    )
    roots = clusters.connected_components(
        union_all([initial_roots.toDF("a", "b"), *cross_edges])
    )
    release(*candidate_dfs, *edge_dfs, initial_roots, *cross_edges)
    return roots


def _coalesce_map_tasks(node_lines: DataFrame, keys: int) -> DataFrame:
    """Coalesce small buckets into fewer map tasks, since every mapper writes to every reducer."""
    parallelism = node_lines.sparkSession.sparkContext.defaultParallelism
    return node_lines.coalesce(max(parallelism, keys // _KEYS_PER_SENDER))


def _band_length_bounds(band: tuple[int, int], percent: int) -> tuple[int, int]:
    """Return the minimum and maximum length of a line that can be part of a pair in the band."""
    return band[0] * percent // 100, band[1] - 1


def _plan_shuffle_batches(
    sizes: DataFrame, percent: int, max_keys: int
) -> list[tuple[list, int]]:
    """Pack non-empty length bands into shuffle batches, returning (bands, key count) for each.

    Key counts are rough estimates, since they only determine the number of shuffles and tasks.
    """
    estimates = [
        when(
            col("chars").between(*_band_length_bounds(band, percent)),
            expr("greatest(40, chars div 12)") if band[0] else lit(300),
        )
        for band in LENGTH_BANDS
    ]
    batches = []
    for band, n_keys in zip(LENGTH_BANDS, sizes.agg(*map(F.sum, estimates)).first()):
        if not n_keys:
            continue
        bands, batch_keys = (
            batches.pop()
            if batches and batches[-1][1] + n_keys <= max_keys
            else ([], 0)
        )
        batches.append(([*bands, band], batch_keys + n_keys))
    return batches


def _simhash_candidates(
    node_lines: DataFrame,
    n_lines: int,
    config: LineDedupConfig,
    rule: line_pairs.MatchRule,
) -> DataFrame:
    """Return candidate pairs or bucket members for each SimHash block shared by multiple lines."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in chunk_batches([batch], "line", 1 << 18):
            blocks = compute_simhashes(chunk["line"], config.blocks)
            indexed_blocks = np.arange(config.blocks, dtype=np.uint64) << 32 | blocks
            yield {
                "key": mix64(indexed_blocks.ravel()).view(np.int64),
                "owner": np.repeat(chunk["node"].to_numpy(), config.blocks),
                "head": np.repeat(blocks.view(np.int64)[:, 0], config.blocks),
            }

    return shared_records(
        _coalesce_map_tasks(node_lines, n_lines * config.blocks),
        extract_keys,
        [("key", "i8"), ("owner", "i8"), ("head", "i8")],
        n_lines * config.blocks,
        partial(line_pairs.pairs_or_members, rule=rule),
        line_pairs.CANDIDATE_SCHEMA,
    )


def _segment_candidates(
    node_lines: DataFrame,
    rule: line_pairs.MatchRule,
    bands: list[tuple[int, int]],
    estimated_keys: int,
) -> DataFrame:
    """Return candidate pairs or bucket members for each shared segment key in adjacent bands."""
    bounds = [_band_length_bounds(band, rule.percent) for band in bands]

    def extract_keys(batch: pa.RecordBatch) -> Iterator[dict]:
        lengths = batch["chars"].to_numpy()
        for band, (min_length, max_length) in zip(bands, bounds):
            band_rows = batch.filter((min_length <= lengths) & (lengths <= max_length))
            for chunk in chunk_batches([band_rows], "line", 1 << 17):
                for keys in segment_keys(
                    to_string_list(chunk["line"]), rule.percent, band
                ):
                    yield {**keys, "owner": chunk["node"].to_numpy()[keys["row"]]}

    lines_in_range = node_lines.filter(
        col("chars").between(bounds[0][0], bounds[-1][1])
    )
    return shared_records(
        _coalesce_map_tasks(lines_in_range, estimated_keys),
        extract_keys,
        [
            ("key", "i8"),
            ("owner", "i8"),
            ("chars", "i4"),
            ("low", "i4"),
            ("high", "i4"),
        ],
        estimated_keys,
        partial(line_pairs.pairs_or_members, rule=rule),
        line_pairs.CANDIDATE_SCHEMA,
    )


def _verify_pairs(
    pairs: DataFrame, node_lines: DataFrame, config: LineDedupConfig, batch_chars: int
) -> list[DataFrame]:
    """Return the pairs that meet the edit similarity threshold.

    Results are materialised in batches because every pair shuffles the text of a line.
    """

    def check_similarity(a: pa.Array, b: pa.Array) -> dict:
        return {
            "is_link": are_similar(to_string_list(a), to_string_list(b), config.percent)
        }

    longer = greatest("a_chars", "b_chars")
    shorter = least("a_chars", "b_chars")
    has_similar_length = 100 * shorter.cast("long") >= config.percent * longer.cast(
        "long"
    )
    # Shuffle the pairs to their endpoints' buckets to avoid shuffling the length of every line.
    for side in "ab":
        sizes = node_lines.select("node", "chars").toDF(side, f"{side}_chars")
        pairs = pairs.hint("shuffle_hash").join(sizes, side)
    pairs = store(pairs.filter(has_similar_length), **COMPACT_PARQUET_OPTIONS)
    a_lines, b_lines = (
        node_lines.select("node", "line").toDF(side, f"{side}_line") for side in "ab"
    )
    n_batches = max(
        1, math.ceil((pairs.agg(2 * F.sum(longer)).first()[0] or 0) / batch_chars)
    )
    edge_dfs = []
    for batch_id in range(n_batches):
        batch_pairs = pairs.filter(pmod(xxhash64("a"), lit(n_batches)) == batch_id)
        # Store these lines unbucketed so AQE can split the skewed partition of a cluster leader.
        b_nodes = batch_pairs.select("b").distinct().hint("shuffle_hash")
        batch_b_lines = store(
            b_lines.join(b_nodes, "b", "left_semi"), **COMPACT_PARQUET_OPTIONS
        )
        pair_texts = (
            batch_pairs.hint("shuffle_hash").join(a_lines, "a").join(batch_b_lines, "b")
        )
        compared = with_arrow_columns(
            pair_texts, "a_line", check_similarity, "is_link boolean", "b_line"
        )
        edge_dfs.append(store(compared.filter("is_link").select("a", "b")))
        release(batch_b_lines)
    release(pairs)
    return edge_dfs


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(keep_indices, lambda line_no: lines[line_no]), "\n")

    return when(removed.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining)
    )
