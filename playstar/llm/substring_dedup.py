"""Exact substring deduplication: remove long byte strings that also occur in an earlier document.

Duplicates are found with a :mod:`suffix array <playstar.llm.suffix_array>`. Two steps reduce its
input without changing the result. First, each byte window selects a content-defined anchor (a
mod-minimizer; Groot Koerkamp and Pibiri, WABI 2024). A window whose anchor occurs in no other
document cannot be a duplicate and is skipped. Second, identical passages are deduplicated so that
only the earliest is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playstar.llm import suffix_array
from playstar.llm.arrays import GOLDEN_GAMMA, to_binary_array, group_by, is_run_start
from playstar.llm.block_sort import SortLimits
from playstar.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    store,
    with_arrow_columns,
)
from playstar.llm.shared_keys import shared_records
from playstar.llm.text import (
    to_byte_buffer,
    uint64_windows,
    hash_windows,
    chunk_batches,
)
from playstar.operators.frames import get_shuffle_partitions
from playstar.sources.scratch import release

_MIN_WAVE_BYTES = 1 << 28
_ANCHOR_BATCH_BYTES = 1 << 17
_MAX_ANCHOR_CANDIDATES = 100
# On average, one in this many anchors starts a passage, so near-duplicates share many passages.
_ANCHORS_PER_PASSAGE = 32
_MAX_PASSAGE_WINDOWS = 1 << 16
_BYTES_PER_SHARD = 1 << 25
_PRIME = 2**31 - 1
_WINDOW_RUN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", "i4"), ("count", "u1"), ("cuts", "?")]
)
_PASSAGES_PER_BATCH = 5_000
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text_hash": "int64",
        "at": "int64",
        "data": "binary",
        "copied": "int64",
    }
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Match length and sort limits for substring deduplication. Only ``length`` affects results.

    Attributes:
        length: Minimum length of a duplicate substring, in bytes.
        range_size: Number of suffixes a task sorts at once. Each needs about 150 bytes of memory.
        wave_share: Shuffle budget for each suffix array wave, relative to the corpus size in bytes.
    """

    length: int = 50
    range_size: int = 1_000_000
    wave_share: float = 1.0


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add ``removed_spans`` (``start`` and ``end`` as UTF-8 byte offsets) and ``kept_bytes``.

    A byte is removed if it lies in a substring of ``config.length`` bytes that also occurs in the
    original text of a document with a smaller ``doc_id``. Spans are maximal and sorted, and may
    split a multi-byte character. Texts are searched in full; nothing is removed from those that are
    null, empty or shorter than ``config.length``. Rows with the same ID are not matched against
    each other, and rows with a null ID are excluded from matching.

    ``docs`` is read several times and must have a deterministic row order across task retries.
    A file scan does; materialize shuffle output first.
    """
    texts = select_keyed_texts(docs).dropna()
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    limits = SortLimits(
        config.range_size, int(max(n_bytes, _MIN_WAVE_BYTES) * config.wave_share)
    )
    passages = _find_candidate_passages(texts, n_bytes, config.length)
    packed = suffix_array.pack_strings(
        passages.dropna(subset="data").drop("copied"), "doc_id", limits
    )
    passage_spans = store(
        passages.filter("copied > 0").select(*packed.labels, lit(0), "copied")
    )
    release(passages)

    substring_spans = suffix_array.find_duplicate_spans(packed, config.length, limits)
    span = struct(*((col("at") + col(name)).alias(name) for name in ("start", "end")))
    by_document = substring_spans.union(passage_spans).groupBy(*DOCUMENT_KEY)
    doc_spans = store(by_document.agg(sort_array(collect_list(span)).alias("spans")))
    release(passage_spans, substring_spans)

    annotated = join_document_results(
        docs, doc_spans, removed_spans=lambda result: result["spans"]
    )
    schema = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    return with_arrow_columns(annotated, "text", _remove_spans, schema, "removed_spans")


def find_anchor_runs(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Return runs of consecutive windows that share an anchor, with the anchor hash as ``key``.

    Each window takes the minimum hash of the 8-byte strings at its first ``2 * n_candidates``
    offsets. Its anchor starts at that offset modulo ``n_candidates``, which keeps anchors long and
    sparse.
    """
    data, bounds = to_byte_buffer(texts)
    n_candidates = _num_anchor_candidates(length)
    windows = np.arange(max(len(data) - length + 1, 0), dtype=np.uint32)
    anchors = windows
    if n_candidates > 1:
        minima = uint64_windows(data) * GOLDEN_GAMMA
        minima.view("<u4")[::2] = np.arange(len(minima), dtype=np.uint32)
        covered = 1
        while step := min(covered, 2 * n_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors = minima[: len(windows)].astype(np.uint32)
        anchors -= np.uint32(n_candidates) * (anchors - windows >= n_candidates)

    is_start = is_run_start(anchors)
    is_start[bounds[bounds < len(windows)]] = True
    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.append(starts[1:], len(windows))
    counts = np.minimum(ends, bounds[rows + 1] - length + 1) - starts
    starts = starts[counts > 0]
    rows = rows[counts > 0]
    counts = counts[counts > 0]
    keys = hash_windows(data, anchors[starts], length - n_candidates + 1)
    return {"key": keys, "row": rows, "start": starts - bounds[rows], "count": counts}


def _num_anchor_candidates(length: int) -> int:
    return max(1, min((length - 7) // 2, 3 * length // 8, _MAX_ANCHOR_CANDIDATES))


def _find_candidate_passages(texts: DataFrame, n_bytes: int, length: int) -> DataFrame:
    """Return passages (bytes ``data``, offset ``at``) covering all windows with a shared anchor.

    A passage that duplicates an earlier one in the same shard stores only its length, in
    ``copied``. This limits each distinct passage to one occurrence per shard.
    """
    n_shards = max(get_shuffle_partitions(texts), n_bytes // _BYTES_PER_SHARD)

    def extract_anchor_runs(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in chunk_batches([batch], size=_ANCHOR_BATCH_BYTES):
            runs = find_anchor_runs(chunk["text"], length)
            yield {"owner": chunk["doc_id"].to_numpy()[runs.pop("row")], **runs}

    def pack_runs_by_shard(records: np.ndarray) -> dict:
        order, shard_ids, offsets = group_by(
            (records["owner"] % _PRIME % n_shards).astype(np.int32)
        )
        is_boundary = (records["key"] >> 32) % _ANCHORS_PER_PASSAGE == 0
        fields = [records["owner"], records["start"], records["count"], is_boundary]
        runs = np.rec.fromarrays(fields, dtype=_WINDOW_RUN_DTYPE).take(order)
        return {"shard": shard_ids, "stretches": to_binary_array(runs, offsets)}

    shared_runs = shared_records(
        texts.select("doc_id", "text"),
        extract_anchor_runs,
        [("key", "u8"), ("owner", "i8"), ("start", "i4"), ("count", "u1")],
        n_bytes * 3 // (2 * _num_anchor_candidates(length) + 1),
        pack_runs_by_shard,
        "shard int, stretches binary",
    )
    shared_runs = store(shared_runs)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in chunk_batches(batches) for row in chunk.to_pylist())
        for _, shard_rows in groupby(rows, key=lambda row: row["shard"]):
            for batch in batched(
                _extract_shard_passages(shard_rows, length), _PASSAGES_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*batch)), _PASSAGE_SCHEMA)

    shard = pmod(pmod("doc_id", _PRIME), n_shards).cast("int")
    sharded = texts.withColumns({"shard": shard, "text": col("text").cast("binary")})
    sharded = sharded.unionByName(
        shared_runs, allowMissingColumns=True
    ).repartitionById(n_shards, "shard")
    sharded = sharded.sortWithinPartitions("shard", *DOCUMENT_KEY)
    passages = store(
        sharded.mapInArrow(extract_passages, from_arrow_schema(_PASSAGE_SCHEMA))
    )
    release(shared_runs)
    return passages


def _extract_shard_passages(rows: Iterator[dict], length: int) -> Iterator[tuple]:
    """Yield a shard's passages. ``rows`` must list its window runs first, then documents by ID."""
    first_doc_by_passage: dict[bytes, int] = {}
    bounds_by_doc: dict[int, list[tuple[int, int]]] = {}
    for (doc_id, text_hash), group in groupby(
        rows, key=lambda r: (r["doc_id"], r["text_hash"])
    ):
        if doc_id is None:
            bounds_by_doc = _passage_bounds(
                b"".join(row["stretches"] for row in group), length
            )
            continue
        text = next(group)["text"]
        for start, end in bounds_by_doc.get(doc_id, ()):
            if len(data := text[start:end]) >= length:
                is_duplicate = first_doc_by_passage.setdefault(data, doc_id) < doc_id
                yield doc_id, text_hash, start, *(
                    (None, len(data)) if is_duplicate else (data, 0)
                )


def _passage_bounds(
    packed_runs: bytes, length: int
) -> dict[int, list[tuple[int, int]]]:
    """Merge each document's adjacent window runs into passage byte ranges."""
    runs = np.frombuffer(packed_runs, _WINDOW_RUN_DTYPE)
    doc_ids, doc_indices = np.unique(runs["doc_id"], return_inverse=True)
    positions = doc_indices << 32 | runs["start"]
    order = np.argsort(positions)
    starts = positions[order]
    ends = np.maximum.accumulate((positions + runs["count"])[order])
    is_start = is_run_start(starts // _MAX_PASSAGE_WINDOWS)
    is_start |= runs["cuts"][order] & is_run_start(starts)
    is_start[1:] |= starts[1:] > ends[:-1]
    doc_indices, starts = np.divmod(starts[is_start], 1 << 32)
    ends = ends[np.roll(is_start, -1)] % (1 << 32) + length - 1

    bounds_by_doc: dict[int, list[tuple[int, int]]] = {}
    for doc_id, start, end in zip(
        doc_ids[doc_indices].tolist(), starts.tolist(), ends.tolist()
    ):
        bounds_by_doc.setdefault(doc_id, []).append((start, end))
    return bounds_by_doc


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> dict:
    removed_spans, kept_bytes = [], []
    for text, spans in zip(
        texts.cast(pa.binary()).to_pylist(), sorted_spans.to_pylist()
    ):
        merged: list[dict] = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(s["start"] for s in merged), None],
        )
        removed_spans.append(merged)
        kept_bytes.append(b"".join((text or b"")[start:end] for start, end in gaps))
    return {
        "removed_spans": pa.array(removed_spans, sorted_spans.type),
        "kept_bytes": kept_bytes,
    }
