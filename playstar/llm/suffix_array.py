"""Build a generalized suffix array with a distributed difference-cover (DC3) algorithm.

The triples at positions 1 and 2 modulo 3 are sorted and assigned lexicographic names. The suffixes
of this reduced string are ranked recursively. Any two suffixes can then be compared using at most
two symbols and one of those ranks, which allows the remaining third to be merged in.
See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", JACM 53, 2006, and
Kulla and Sanders, "Scalable Parallel Suffix Array Construction", Parallel Computing 33, 2007.
Every sort and merge is distributed across the cluster.

Finding duplicates only requires sorting suffixes up to the match length. The recursion therefore
stops once a few names cover that depth, strings need no separators, and suffixes that are equal up
to that depth may appear in any order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from playstar.llm.arrays import (
    to_binary_array,
    encode_sort_keys,
    dense_ranks,
    from_binary_array,
    sizes_to_offsets,
    indices_within_groups,
    lexsort_rows,
    is_run_start,
)
from playstar.llm.block_sort import (
    BlockTable,
    SortEntries,
    SortLimits,
    pack_offsets,
    map_blocks,
    sort_in_waves,
    unpack_offsets,
)
from playstar.llm.corpus import store
from playstar.llm.text import to_byte_buffer, hash_windows
from playstar.operators.frames import get_shuffle_partitions

_DIRECT_DEPTH = 6
_RANGES_PER_BLOCK = 3
_BLOCKS_PER_BUCKET = 6
_MAX_BUCKETS = 100_000
_BLOCK_SCHEMA = """
    block long, n_strings long, n_bytes long,
    data binary, sizes binary, owners binary, members binary
"""


@dataclass(frozen=True)
class _BlockArrays:
    """One array of integers below ``bound`` per block, decoded from its ``rows`` by ``read``."""

    table: BlockTable
    rows: DataFrame
    read: Callable[[pa.Table], np.ndarray]
    bound: int

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.bound - 1)


@dataclass(frozen=True)
class _BlockText(_BlockArrays):
    """Symbol arrays. ``read`` also returns a mask of needed suffixes; both counts are estimates."""

    read: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    n_symbols: int
    n_needed: int


@dataclass(frozen=True)
class PackedStrings:
    """Byte strings concatenated into blocks, ready for sorting."""

    blocks: BlockTable
    labels: list[str]
    owners: range
    n_strings: int
    n_bytes: int


def pack_strings(
    strings: DataFrame, owner_col: str, limits: SortLimits
) -> PackedStrings:
    """Pack binary ``data`` values into blocks, keeping the other (long) columns as labels.

    Each value must be much smaller than a block. ``owner_col`` names the label that identifies the
    owner. Identical strings hash to the same block, where they are stored once.
    """
    labels = [
        owner_col,
        *(name for name in strings.columns if name not in (owner_col, "data")),
    ]
    stats = strings.agg(
        F.sum(F.length("data")), F.min(owner_col), F.max(owner_col)
    ).first()
    n_bytes, min_owner, max_owner = (value or 0 for value in stats)

    def pack_block(rows: pa.Table) -> dict:
        rows = rows.sort_by([(name, "ascending") for name in labels])
        encoded = rows["data"].combine_chunks().dictionary_encode()
        data, bounds = to_byte_buffer(encoded.dictionary)
        members = np.stack([encoded.indices, *(rows[name] for name in labels)])
        owners = members[1, np.unique(members[0], return_index=True)[1]]
        arrays = {"sizes": np.diff(bounds), "owners": owners, "members": members}
        counts = {"n_strings": [len(owners)], "n_bytes": [len(data)]}
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        return {"block": rows["block"][:1], **counts, "data": [data], **packed}

    spark = strings.sparkSession
    n_blocks = max(1, math.ceil(n_bytes / limits.range_size / _RANGES_PER_BLOCK))
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(strings)
    )
    n_buckets = parallelism * math.ceil(n_blocks / _BLOCKS_PER_BUCKET / parallelism)
    table = BlockTable(spark, n_blocks, min(n_buckets, n_blocks, _MAX_BUCKETS))
    with_block_id = strings.withColumn("block", pmod(xxhash64("data"), n_blocks))
    table.append(map_blocks([with_block_id], pack_block, _BLOCK_SCHEMA))
    sizes = table.read().agg(F.sum("n_strings"), F.sum("n_bytes")).first()
    return PackedStrings(
        table, labels, range(min_owner, max_owner + 1), *(size or 0 for size in sizes)
    )


def find_duplicate_spans(
    strings: PackedStrings, length: int, limits: SortLimits
) -> DataFrame:
    """Return the labels, ``start`` and ``end`` of spans duplicated from a smaller owner ID.

    The spans may overlap. Together they cover every substring of ``length`` bytes that also occurs
    under a smaller owner ID. Every string must be at least ``length`` bytes long. The input block
    table is dropped, so ``strings`` cannot be reused.
    """
    blocks = strings.blocks
    labels = strings.labels
    min_owner = strings.owners.start
    owner_dtype = np.min_scalar_type(strings.owners.stop - 1 - min_owner)

    def read_text(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sizes = _decode_array(rows, "sizes")
        runs = np.stack(
            [sizes - length + 1, np.full_like(sizes, length - 1)], axis=1
        ).ravel()
        return _decode_array(rows, "data", np.uint8), np.repeat(
            np.tile([True, False], len(sizes)), runs
        )

    n_windows = strings.n_bytes - strings.n_strings * (length - 1)
    text_rows = blocks.read().select("block", "data", "sizes", "owners")
    text = _BlockText(blocks, text_rows, read_text, 256, strings.n_bytes, n_windows)
    sample = _rank_sample(text, length, limits)
    read_sample = sample.read

    def build_entries(rows: pa.Table, sample_rows: pa.Table) -> list[SortEntries]:
        owners = (_decode_array(rows, "owners") - min_owner).astype(owner_dtype)
        data = rows["data"][0].as_py()
        byte_owners = np.repeat(owners, _decode_array(rows, "sizes"))

        def build_extra_fields(offsets: np.ndarray) -> dict:
            return {
                "owner": byte_owners[offsets],
                "prefix": hash_windows(data, offsets, length),
            }

        entries_by_residue = _build_merge_entries(
            *read_text(rows), read_sample(sample_rows), length
        )
        return [
            replace(entries, extras=build_extra_fields)
            for entries in entries_by_residue
        ]

    waves = sort_in_waves(
        [text.rows, sample.rows],
        blocks.blocks,
        build_entries,
        np.dtype(
            [
                ("prefix", "u8"),
                ("owner", owner_dtype),
                *_merge_record_fields(text, sample),
            ]
        ),
        n_windows,
        limits,
        _compare_neighbours,
        "block long, offsets binary, prefix long, owner long",
    )
    candidates = _materialize_waves(blocks, waves)
    sample.table.drop()
    spans = map_blocks(
        [blocks.read().drop("data"), _resolve_range_boundaries(candidates.read())],
        lambda rows, duplicates: _duplicates_to_spans(rows, duplicates, labels, length),
        ", ".join(f"{name} long" for name in (*labels, "start", "end")),
    )
    spans = store(spans)
    blocks.drop()
    candidates.drop()
    return spans


def _rank_suffixes(text: _BlockText, depth: int, limits: SortLimits) -> _BlockArrays:
    """Rank the needed suffixes by their first ``depth`` symbols."""
    read_text = text.read
    if depth <= _DIRECT_DEPTH:

        def build_windows(rows: pa.Table) -> SortEntries:
            symbols, is_needed = read_text(rows)
            padded = np.pad(symbols, (0, depth))
            columns = [padded[step:][: len(symbols)] for step in range(depth)]
            return _build_tuple_entries(
                columns, np.arange(len(symbols), dtype=np.uint32), is_needed
            )

        return _name(text, build_windows, depth, text.n_needed, limits)

    sample = _rank_sample(text, depth, limits)
    read_sample = sample.read

    def build_entries(rows: pa.Table, sample_rows: pa.Table) -> list[SortEntries]:
        return _build_merge_entries(*read_text(rows), read_sample(sample_rows), depth)

    def compute_ranks(records: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(records), np.uint32)
        ranks[_merge_suffixes(records)] = np.arange(len(records), dtype=np.uint32)
        return ranks

    fields = _merge_record_fields(text, sample)
    ranks = _rank_entries(
        [text, sample], build_entries, fields, text.n_needed, limits, compute_ranks
    )
    sample.table.drop()
    return ranks


def _rank_sample(text: _BlockText, depth: int, limits: SortLimits) -> _BlockArrays:
    """Return the ranks of the suffixes at positions 1 modulo 3, followed by those at 2 modulo 3."""
    read_text = text.read
    reduced_depth = math.ceil(depth / 3)
    counts = [math.ceil(2 * count / 3) for count in (text.n_symbols, text.n_needed)]
    if text.bound <= 256:
        # Packing three bytes into an integer preserves their order, so naming them needs no sort.
        def read_packed_triples(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            (first, second, third), is_needed = _sampled_triples(
                *read_text(rows), depth
            )
            return (first.astype(np.uint32) << 8 | second) << 8 | third, is_needed

        reduced = _BlockText(
            text.table, text.rows, read_packed_triples, 1 << 24, *counts
        )
        return _rank_suffixes(reduced, reduced_depth, limits)

    # Each triple has two slots for its name. The slot used encodes whether the triple is needed.
    def build_triples(rows: pa.Table) -> SortEntries:
        columns, is_needed = _sampled_triples(*read_text(rows), depth)
        return _build_tuple_entries(
            columns, np.arange(0, 2 * len(is_needed), 2, dtype=np.uint32) + is_needed
        )

    names = _name(text, build_triples, 3, counts[0], limits)
    read_slots = names.read

    def read_names(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        slots = read_slots(rows)
        unneeded_names, needed_names = (
            np.pad(slots, (0, len(slots) % 2)).reshape(-1, 2).T
        )
        return unneeded_names | needed_names, needed_names > 0

    reduced = _BlockText(names.table, names.rows, read_names, names.bound, *counts)
    ranks = _rank_suffixes(reduced, reduced_depth, limits)
    names.table.drop()
    return ranks


def _sample_half_length(symbols: np.ndarray, depth: int) -> int:
    """Return the sample length per residue, padded by ``depth`` zeros to keep suffixes in bounds."""
    return (len(symbols) + depth) // 3 + 2


def _sampled_triples(
    symbols: np.ndarray, is_needed: np.ndarray, depth: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return sample triples as columns, and a mask of those 0-2 positions after a needed suffix."""
    half_length = _sample_half_length(symbols, depth)

    def sample_columns(values: np.ndarray, left_pad: int) -> list[np.ndarray]:
        padded = np.pad(values, (left_pad, 3 * half_length + 2 - len(values)))
        return [
            np.concatenate(
                [padded[residue + step :: 3][:half_length] for residue in (1, 2)]
            )
            for step in range(3)
        ]

    return sample_columns(symbols, 0), np.logical_or.reduce(
        sample_columns(is_needed, 2)
    )


def _build_tuple_entries(
    columns: list[np.ndarray], offsets: np.ndarray, mask: np.ndarray | bool = True
) -> SortEntries:
    fields = {f"symbol{step}": column for step, column in enumerate(columns)}
    return SortEntries(list(fields), {"offset": offsets, **fields}, mask)


def _name(
    text: _BlockText,
    build_tuples: Callable[[pa.Table], SortEntries],
    width: int,
    n_entries: int,
    limits: SortLimits,
) -> _BlockArrays:
    """Sort tuples of ``width`` symbols and assign each its dense rank as a lexicographic name."""
    keys = [f"symbol{step}" for step in range(width)]

    def rank_tuples(records: np.ndarray) -> np.ndarray:
        return dense_ranks([np.ascontiguousarray(records[key]) for key in keys])

    fields = [("offset", "u4"), *((key, text.dtype) for key in keys)]
    return _rank_entries(
        [text],
        lambda rows: [build_tuples(rows)],
        fields,
        n_entries,
        limits,
        rank_tuples,
    )


def _rank_entries(
    sources: Sequence[_BlockArrays],
    build_entries: Callable[..., list[SortEntries]],
    fields: list[tuple],
    n_entries: int,
    limits: SortLimits,
    rank_fn: Callable[[np.ndarray], np.ndarray],
) -> _BlockArrays:
    """Sort and globally rank entries by adding each range's offset to its ``rank_fn`` ranks.

    Ranks start at 1; 0 is reserved for positions without an entry.
    """

    def rank_range(messages: pa.Table, records: np.ndarray, bounds: np.ndarray) -> dict:
        ranks = rank_fn(records)
        return {
            "block": messages["block"],
            "range": messages["range"],
            "width": np.full(len(messages), int(ranks.max()) + 1),
            "offsets": pack_offsets(records["offset"], bounds),
            "ranks": to_binary_array(ranks, bounds),
        }

    schema = "block long, range long, width long, offsets binary, ranks binary"
    dfs = [source.rows for source in sources]
    n_blocks = sources[0].table.blocks
    waves = sort_in_waves(
        dfs,
        n_blocks,
        build_entries,
        np.dtype(fields),
        n_entries,
        limits,
        rank_range,
        schema,
    )
    table = _materialize_waves(sources[0].table, waves)
    widths = table.read().groupBy("range").agg(F.max("width").alias("width")).toArrow()
    base_ranks = 1 + sizes_to_offsets(
        np.bincount(*(column.to_numpy() for column in widths.columns))
    )
    bound = int(base_ranks[-1])
    base_ranks = base_ranks.astype(np.min_scalar_type(bound - 1))

    def read_ranks(rows: pa.Table) -> np.ndarray:
        local_ranks, bounds = from_binary_array(rows["ranks"], np.uint32)
        offsets = unpack_offsets(rows["offsets"])
        ranks = np.zeros(int(offsets.max()) + 1, base_ranks.dtype)
        ranks[offsets] = local_ranks + np.repeat(
            base_ranks[rows["range"].to_numpy()], np.diff(bounds)
        )
        return ranks

    return _BlockArrays(table, table.read().drop("width"), read_ranks, bound)


def _merge_record_fields(text: _BlockArrays, sample: _BlockArrays) -> list[tuple]:
    symbol_fields = [(name, text.dtype) for name in ("first", "second")]
    return [
        ("offset", "u4"),
        ("near", sample.dtype),
        ("far", sample.dtype),
        *symbol_fields,
    ]


def _build_merge_entries(
    symbols: np.ndarray, is_needed: np.ndarray, sample_ranks: np.ndarray, depth: int
) -> list[SortEntries]:
    """Build sort entries for each residue class, with two symbols and two sample ranks per suffix.

    For the suffix at ``i``, ``near`` is the rank at ``i + 1`` and ``far`` the rank at ``i + 2``.
    For a sample suffix, one of these is not in the sample, so that field holds its own rank.
    """
    n_missing = 2 * _sample_half_length(symbols, depth) - len(sample_ranks)
    mod1_ranks, mod2_ranks = np.split(np.pad(sample_ranks, (0, n_missing)), 2)
    next_symbols = np.append(symbols[1:], symbols.dtype.type(0))
    near_keys = ("first", "near")
    far_keys = ("first", "second", "far")
    specs = [
        (near_keys, mod1_ranks, mod2_ranks),
        (near_keys, mod2_ranks, mod1_ranks),
        (far_keys, mod2_ranks, mod1_ranks[1:]),
    ]

    def build_entries(
        residue: int, keys: Sequence[str], near: np.ndarray, far: np.ndarray
    ) -> SortEntries:
        offsets = np.arange(residue, len(symbols), 3, dtype=np.uint32)
        fields = {
            "offset": offsets,
            "near": near[: len(offsets)],
            "far": far[: len(offsets)],
        }
        first = symbols[residue::3].copy()
        second = next_symbols[residue::3]
        return SortEntries(
            keys, {**fields, "first": first, "second": second}, is_needed[residue::3]
        )

    return [build_entries(residue, *spec) for residue, spec in enumerate(specs)]


def _merge_suffixes(records: np.ndarray) -> np.ndarray:
    """Return one range's suffix order: sort the sample suffixes by rank, then merge in the rest."""
    first, second, near, far = (
        records[name].copy() for name in ("first", "second", "near", "far")
    )
    residues = (records["offset"] % 3).astype(np.uint8)
    sample, nonsample = np.flatnonzero(residues), np.flatnonzero(residues == 0)
    sample = sample[lexsort_rows([np.where(residues == 1, far, near)[sample]])[0]]
    nonsample = nonsample[lexsort_rows([first[nonsample], near[nonsample]])[0]]

    positions = 0
    for residue, keys in ((1, (first, near)), (2, (first, second, far))):
        residue_class = sample[residues[sample] == residue]
        nonsample_keys, sample_keys = encode_sort_keys(
            [key[nonsample] for key in keys], [key[residue_class] for key in keys]
        )
        # Keys and ranks may disagree beyond the sort depth. A running maximum resolves these ties.
        positions += np.searchsorted(np.maximum.accumulate(sample_keys), nonsample_keys)
    positions = np.maximum.accumulate(positions) + np.arange(len(nonsample))
    order = np.full(len(records), -1)
    order[positions] = nonsample
    order[order < 0] = sample
    return order


def _compare_neighbours(
    messages: pa.Table, records: np.ndarray, bounds: np.ndarray
) -> dict:
    """Find duplicates in one suffix array range by scanning runs of suffixes with the same prefix.

    Adjacent prefixes are compared by 64-bit hash. Every suffix in a run is a duplicate except those
    with the minimum owner. The first and last runs may continue in other ranges, so their minimum
    owners' suffixes are also emitted, tagged with prefix and owner.
    """
    order = _merge_suffixes(records)
    prefixes, owners = (records[name].copy()[order] for name in ("prefix", "owner"))
    is_start = is_run_start(prefixes)
    run_ids = np.cumsum(is_start) - 1
    min_owners = np.minimum.reduceat(owners, np.flatnonzero(is_start))
    is_duplicate = owners > min_owners[run_ids]

    def build_result(
        sorted_mask: np.ndarray, prefix: int | None, owner: int | None
    ) -> pa.Table:
        is_selected = np.zeros(len(order), bool)
        is_selected[order[sorted_mask]] = True
        selected = np.flatnonzero(is_selected)
        counts = np.diff(np.searchsorted(selected, bounds))
        offsets = pack_offsets(
            records["offset"][selected], sizes_to_offsets(counts[counts > 0])
        )
        labels = [
            pa.array([value] * len(offsets), pa.int64()) for value in (prefix, owner)
        ]
        columns = [messages["block"].filter(counts > 0), offsets, *labels]
        return pa.table(columns, ["block", "offsets", "prefix", "owner"])

    boundary_runs = [
        build_result(
            (run_ids == run_ids[end]) & ~is_duplicate,
            int(prefixes[end]) - 2**63,
            int(min_owners[end]) - 2**63,
        )
        for end in (0, -1)
    ]
    results = pa.concat_tables([build_result(is_duplicate, None, None), *boundary_runs])
    return dict(zip(results.column_names, results.columns))


def _resolve_range_boundaries(candidates: DataFrame) -> DataFrame:
    """Merge runs that span ranges and return the ``block`` and ``offsets`` of all duplicates."""
    min_owner = F.min("owner").over(Window.partitionBy("prefix"))
    boundary_duplicates = (
        candidates.dropna(subset="prefix")
        .withColumn("least", min_owner)
        .filter("owner > least")
    )
    duplicates = candidates.filter("prefix IS NULL").union(
        boundary_duplicates.drop("least")
    )
    return duplicates.select("block", "offsets")


def _duplicates_to_spans(
    rows: pa.Table, duplicates: pa.Table, labels: list[str], length: int
) -> dict:
    """Convert a block's duplicate suffixes to spans. Later copies of a string get one full span."""
    sizes = _decode_array(rows, "sizes")
    bounds = sizes_to_offsets(sizes)
    is_duplicate = np.zeros(bounds[-1], bool)
    if len(duplicates):
        is_duplicate[unpack_offsets(duplicates["offsets"])] = True
    is_start = is_run_start(is_duplicate)
    is_start[bounds[:-1]] = True
    edges = np.append(np.flatnonzero(is_start), bounds[-1])
    starts = edges[:-1][is_duplicate[is_start]]
    ends = edges[1:][is_duplicate[is_start]] + length - 1
    span_string_ids = np.searchsorted(bounds, starts, side="right") - 1
    spans_per_string = np.bincount(span_string_ids, minlength=len(sizes))
    starts = np.concatenate([starts - bounds[span_string_ids], np.zeros_like(sizes)])
    ends = np.concatenate([ends - bounds[span_string_ids], sizes])

    string_ids, *label_values = _decode_array(rows, "members").reshape(
        len(labels) + 1, -1
    )
    is_copy = label_values[0] > _decode_array(rows, "owners")[string_ids]
    counts = np.where(is_copy, 1, spans_per_string[string_ids])
    span_offsets = np.where(
        is_copy,
        len(span_string_ids) + string_ids,
        sizes_to_offsets(spans_per_string)[string_ids],
    )
    span_indices = np.repeat(span_offsets, counts) + indices_within_groups(counts)
    columns = {
        name: np.repeat(values, counts) for name, values in zip(labels, label_values)
    }
    return {**columns, "start": starts[span_indices], "end": ends[span_indices]}


def _decode_array(rows: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(rows[column][0].as_buffer(), dtype)


def _materialize_waves(template: BlockTable, waves: Iterator[DataFrame]) -> BlockTable:
    table = BlockTable(template.spark, template.blocks, template.buckets)
    for wave in waves:
        table.append(wave)
    return table
