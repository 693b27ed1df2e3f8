"""An exact Hamming-distance self-join of 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and assign them thresholds, each at least -1, that sum to d - m + 1. Two fingerprints
within distance d are then within the threshold in at least one partition (Qin et al., "GPH: similarity search in
Hamming space", 2018). Thresholds are chosen per fingerprint to minimise the expected number of candidates, so a bit
partition in which the fingerprint has a very frequent value gets few or no probes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.linking import EDGE_SCHEMA, build_spanning_forest
from tillhouse.llm.tables import sum_over_batches
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import ScratchFolder

FINGERPRINT_BITS = 64

BitPartition = Sequence[int]

# Candidate counts are estimated from exact histograms over slices of this many bits.
_SLICE_BITS = 11
# A shuffled probe costs about as much as comparing this many candidates.
_PROBE_COST = 20
_PROBES_PER_BATCH = 1 << 19


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchFolder,
    tile_size: int = 256,
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``max_distance``. Fingerprints that
    match on a bit partition form a cell. Hot cells are salted into tiles of about ``tile_size`` fingerprints, each
    joined row verifies one probe against one tile, and each batch of matches is reduced to a spanning forest.
    """
    moments = _compute_bit_moments(fingerprints)
    parts = partition_bits(
        moments, _choose_partition_count(int(moments[-1, -1]), max_distance)
    )
    histograms = _compute_histograms(fingerprints, parts)

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = [
                _estimate_costs(values, *args, max_distance)
                for args in zip(parts, histograms, strict=True)
            ]
            yield from _generate_probes(
                values, parts, allocate_thresholds(np.stack(costs))
            )

    def reduce_to_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch["fingerprint"].take(batch["close"].value_parent_indices())
            yield build_spanning_forest(
                sources.to_numpy(), batch["close"].flatten().to_numpy()
            )

    cells = F.posexplode(
        F.array(
            *(
                F.col("fingerprint").bitwiseAND(F.lit(_mask(part)).cast("long"))
                for part in parts
            )
        )
    )
    entries = fingerprints.select("fingerprint", cells.alias("part", "cell"))
    hot_cells = scratch.stage(
        entries.groupBy("part", "cell").count().filter(F.col("count") > tile_size)
    )
    salt = F.expr(f"pmod(xxhash64(fingerprint), count div {tile_size} + 1)")
    tiles = lookup_join(entries, hot_cells, "part", "cell", how="left").groupBy(
        "part", "cell", salt.alias("tile")
    )
    tiles = tiles.agg(F.collect_list("fingerprint").alias("members"))

    probes = fingerprints.mapInArrow(
        build_probes, "part int, cell bigint, fingerprint bigint"
    )
    # Every matching pair is found in both directions, so keep only the neighbours with a smaller fingerprint.
    neighbours = F.expr(
        f"filter(members, each -> each < fingerprint AND bit_count(each ^ fingerprint) <= {max_distance})"
    )
    matches = lookup_join(probes, tiles, "part", "cell").select(
        "fingerprint", neighbours.alias("close")
    )
    return matches.filter("size(close) > 0").mapInArrow(reduce_to_forest, EDGE_SCHEMA)


def partition_bits(moments: np.ndarray, num_parts: int) -> list[BitPartition]:
    """Split the bits into ``num_parts`` balanced partitions, greedily adding the most correlated unassigned bit.

    A cluster of similar fingerprints then skews only a few partitions, and the others stay selective.
    """
    frequencies = moments / max(moments[-1, -1], 1)
    covariance = frequencies[:-1, :-1] - np.outer(
        frequencies[-1, :-1], frequencies[-1, :-1]
    )
    stddev = np.sqrt(covariance.diagonal() + 1e-12)
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining in range(num_parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining):
            part.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by bit partition and fingerprint.

    ``costs[part, fingerprint, t + 1]`` is the cost of threshold t. The values t + 1 must sum to d + 1 across
    partitions, which is one less than the length of the last axis.
    """
    _, num_fingerprints, num_options = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = np.full((num_fingerprints, num_options, num_options), np.inf)
        for units in range(num_options):
            totals[:, units:, units] = (
                min_costs[:, : num_options - units] + cost[:, units, None]
            )
        min_costs = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))
    remaining = np.full(num_fingerprints, num_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer partitions need more probes but stay selective on larger inputs. The choice only affects performance.
    """

    def estimate_cost(num_parts: int) -> float:
        allocations = np.array_split(range(max_distance + 1), num_parts)
        num_probes = sum(
            comb(FINGERPRINT_BITS // num_parts, flips)
            for units in allocations
            for flips in range(len(units))
        )
        return num_probes * (
            _PROBE_COST + num_fingerprints / 2 ** (FINGERPRINT_BITS // num_parts)
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _compute_bit_moments(fingerprints: DataFrame) -> np.ndarray:
    """Compute the co-occurrence matrix of set bits. A constant 65th bit gives the per-bit counts and the total."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = np.ones((batch.num_rows, FINGERPRINT_BITS + 1))
        bits[:, :-1] = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
        )
        yield bits.T @ bits

    return sum_over_batches(
        fingerprints,
        compute_batch_moments,
        (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
    )


def _compute_histograms(
    fingerprints: DataFrame, parts: Sequence[BitPartition]
) -> np.ndarray:
    """Count fingerprints by bit partition, slice and slice value."""
    shape = (
        len(parts),
        max(len(_split_into_slices(part)) for part in parts),
        1 << _SLICE_BITS,
    )

    def compute_batch_histograms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        counts = np.zeros(shape)
        for part, histograms in zip(parts, counts, strict=True):
            for bits, histogram in zip(
                _split_into_slices(part), histograms, strict=False
            ):
                np.add.at(
                    histogram, _project_bits(batch["fingerprint"].to_numpy(), bits), 1.0
                )
        yield counts

    return sum_over_batches(fingerprints, compute_batch_histograms, shape)


def _estimate_costs(
    values: np.ndarray, part: BitPartition, histograms: np.ndarray, max_distance: int
) -> np.ndarray:
    """Estimate each fingerprint's candidate and probe cost for thresholds from -1 up, assuming independent slices."""
    total = histograms[0].sum()
    distances = range(max_distance + 1)
    expected_counts = [total] + [0] * max_distance
    for bits, histogram in zip(_split_into_slices(part), histograms, strict=False):
        unique, inverse = np.unique(_project_bits(values, bits), return_inverse=True)
        slice_counts = (
            histogram[unique[:, None] ^ _build_flip_masks(range(len(bits)), flips)].sum(
                axis=1
            )
            for flips in distances
        )
        frequencies = [counts[inverse] / total for counts in slice_counts]
        expected_counts = [
            sum(expected_counts[d - k] * frequencies[k] for k in range(d + 1))
            for d in distances
        ]
    marginal_costs = [
        count + _PROBE_COST * comb(len(part), flips)
        for flips, count in enumerate(expected_counts)
    ]
    return np.column_stack([np.zeros(len(values)), *marginal_costs]).cumsum(axis=1)


def _generate_probes(
    values: np.ndarray, parts: Sequence[BitPartition], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and bit partition, yield a probe for every cell within the threshold."""
    for part_index, (part, threshold) in enumerate(zip(parts, thresholds, strict=True)):
        for distance in range(threshold.max() + 1):
            flip_masks = _build_flip_masks(part, distance)
            queries = values[threshold >= distance]
            for batch in np.array_split(
                queries, len(queries) * len(flip_masks) // _PROBES_PER_BATCH + 1
            ):
                cells = (batch[:, None] & _mask(part) ^ flip_masks).ravel()
                columns = [
                    np.full(len(cells), part_index, np.int32),
                    cells,
                    np.repeat(batch, len(flip_masks)),
                ]
                yield pa.record_batch(columns, names=["part", "cell", "fingerprint"])


def _split_into_slices(part: BitPartition) -> list[np.ndarray]:
    return np.array_split(part, -(-len(part) // _SLICE_BITS))


def _project_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (values[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _build_flip_masks(bits: BitPartition, num_flips: int) -> np.ndarray:
    return np.array(
        [_mask(flipped_bits) for flipped_bits in combinations(bits, num_flips)],
        np.int64,
    )


def _mask(bits: BitPartition) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
