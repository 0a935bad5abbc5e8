"""Bit-sliced Hamming comparison: one fingerprint against 64 others per machine word.

Fingerprints are transposed into bit planes in blocks of 64: plane b of a block is one word holding
bit b of each fingerprint. The 64 distances are accumulated in bit-sliced carry-save counters, and a
block is pruned as soon as all of them exceed the radius.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest

import numpy as np

from skyledger.llm.batches import segment_ids, chunk_slices, concat_ranges

_ALL_ONES = ~np.uint64(0)
_PLANES_PER_STEP = 8
_BLOCKS_PER_CHUNK = 2**14


def find_hamming_pairs(
    fingerprints: np.ndarray, group_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of same-group index pairs with a Hamming distance of at most ``radius``."""
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    # Compare each fingerprint only with the later ones in its group.
    first = np.arange(len(fingerprints)) + 1
    last = np.repeat(np.cumsum(group_sizes), group_sizes) - 1
    block_counts = np.where(first <= last, last // 64 - first // 64 + 1, 0)
    for chunk in chunk_slices(block_counts, _BLOCKS_PER_CHUNK):
        probe = chunk.start + segment_ids(block_counts[chunk])
        block = concat_ranges(first[chunk] // 64, block_counts[chunk])
        skipped_before = np.maximum(first[probe] - 64 * block, 0).astype(np.uint64)
        skipped_after = np.maximum(64 * block + 63 - last[probe], 0).astype(np.uint64)
        lanes = (_ALL_ONES << skipped_before) & (_ALL_ONES >> skipped_after)
        active, lanes = _match_within_radius(
            planes, fingerprints[probe], block, lanes, radius
        )
        match, lane = np.nonzero(_unpack_bits(lanes))
        yield probe[active[match]], 64 * block[active[match]] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes of shape (64, number of blocks)."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's ``lanes``; return matching indexes and lane masks."""
    # Bias the counters so they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_ONES * np.uint64(bias >> d & 1)) for d in range(width)
    ]
    active = np.arange(len(probes))
    for start_bit in range(0, 64, _PLANES_PER_STEP):
        bits = range(start_bit, start_bit + _PLANES_PER_STEP)
        differences = [
            planes[bit][blocks] ^ (probes >> bit & 1) * _ALL_ONES for bit in bits
        ]
        lanes = lanes & ~_carry_save_add(counters, differences)
        remaining = np.flatnonzero(lanes)
        active, probes, blocks, lanes, *counters = (
            column[remaining] for column in (active, probes, blocks, lanes, *counters)
        )
    return active, lanes


def _carry_save_add(
    counters: list[np.ndarray], addends: list[np.ndarray]
) -> np.ndarray:
    """Add one-bit values to the bit-sliced counters in place; return the overflow lane masks."""
    for digit in range(len(counters)):
        carries = []
        for first, second in zip_longest(
            addends[::2], addends[1::2], fillvalue=np.uint64(0)
        ):
            half_sum = counters[digit] ^ first
            carries.append(counters[digit] & first | half_sum & second)
            counters[digit] = half_sum ^ second
        addends = carries
    return reduce(np.bitwise_or, addends)
