"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128 with the following little-endian layout:

    minimum (4 bytes) | width (1) | number of exceptions (1) | bytes per exception (1)
    the low ``width`` bits of each value minus the minimum (16 * width bytes)
    for each value that needs more bits: its index in the block (1), and the bits above ``width``

The width is the smallest bit width that fits a given percentile of the block, so a few outliers do not inflate it.
"""

from __future__ import annotations

import math

import numpy as np

from crewledger.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

BLOCK_SIZE = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's start offset. The last block is padded with its last value."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    deltas = blocks - minima[:, None]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minima
    )
    patch_bytes = (_bit_lengths(sorted_blocks[:, -1] - minima) - widths + 7) // 8
    block_ids, positions = np.nonzero(
        deltas > _masks(widths).astype(np.uint32)[:, None]
    )
    num_exceptions = np.bincount(block_ids, minlength=len(blocks))

    offsets = lengths_to_offsets(
        _HEADER.itemsize + widths * BLOCK_SIZE // 8 + num_exceptions * (1 + patch_bytes)
    )
    encoded = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    headers = np.rec.fromarrays(
        [minima, widths, num_exceptions, patch_bytes], dtype=_HEADER
    )
    encoded[_spans(starts, _HEADER.itemsize)] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        bits = np.unpackbits(
            deltas[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        encoded[
            _spans(starts[has_width] + _HEADER.itemsize, width * BLOCK_SIZE // 8)
        ] = np.packbits(bits, bitorder="little")
    patches = (
        deltas[block_ids, positions] >> widths[block_ids] << 8 | positions
    ).astype("<u8")
    sizes = 1 + patch_bytes[block_ids]
    byte_indices = concat_ranges(np.arange(len(patches)) * patches.itemsize, sizes)
    encoded[
        concat_ranges(_patch_starts(starts, widths, num_exceptions, patch_bytes), sizes)
    ] = patches.view(np.uint8)[byte_indices]
    return encoded, starts


def decode_blocks(encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, which may be any subset of the encoded blocks."""
    starts = starts.astype(np.int64)
    headers = encoded[_spans(starts, _HEADER.itemsize)].view(_HEADER)
    widths, num_exceptions, patch_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    # Read an overlapping 64-bit word at every byte offset.
    words = np.ndarray(
        len(encoded) + 1, "<i8", np.append(encoded, np.zeros(8, np.uint8)), strides=(1,)
    ).copy()
    bit_offsets = (starts + _HEADER.itemsize)[:, None] * 8 + widths[
        :, None
    ] * np.arange(BLOCK_SIZE)
    deltas = words[bit_offsets >> 3] >> (bit_offsets & 7) & _masks(widths)[:, None]
    block_ids = offsets_to_row_indices(lengths_to_offsets(num_exceptions))
    patches = words[_patch_starts(starts, widths, num_exceptions, patch_bytes)]
    deltas[block_ids, patches & 0xFF] |= (
        patches >> 8 & _masks(8 * patch_bytes[block_ids])
    ) << widths[block_ids]
    return (deltas.astype("<u4") + headers["minimum"][:, None]).ravel()


def _patch_starts(
    starts: np.ndarray, widths: np.ndarray, counts: np.ndarray, patch_bytes: np.ndarray
) -> np.ndarray:
    base_offsets = starts + _HEADER.itemsize + widths * BLOCK_SIZE // 8
    return np.repeat(base_offsets, counts) + concat_ranges(
        np.zeros_like(counts), counts
    ) * np.repeat(1 + patch_bytes, counts)


def _spans(starts: np.ndarray, length: int) -> np.ndarray:
    return (starts[:, None] + np.arange(length)).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _masks(widths: np.ndarray) -> np.ndarray:
    return (1 << widths) - 1
