"""Split texts into overlapping pieces so that identical windows land in pieces with the same anchor.

A window's anchor is the hash of its core, a substring determined only by the window's bytes. The core
starts a whole number of strides before the minimizer (the 8-byte n-gram with the lowest hash), so it stays
fixed as the window slides (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). Consecutive windows with
the same anchor form a piece. A smaller stride gives longer cores, and so more pieces in smaller groups.
"""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

# Windows processed per chunk; small enough to fit in the CPU cache regardless of text length.
CHUNK_WINDOWS = 1 << 16

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def initial_stride(window_size: int) -> int:
    """Return the stride that makes a core about half the window size."""
    return max(0, window_size - _NGRAM_BYTES) // 2 + 1


def split_into_pieces(
    content: np.ndarray, text_offsets: np.ndarray, window_size: int, stride: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of text index, start, length, anchor and content hash. Each window belongs to exactly one piece."""
    core_length = window_size - stride + 1
    for chunk_start in range(0, len(content) - window_size + 1, CHUNK_WINDOWS):
        chunk = content[
            chunk_start : chunk_start + CHUNK_WINDOWS + window_size - 1
        ].tobytes()
        core_starts = _find_core_starts(chunk, window_size, stride)
        boundary_slice = slice(
            *np.searchsorted(text_offsets, [chunk_start + 1, chunk_start + len(chunk)])
        )
        for boundary in (text_offsets[boundary_slice] - chunk_start).tolist():
            core_starts[max(0, boundary - window_size + 1) : boundary] = -1
        run_boundaries = np.flatnonzero(np.diff(core_starts, prepend=-2, append=-2))
        in_one_text = core_starts[run_boundaries[:-1]] >= 0
        starts = run_boundaries[:-1][in_one_text]
        stops = run_boundaries[1:][in_one_text]
        if not len(starts):
            continue
        anchors = _hash_slices(
            chunk, core_starts[starts], core_starts[starts] + core_length, seed=0
        )

        # In periodic text the core advances with each period while its bytes stay the same. Merge these runs,
        # keeping the first separate so that a piece containing a repeat always shares its anchor with another.
        repeats_anchor = (anchors[1:] == anchors[:-1]) & (starts[1:] == stops[:-1])
        merge_with_previous = (
            repeats_anchor
            & np.append(False, repeats_anchor)[:-1]
            & (np.diff(starts // stride) == 0)
        )
        is_piece_start = np.append(True, ~merge_with_previous)
        is_piece_end = np.append(~merge_with_previous, True)
        starts = starts[is_piece_start]
        ends = stops[is_piece_end] + window_size - 1
        text_indices = np.searchsorted(text_offsets, chunk_start + starts, "right") - 1
        yield text_indices, chunk_start + starts - text_offsets[
            text_indices
        ], ends - starts, anchors[is_piece_start], _hash_slices(
            chunk, starts, ends, seed=1
        )


def _find_core_starts(chunk: bytes, window_size: int, stride: int) -> np.ndarray:
    ngram_size = min(_NGRAM_BYTES, window_size)
    ngrams = np.ndarray(
        len(chunk) - ngram_size + 1, "<u8", chunk + bytes(_NGRAM_BYTES), strides=(1,)
    )
    minimizers = (
        ngrams << np.uint64(8 * (_NGRAM_BYTES - ngram_size))
    ) * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(len(ngrams), dtype=np.uint64)
    span = 1
    ngrams_per_window = window_size - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    positions = minimizers.astype(np.int32)
    return (
        positions
        - (positions - np.arange(len(positions), dtype=np.int32)) // stride * stride
    )


def _hash_slices(
    chunk: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(chunk[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)
