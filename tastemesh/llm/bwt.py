"""Repeated substring detection within a shard, using a suffix array and the Burrows-Wheeler transform (BWT)."""

import numpy as np

# A 64-bit sort key must hold two ranks and a position.
MAX_SYMBOLS = 1 << 21


def find_repeated_spans(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and end of each span whose ``min_length``-byte windows all occur elsewhere too.

    ``data`` holds the concatenated strings, delimited by ``offsets``.
    """
    n_strings = len(offsets) - 1
    # Terminate each string with a unique sentinel that sorts before all bytes, so matches cannot cross strings.
    symbols = np.insert(
        data.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
    )
    suffix_array = build_suffix_array(symbols)
    bwt = np.maximum(symbols[suffix_array - 1] - n_strings + 1, 0).astype(np.uint16)
    has_min_lcp = build_lcp_array(bwt, min_length) == min_length
    is_repeated = np.zeros(len(symbols), np.int8)
    is_repeated[suffix_array] = has_min_lcp[:-1] | has_min_lcp[1:]
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    )
    string_starts = offsets + np.arange(len(offsets))
    string_idx = np.searchsorted(string_starts, run_starts, "right") - 1
    return (
        string_idx,
        run_starts - string_starts[string_idx],
        run_stops - 1 + min_length - string_starts[string_idx],
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses a variant of prefix doubling that packs as many ranks as fit into each round's sort key. The
    suffix position is packed into the key too, because sorting integers is much faster than ``argsort``.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(
            f"a shard of {len(symbols)} bytes is larger than {MAX_SYMBOLS}"
        )
    positions = np.arange(len(symbols), dtype=np.uint64)
    position_bits = (len(symbols) - 1).bit_length()
    ranks = symbols.astype(np.uint64)
    sorted_ranks = np.zeros_like(positions)
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        keys = ranks.copy()
        ranks_per_key = (64 - position_bits) // rank_bits
        for slot in range(1, ranks_per_key):
            shifted_ranks = ranks[slot * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = (keys & ((1 << position_bits) - 1)).view(np.int64)
        keys >>= position_bits
        np.cumsum(keys[1:] != keys[:-1], out=sorted_ranks[1:])
        if sorted_ranks[-1] == len(symbols) - 1:
            return suffix_array
        ranks[suffix_array], prefix_length = sorted_ranks, prefix_length * ranks_per_key


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length at each of the n + 1 suffix array boundaries, capped at ``limit``.

    ``bwt`` holds the symbol preceding each suffix: 0 for a sentinel, otherwise the byte value plus 1.
    Suffixes that share a prefix form an interval. Backward extension of the intervals for prefix length d
    by one symbol gives those for length d + 1, and if one ends at a boundary whose LCP is still unset,
    that LCP is d. Only those intervals are extended further, breadth first, so values are found in
    ascending order and the search can stop at ``limit`` (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    """
    n_rows = len(bwt)
    n_sentinels = np.count_nonzero(bwt == 0)
    symbol_order = np.argsort(bwt, kind="stable")
    bucket_starts = np.flatnonzero(
        np.diff(bwt[symbol_order].astype(np.int32), prepend=-1)
    )
    # For each row: its LF mapping, and the previous and next rows with the same symbol.
    lf_mapping, prev_row, next_row = np.empty((3, n_rows), np.int32)
    lf_mapping[symbol_order] = np.arange(n_rows)
    prev_row[symbol_order], next_row[symbol_order] = np.roll(symbol_order, 1), np.roll(
        symbol_order, -1
    )
    prev_row[symbol_order[bucket_starts]], next_row[symbol_order[bucket_starts - 1]] = (
        -1,
        n_rows,
    )

    boundaries = np.concatenate([np.arange(n_sentinels), bucket_starts[1:], [n_rows]])
    lcp = np.full(n_rows + 1, limit, np.int32)
    lcp[boundaries] = 0
    low = boundaries[:-1].astype(np.int32)
    high = boundaries[1:].astype(np.int32)
    for length in range(1, limit):
        if not len(low):
            break
        sizes = high - low
        cumulative_sizes = sizes.cumsum()
        interval_idx = np.arange(len(low)).repeat(sizes)
        rows = np.arange(cumulative_sizes[-1]) + (high - cumulative_sizes).take(
            interval_idx
        )
        # A symbol's first and last rows bound its new interval. Intervals are disjoint, so sorting pairs the bounds.
        low = lf_mapping.take(
            rows.compress(prev_row.take(rows) < low.take(interval_idx))
        )
        high = (
            lf_mapping.take(
                rows.compress(next_row.take(rows) >= high.take(interval_idx))
            )
            + 1
        )
        low.sort()
        high.sort()
        is_unset = lcp.take(high) == limit
        low = low.compress(is_unset)
        high = high.compress(is_unset)
        lcp.put(high, length)
    return lcp
