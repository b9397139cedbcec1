"""Suffix array construction with DC3, the difference cover modulo 3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three ranks must fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 4
_COMPARISON_BATCH_SIZE = 1 << 12


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of positive integers, in lexicographic order."""
    length = len(symbols)
    if length > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    if length < 2:
        return np.arange(length)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(int(text.max()), length) + 2

    # Sort and rank the triples at the sample positions (1 and 2 modulo 3).
    sample = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    triples = ((text[:-2] * base + text[1:-1]) * base + text[2:])[sample]
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) > 0)
    if sorted_ranks[-1] < len(sample):
        triple_ranks = np.empty_like(order)
        triple_ranks[order] = sorted_ranks
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # A non-sample suffix and a sample suffix can be compared by rank: both reach sample positions after one symbol, or both after two.
    one_symbol_keys = text[:-1] * base + rank[1:]
    two_symbol_keys = text[:-2] * base * base + one_symbol_keys[1:]
    non_sample = 3 * np.argsort(one_symbol_keys[:length:3])
    sample = sample[sample < length]
    is_mod1 = sample % 3 == 1
    merge_positions = np.arange(len(non_sample))
    merge_positions += np.searchsorted(
        one_symbol_keys[sample[is_mod1]], one_symbol_keys[non_sample]
    )
    merge_positions += np.searchsorted(
        two_symbol_keys[sample[~is_mod1]], two_symbol_keys[non_sample]
    )
    suffix_array = np.full(length, -1)
    suffix_array[merge_positions] = non_sample
    suffix_array[suffix_array < 0] = sample
    return suffix_array


def mark_repeated_starts(
    data: np.ndarray, is_valid_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the valid start positions whose next `length` bytes match a neighbour in suffix order."""
    suffix_array = build_suffix_array(data.astype(np.int64) + 1)
    suffix_array = suffix_array[is_valid_start[suffix_array]]
    prefixes = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    for offset in range(0, len(suffix_array), _COMPARISON_BATCH_SIZE):
        starts = suffix_array[offset : offset + _COMPARISON_BATCH_SIZE + 1]
        windows = prefixes[starts]
        matches_next = (windows[1:] == windows[:-1]).all(axis=1)
        is_repeated[starts[1:][matches_next]] = is_repeated[
            starts[:-1][matches_next]
        ] = True
    return is_repeated
