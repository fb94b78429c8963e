"""Re-Pair compression of token id sequences (Larsson and Moffat, 2000), with random access to the compressed data.

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass over the array replaces
many pairs; where two overlap, the more frequent one takes precedence, as it would with sequential replacement.
"""

from dataclasses import dataclass

import numpy as np

from reelstrata.llm.arrays import GOLDEN_GAMMA, is_run_start, counts_to_offsets

MARK_INTERVAL = 1024
# Storing a rule costs four 16-bit symbols, and each use saves one.
_MIN_PAIR_COUNT = 5
_RULES_PER_PASS = 4096
_MIN_GAIN = 0.01
_SLOT_BITS = 18
_NO_RULE = 0x7FFF
_SWEEPS = 3


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `terminals` are token ids; `terminals + i` expands to the pair `rules[i]`."""

    terminals: int
    rules: np.ndarray
    # Expanded length of each rule, in tokens.
    lengths: np.ndarray
    symbols: np.ndarray
    # Seek index: the uncompressed token offset of every `MARK_INTERVAL`th symbol.
    marks: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        """Compress token ids until gains are marginal or symbols run out. Use 16-bit symbols if the id range allows."""
        terminals = int(token_ids.max(initial=0)) + 1
        symbols = token_ids.astype(
            "<u2" if terminals + _RULES_PER_PASS <= 2**16 else "<u4"
        )
        rules = np.empty((0, 2), symbols.dtype)
        sizes = np.ones(terminals, "<u4")
        while max_rules := min(
            _RULES_PER_PASS, np.iinfo(symbols.dtype).max + 1 - len(sizes)
        ):
            prev_length = len(symbols)
            pairs, symbols = _replace_frequent_pairs(symbols, len(sizes), max_rules)
            rules = np.concatenate([rules, pairs])
            sizes = np.append(sizes, sizes[pairs].sum(axis=1, dtype=sizes.dtype))
            if prev_length - len(symbols) <= _MIN_GAIN * prev_length:
                break
        marks = counts_to_offsets(sizes.take(symbols))[:-1:MARK_INTERVAL]
        return cls(terminals, rules, sizes[terminals:], symbols, marks)

    def extract(self, start: int, count: int) -> np.ndarray:
        """Decompress `count` token ids from position `start`, expanding only the rules that overlap that range."""
        first, end = np.searchsorted(self.marks, [start + 1, start + count])
        symbols = self.symbols[(first - 1) * MARK_INTERVAL : end * MARK_INTERVAL]
        sizes = np.concatenate(
            [np.ones(self.terminals, self.lengths.dtype), self.lengths]
        )
        offsets = counts_to_offsets(sizes.take(symbols)) + self.marks[first - 1]
        first, end = np.searchsorted(offsets, [start + 1, start + count])
        symbols = symbols[first - 1 : end]
        left_trim = start - offsets[first - 1]
        right_trim = offsets[end] - start - count

        while len(positions := np.flatnonzero(is_rule := symbols >= self.terminals)):
            pairs = self.rules.take(symbols[positions] - self.terminals, axis=0)
            symbols = np.repeat(symbols, is_rule + 1)
            positions += np.arange(len(positions))
            symbols[positions], symbols[positions + 1] = pairs[:, 0], pairs[:, 1]
            if left_trim >= sizes[symbols[0]]:
                symbols, left_trim = symbols[1:], left_trim - sizes[symbols[0]]
            if right_trim >= sizes[symbols[-1]]:
                symbols, right_trim = symbols[:-1], right_trim - sizes[symbols[-1]]
        return symbols


def _replace_frequent_pairs(
    symbols: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass. Return the new rules, numbered from `first_symbol`, and the compressed sequence."""
    bits = 8 * symbols.itemsize
    key_dtype = np.dtype(f"u{2 * symbols.itemsize}")
    keys = symbols[:-1].astype(key_dtype) << bits | symbols[1:]

    def hash_to_slots(pair_keys: np.ndarray) -> np.ndarray:
        return pair_keys * key_dtype.type(GOLDEN_GAMMA >> (64 - 2 * bits)) >> (
            2 * bits - _SLOT_BITS
        )

    # On a hash collision, defer the less frequent pair to a later pass.
    candidates = _most_frequent_keys(keys, 2 * max_rules)
    candidates = candidates[
        np.sort(np.unique(hash_to_slots(candidates), return_index=True)[1])
    ][:max_rules]
    pairs = np.stack([candidates >> bits, candidates], axis=1).astype(symbols.dtype)
    if not len(candidates):
        return pairs, symbols
    rank_table = np.zeros(2**_SLOT_BITS, np.uint16)
    rank_table[hash_to_slots(candidates)] = np.arange(len(candidates))
    ranks = rank_table.take(hash_to_slots(keys))
    ranks |= (candidates.take(ranks) != keys) * np.uint16(_NO_RULE)

    # Drop pairs with too few occurrences to justify a rule once overlaps are resolved.
    positions = np.flatnonzero(_select_non_overlapping_pairs(ranks))
    is_frequent = (
        np.bincount(ranks.take(positions), minlength=len(candidates)) >= _MIN_PAIR_COUNT
    )
    positions = positions[is_frequent.take(ranks.take(positions))]
    symbols, keep_mask = symbols.copy(), np.ones(len(symbols), bool)
    symbols[positions] = (
        (first_symbol - 1 + np.cumsum(is_frequent))
        .astype(symbols.dtype)
        .take(ranks.take(positions))
    )
    keep_mask[1:][positions] = False
    return pairs[is_frequent], symbols.take(np.flatnonzero(keep_mask))


def _most_frequent_keys(keys: np.ndarray, limit: int) -> np.ndarray:
    sorted_keys = np.sort(keys)
    starts = np.flatnonzero(is_run_start(sorted_keys))
    counts = np.diff(starts, append=len(sorted_keys))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    return sorted_keys[
        starts[frequent[np.argsort(-counts[frequent], kind="stable")[:limit]]]
    ]


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that outrank both neighbours. In a run of one symbol, select every other pair."""
    sentinel = np.uint16(2 * _NO_RULE)
    priorities = np.pad(ranks * 2, 1, constant_values=sentinel)
    priorities[::2] |= 1
    selected = np.zeros(len(priorities), bool)
    for _ in range(_SWEEPS):
        current = priorities[1:-1]
        selected[1:-1] |= (
            (current < sentinel)
            & (current < priorities[:-2])
            & (current < priorities[2:])
        )
        current |= (selected[:-2] | selected[1:-1] | selected[2:]) * sentinel
    return selected[1:-1]
