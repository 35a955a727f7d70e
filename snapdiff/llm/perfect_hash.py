"""Minimal perfect hashing: every key of a fixed set gets a number of its own, from 0 without gaps."""

from __future__ import annotations

import numpy as np

from snapdiff.llm.words import U64, mix, numbers

SEEDS = numbers(1 << 41, 64)


class PerfectHash:
    """Numbers for distinct 64-bit ``keys``, found through levels of bits.

    On each level the remaining keys are hashed into twice as many bits. A key
    alone on its bit settles there, and its number is how many keys settled
    before that bit; the others go on to the next level. Looked-up keys are
    compared with the stored ones, so a key outside the set is told apart.
    """

    def __init__(self, keys: np.ndarray):
        rest, settled, self.levels, before = keys.astype(U64), [], [], 0
        for seed in SEEDS:
            if not len(rest):
                break
            bit = mix(rest ^ seed) % U64(2 * len(rest))
            alone = np.bincount(bit.astype("i8"), minlength=2 * len(rest)) == 1
            own = alone[bit]
            order = np.argsort(bit[own])
            settled.append(rest[own][order])
            self.levels.append((seed, alone, (before + np.cumsum(alone) - 1).astype("i4")))
            before += int(own.sum())
            rest = rest[~own]
        if len(rest):
            raise ValueError("the keys of a perfect hash must be distinct")
        self.keys = np.concatenate(settled) if settled else np.empty(0, U64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for one that isn't in the set."""
        keys = keys.astype(U64)
        found, rest = np.full(len(keys), -1, "i8"), np.arange(len(keys))
        for seed, alone, number in self.levels:
            if not len(rest):
                break
            bit = mix(keys[rest] ^ seed) % U64(len(alone))
            here = alone[bit]
            found[rest[here]] = number[bit[here]]
            rest = rest[~here]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
