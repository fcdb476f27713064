"""Static binary fuse filters: about nine bits a key, no false negatives.

The layout follows Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor
Filters" (2022): each key owns one slot in each of three neighbouring segments, and the
three slots' fingerprints combine to the key's own. Construction peels all keys that are
alone in a slot at once, round after round, which suits NumPy.
"""

from __future__ import annotations

import numpy as np

from innflow.llm.words import mix


def _layout(size: int) -> tuple[int, int]:
    """Segment length and number of starting segments for so many keys."""
    if size < 2:
        return 4, 1
    length = min(1 << int(np.log(size) / np.log(3.33) + 2.25), 1 << 18)
    slots = size * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(size))
    return length, max(1, int(np.ceil(slots / length)) - 2)


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, and its fingerprint."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    mask = np.uint64(length - 1)
    first = ((h >> np.uint64(32)) * np.uint64(length * segments)) >> np.uint64(32)
    second = (first + np.uint64(length)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * length)) ^ (h & mask)
    return np.stack((first, second, third)).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, bytes]:
    """A filter of the keys, as the seed that worked and the fingerprints."""
    keys = np.unique(keys.astype(np.uint64))
    length, segments = _layout(len(keys))
    size = length * (segments + 2)
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, length, segments)
        count = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # sum of the keys' indices: the index itself once one is left
        for row in slots:
            np.add.at(owner, row, np.arange(len(keys)))
        peeled, left = [], len(keys)
        alone = np.flatnonzero(count == 1)
        while len(alone):
            who, where = np.unique(owner[alone], return_index=True)
            peeled.append((who, alone[where]))
            left -= len(who)
            freed = slots[:, who]
            np.subtract.at(count, freed.ravel(), 1)
            np.subtract.at(owner, freed.ravel(), np.tile(who, 3))
            near = np.unique(freed)
            alone = near[count[near] == 1]
        if not left:
            table = np.zeros(size, np.uint8)
            for who, where in reversed(peeled):
                table[where] = 0
                others = np.bitwise_xor.reduce(table[slots[:, who]], axis=0)
                table[where] = prints[who] ^ others
            return seed, table.tobytes()
        if seed % 10 == 0:  # very small key sets can need more room
            segments, size = segments + 1, size + length
    raise RuntimeError("no seed places these keys")


def contains(keys: np.ndarray, size: int, seed: int, table: bytes) -> np.ndarray:
    """Whether the filter may hold each key; ``size`` is the number of keys it was built from."""
    length, _ = _layout(size)
    held = np.frombuffer(table, np.uint8)
    slots, prints = _slots(keys.astype(np.uint64), seed, length, len(held) // length - 2)
    return np.bitwise_xor.reduce(held[slots], axis=0) == prints
