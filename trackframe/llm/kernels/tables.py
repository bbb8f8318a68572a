"""An integer hash table with vectorized lookups and inserts."""

import numpy as np

MISSING = -1

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class IntTable:
    """Open-addressing hash table for non-negative 64-bit keys, with a maximum load factor of 1/3."""

    def __init__(self) -> None:
        self._allocate(bits=4)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> "IntTable":
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if (min_capacity := 3 * (self._size + len(keys))) > len(self._keys):
            occupied = self._keys != MISSING
            keys = np.append(self._keys[occupied], keys)
            values = np.append(self._values[occupied], values)
            self._allocate(min_capacity.bit_length())
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
        return self

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys, self._values = np.full((2, 2**bits), MISSING, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing. For an absent key, return the first empty slot probed."""
        slots = (
            keys.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != MISSING))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & (len(self._keys) - 1)
            slot_keys = self._keys[next_slots]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != MISSING)]
        return slots
