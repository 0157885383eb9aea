"""Cuckoo filters: compact sets of keys that support deletion and never miss a key they hold."""

from __future__ import annotations

from array import array

BUCKETS = 1 << 13
SLOTS = 4
#: Displacements after which a fingerprint moves on to the next filter of the stack.
KICKS = 200


def _place(key: bytes) -> tuple[int, int]:
    """A key's fingerprint, never 0, and its first bucket. Keys are evenly distributed bytes."""
    return int.from_bytes(key[2:4], "little") or 1, int.from_bytes(key[4:8], "little") % BUCKETS


def _other(mark: int, bucket: int) -> int:
    return bucket ^ (mark * 0x5BD1E995) % BUCKETS


class CuckooStack:
    """Filters of one size; a further one is opened when a fingerprint finds no place in the others."""

    def __init__(self, filters: list[bytes]):
        self.filters = [array("H", f) for f in filters]

    def stored(self) -> list[bytes]:
        return [f.tobytes() for f in self.filters if any(f)]

    def _find(self, key: bytes) -> tuple[array, int] | None:
        mark, bucket = _place(key)
        for f in self.filters:
            for at in (bucket, _other(mark, bucket)):
                for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                    if f[slot] == mark:
                        return f, slot
        return None

    def __contains__(self, key: bytes) -> bool:
        return self._find(key) is not None

    def add(self, key: bytes) -> None:
        mark, bucket = _place(key)
        for f in self.filters:
            for kick in range(KICKS):
                for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                    if not f[slot]:
                        f[slot] = mark
                        return
                if kick:
                    slot = bucket * SLOTS + (mark + kick) % SLOTS
                    f[slot], mark = mark, f[slot]
                bucket = _other(mark, bucket)
        self.filters.append(array("H", bytes(2 * BUCKETS * SLOTS)))
        self.filters[-1][bucket * SLOTS] = mark

    def remove(self, key: bytes) -> None:
        """Take out one fingerprint of a key that was added before."""
        found = self._find(key)
        if found:
            found[0][found[1]] = 0
