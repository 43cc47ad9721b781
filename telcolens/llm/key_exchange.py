"""Many 64-bit keys with their owners, packed for a shuffle: one row for each part instead of one for each key."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

KEY_BYTES = 6
PACKED = "part int, keys binary, owners binary, ids binary"


def pack_keys(keys: np.ndarray, owners: np.ndarray, ids: np.ndarray, parts: int) -> list[tuple]:
    """Rows of (part, keys, owners, ids); equal keys get the same part. `owners` are positions in `ids`, at most 65,536."""
    part = (keys >> np.uint64(KEY_BYTES * 8)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    borders = np.searchsorted(part[order], np.arange(parts + 1))
    narrow = keys[order].view("u1").reshape(-1, 8)[:, :KEY_BYTES]
    rows = []
    for p in np.flatnonzero(np.diff(borders)):
        a, b = borders[p], borders[p + 1]
        used, place = np.unique(owners[order[a:b]], return_inverse=True)
        rows.append((int(p), narrow[a:b].tobytes(), place.astype("u2").tobytes(), ids[used].astype("i8").tobytes()))
    return rows


def wide_keys(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // KEY_BYTES, 8), "u1")
    wide[:, :KEY_BYTES] = np.frombuffer(packed, "u1").reshape(-1, KEY_BYTES)
    return wide.view("u8").ravel()


def narrow_keys(keys: np.ndarray) -> bytes:
    return keys.view("u1").reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def unpack_keys(rows: Iterable[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of one part and the ids of their owners, sorted by key and id."""
    keys, owners = [np.zeros(0, "u8")], [np.zeros(0, "i8")]
    for key, owner, ids in rows:
        keys.append(wide_keys(key))
        owners.append(np.frombuffer(ids, "i8")[np.frombuffer(owner, "u2")])
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((owner, key))
    return key[order], owner[order]
