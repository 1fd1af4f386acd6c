"""Keccak-256 (the original Keccak padding, as used by contract registries), vectorised.

Spark has no Keccak built-in, and ``sha3_256`` differs in its padding byte.  This is the
published Keccak-f[1600] permutation applied with NumPy across a whole Arrow batch: all
messages of the batch are absorbed in lock step, one 136-byte block at a time, so the
Python cost is per block position, not per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE = 136  # bytes absorbed per permutation for a 256-bit digest
KECCAK_PAD = 0x01  # original Keccak domain byte (SHA3-256 uses 0x06)
# Messages hashed together fill at most about so many bytes, or are a single one.
BUFFER_BYTES = 1 << 24


def _round_constants() -> np.ndarray:
    """The 24 iota constants, generated by the degree-8 LFSR of the Keccak specification."""
    state = 1
    out = []
    for _ in range(24):
        rc = 0
        for j in range(7):
            if state & 1:
                rc |= 1 << ((1 << j) - 1)
            state = ((state << 1) ^ 0x71) & 0xFF if state & 0x80 else (state << 1) & 0xFF
        out.append(rc)
    return np.array(out, dtype=np.uint64)


def _rho_pi() -> list[tuple[int, int, int]]:
    """(source lane, destination lane, rotation) of the combined rho and pi steps."""
    steps = []
    x, y = 1, 0
    for t in range(24):
        rot = ((t + 1) * (t + 2) // 2) % 64
        steps.append((x + 5 * y, y + 5 * ((2 * x + 3 * y) % 5), rot))
        x, y = y, (2 * x + 3 * y) % 5
    return steps


_RC = _round_constants()
_RHO_PI = _rho_pi()


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(a: np.ndarray) -> np.ndarray:
    """Keccak-f[1600] on a (rows, 25) uint64 lane array, lane index x + 5y."""
    for rnd in range(24):
        c = a[:, 0:5] ^ a[:, 5:10] ^ a[:, 10:15] ^ a[:, 15:20] ^ a[:, 20:25]
        d = np.roll(c, 1, axis=1) ^ _rotl(np.roll(c, -1, axis=1), 1)
        a = a ^ np.tile(d, 5)
        b = a.copy()
        for src, dst, rot in _RHO_PI:
            b[:, dst] = _rotl(a[:, src], rot)
        b5 = b.reshape(-1, 5, 5)
        a = (b5 ^ (~np.roll(b5, -1, axis=2) & np.roll(b5, -2, axis=2))).reshape(-1, 25)
        a[:, 0] ^= _RC[rnd]
    return a


def keccak256_many(messages: list[bytes], pad: int = KECCAK_PAD) -> list[str]:
    """Lower-case hex digests of ``messages``.

    Messages are hashed together in groups of similar length, so one very long message
    does not widen the buffer of many short ones.
    """
    digests, groups = [""] * len(messages), {}
    for i, m in enumerate(messages):
        groups.setdefault((len(m) // RATE).bit_length(), []).append(i)
    for size, members in groups.items():
        step = max(1, BUFFER_BYTES // (RATE << size))
        for at in range(0, len(members), step):
            own = members[at : at + step]
            for i, digest in zip(own, _hashed_together([messages[i] for i in own], pad)):
                digests[i] = digest
    return digests


def _hashed_together(messages: list[bytes], pad: int) -> list[str]:
    n = len(messages)
    blocks = np.array([len(m) // RATE + 1 for m in messages])
    width = int(blocks.max()) * RATE
    buf = np.zeros((n, width), dtype=np.uint8)
    for i, m in enumerate(messages):
        if m:
            buf[i, : len(m)] = np.frombuffer(m, dtype=np.uint8)
        buf[i, len(m)] ^= pad
        buf[i, blocks[i] * RATE - 1] ^= 0x80
    lanes = buf.view("<u8").reshape(n, -1, RATE // 8)
    state = np.zeros((n, 25), dtype=np.uint64)
    for k in range(int(blocks.max())):
        live = blocks > k
        s = state[live]
        s[:, : RATE // 8] ^= lanes[live, k, :]
        state[live] = _permute(s)
    digest = state[:, :4].astype("<u8").view(np.uint8).reshape(n, 32)
    return [bytes(row).hex() for row in digest]


@F.pandas_udf(T.StringType())
def _keccak_hex(text: pd.Series) -> pd.Series:
    messages = [b"" if t is None else str(t).encode("utf-8") for t in text]
    return pd.Series(["0x" + h for h in keccak256_many(messages)], index=text.index)


def keccak256_hex(text: Column) -> Column:
    """``0x`` + Keccak-256 of the UTF-8 bytes of ``text``; NULL hashes as empty text."""
    return _keccak_hex(text)
