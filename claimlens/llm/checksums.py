"""CRC-32C of many byte strings at once, as record files carry it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78
BLOCK = 256


def _after_two_bytes(state: np.ndarray) -> np.ndarray:
    for _ in range(16):
        state = (state >> 1) ^ np.where(state & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return state


def _word_tables() -> tuple[np.ndarray, np.ndarray]:
    """What the low and the high half of a 32-bit word turn the register into."""
    high = _after_two_bytes(np.arange(1 << 16, dtype=np.uint32))
    return _after_two_bytes(high.copy()), high


LOW, HIGH = _word_tables()


def _next(state: np.ndarray) -> np.ndarray:
    return LOW[state & 0xFFFF] ^ HIGH[state >> 16]


def _block_tables() -> tuple[np.ndarray, np.ndarray]:
    """What ``BLOCK`` zero bytes turn each half of the register into."""
    low, high = np.arange(1 << 16, dtype=np.uint32), np.arange(1 << 16, dtype=np.uint32) << 16
    for _ in range(BLOCK // 4):
        low, high = _next(low), _next(high)
    return low, high


BLOCK_LOW, BLOCK_HIGH = _block_tables()


@lru_cache(maxsize=1 << 16)
def _of_few_bytes(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = (state >> 1) ^ (POLYNOMIAL if state & 1 else 0)
    return state ^ 0xFFFFFFFF


def crc32c(strings: list[bytes]) -> np.ndarray:
    """CRC-32C of each string.

    Zeros before a string leave a register that starts at 0 as it is, so all
    strings are padded in front to whole blocks, all blocks run side by side,
    and each string's blocks are then joined in order. The few bytes of a
    string shorter than the register are taken one by one.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    if not len(strings):
        return np.zeros(0, np.uint32)
    if lengths.min() < 4:
        found, long = np.zeros(len(strings), np.uint32), lengths >= 4
        found[~long] = [_of_few_bytes(s) for s in strings if len(s) < 4]
        found[long] = crc32c([s for s in strings if len(s) >= 4])
        return found
    blocks = -(-lengths // BLOCK)
    ends = blocks.cumsum()
    padded = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    for string, end in zip(strings, ends * BLOCK):
        padded[end - len(string):end] = np.frombuffer(string, np.uint8)
    starts = ends * BLOCK - lengths
    padded[(starts[:, None] + np.arange(4)).ravel()] ^= 0xFF
    state = np.zeros(len(padded) // BLOCK, np.uint32)
    for word in np.ascontiguousarray(padded.view("<u4").reshape(-1, BLOCK // 4).T):
        state = _next(state ^ word)
    total = np.zeros(len(strings), np.uint32)
    first = ends - blocks
    for step in range(int(blocks.max())):
        open_ = np.flatnonzero(blocks > step)
        before = total[open_]
        total[open_] = BLOCK_LOW[before & 0xFFFF] ^ BLOCK_HIGH[before >> 16] ^ state[first[open_] + step]
    return ~total


def masked(checksum: np.ndarray) -> np.ndarray:
    """The rotated and shifted form that record files store, so checksums of checksums stay useful."""
    return ((checksum >> 15) | (checksum << 17)) + np.uint32(0xA282EAD8)
