"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data. Each control byte describes four integers, using two
bits per integer for its byte length minus one, starting at the least significant bits. Data bytes
are little-endian.
"""

import numpy as np

GROUP_SIZE = 4

_SHIFTS = 2 * np.arange(GROUP_SIZE, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1

# Lookup tables indexed by control byte: how many of the group's 16 bytes are stored, and which.
GROUP_BYTES = _LENGTHS.sum(axis=1)
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes. The count must be a multiple of four."""
    groups = values.astype("<u4").reshape(-1, GROUP_SIZE)
    length_codes = sum((groups >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, groups.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four integers per control byte."""
    padded = np.zeros(4 * GROUP_SIZE * len(control), np.uint8)
    padded[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")
