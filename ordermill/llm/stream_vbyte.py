"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per integer.

Data bytes hold the values in little-endian order. Lengths are stored separately in control bytes,
two bits for each of four values, so decoding uses a table lookup instead of testing every byte.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_CODES = (np.arange(256)[:, None] >> _SHIFTS) & 3
# For each control byte, a mask of which of its four values' sixteen bytes are stored.
_BYTE_MASKS = (np.arange(4) <= _CODES[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_stored_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored_byte_indices(control, count)] = data
    return values


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
