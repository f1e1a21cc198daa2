"""Stream VByte: variable-length integer encoding with separate control bytes (Lemire et al., 2018).

Each value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for four
values in two bits each, least significant bits first. Every sequence starts on a new control byte,
so it can be decoded independently or together with adjacent sequences.
"""

import numpy as np
import pyarrow as pa

from salesflow.llm.words import as_binary_array, sizes_to_offsets

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Indexed by control byte: the lengths of its four values, and which of the 4 x 4 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTE_MASKS = np.arange(4) < _LENGTHS[:, :, None]


def control_sizes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for each sequence, given its value count."""
    return (counts + 3) // 4


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode consecutive sequences of lengths ``counts`` into control bytes and data bytes."""
    values = values.astype("<u4")
    length_codes = sum((values >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    used_mask = _used_slot_mask(counts)
    slots = np.zeros(len(used_mask), np.uint8)
    slots[used_mask] = length_codes
    control = sum(slots[slot::4] << shift for slot, shift in enumerate(_SHIFTS))
    data = values.view(np.uint8)[_stored_byte_mask(control, used_mask)]
    value_offsets = sizes_to_offsets(counts)
    return (
        as_binary_array(control, sizes_to_offsets(control_sizes(counts))),
        as_binary_array(
            data, sizes_to_offsets(length_codes)[value_offsets] + value_offsets
        ),
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive sequences of lengths ``counts`` into a flat array of values."""
    stored_mask = _stored_byte_mask(control, _used_slot_mask(counts))
    padded = np.zeros(len(stored_mask), np.uint8)
    padded[stored_mask] = data
    return padded.view("<u4")


def _used_slot_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask over each control byte's four slots: true for values, false for padding."""
    run_lengths = np.column_stack([counts, -counts % 4]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)


def _stored_byte_mask(control: np.ndarray, used_mask: np.ndarray) -> np.ndarray:
    """Return a mask over each value's four bytes: true for those stored in the data stream."""
    slot_masks = _STORED_BYTE_MASKS.view(np.uint32).take(control, axis=0).ravel()
    return slot_masks[used_mask].view(bool)
