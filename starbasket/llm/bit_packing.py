"""Bit packing for unsigned integers of 1 to 32 bits, stored contiguously, least significant bit first.

Eight values of width ``bit_width`` fill exactly ``bit_width`` bytes. The n-th value of every group therefore has
the same byte offset and shift, so all groups can be processed together in eight strided steps.
"""

import numpy as np

GROUP_SIZE = 8


def required_bits(max_value: int) -> int:
    return max(1, max_value.bit_length())


def byte_range(start_index: int, count: int, bit_width: int) -> tuple[int, int]:
    """Return the byte offset and length of the complete groups covering ``count`` values from ``start_index``."""
    start_group = start_index // GROUP_SIZE
    stop_group = -(-(start_index + count) // GROUP_SIZE)
    return start_group * bit_width, (stop_group - start_group) * bit_width


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack the values into bytes, zero-padding the last group."""
    if int(values.max(initial=0)) >> bit_width:
        raise ValueError(f"{values.max()} does not fit in {bit_width} bits")
    groups = np.pad(values, (0, -len(values) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(GROUP_SIZE):
        offset, shift = divmod(lane * bit_width, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range(-(-(shift + bit_width) // 8)):
            packed[:, offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete groups into little-endian unsigned 32-bit integers."""
    n_groups = len(packed) // bit_width
    padded = packed + bytes(bit_width + 8)
    groups = np.empty((n_groups, GROUP_SIZE), "<u4")
    for lane in range(GROUP_SIZE):
        offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(n_groups, "<u8", padded, offset, strides=bit_width)
        groups[:, lane] = (words >> shift) & (2**bit_width - 1)
    return groups.ravel()
