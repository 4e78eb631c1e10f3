"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Level 0 stores the lowest bits of every value, along with a continuation bitmap that flags the values
with more bits. Level 1 stores the next bits of only those values, and so on. A value's position in the
next level is the number of set bits before its own, which a rank directory returns in constant time
(Brisaboa, Ladra and Navarro, 2013).

All numbers are little-endian and every array is padded to a multiple of eight bytes:

    u64 level count, then per level: u64 chunk width in bits, u64 value count
    per level: the packed chunks, lowest bits first; and on every level but the last
        u64[] bitmap, u32[] rank of each 256-bit block, u8[] rank of each word within its block
"""

from collections.abc import Iterator, Sequence

import numpy as np

from fleetvitals.llm.common.arrays import lengths_to_offsets

# Chunk widths that suit vocabularies of up to 65,536 ids and still cover all 32-bit ids.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
_WORDS_PER_BLOCK = 4


def aligned(array: np.ndarray) -> bytes:
    """Return the bytes of `array`, zero-padded to a multiple of eight."""
    return array.tobytes() + bytes(-array.nbytes % 8)


class BufferReader:
    """Sequential zero-copy reader for aligned arrays in a buffer."""

    def __init__(self, buffer: bytes) -> None:
        self.buffer, self.offset = buffer, 0

    def take(self, dtype: str, count: int) -> np.ndarray:
        array = np.frombuffer(self.buffer, dtype, count, self.offset)
        self.offset += array.nbytes + -array.nbytes % 8
        return array


def validate_widths(widths: Sequence[int]) -> None:
    if not widths or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("chunk widths must be 1, 2, 4 or 8 bits")


def _pack_chunks(values: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    chunks = np.pad(
        values.astype(np.uint8) & (1 << width) - 1, (0, -len(values) % chunks_per_byte)
    )
    return np.bitwise_or.reduce(
        [
            chunks[slot::chunks_per_byte] << slot * width
            for slot in range(chunks_per_byte)
        ]
    )


def _build_rank_bitmap(continuation_mask: np.ndarray) -> Iterator[np.ndarray]:
    # Append a sentinel bit so that rank queries also work at the end of the level.
    bitmap = np.frombuffer(
        aligned(np.packbits(np.append(continuation_mask, False), bitorder="little")),
        "<u8",
    )
    ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1]
    block_ranks = ranks[::_WORDS_PER_BLOCK]
    yield from (
        bitmap,
        block_ranks.astype("<u4"),
        (ranks - block_ranks.repeat(_WORDS_PER_BLOCK)[: len(ranks)]).astype("u1"),
    )


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit values, using only as many levels from `widths` as needed."""
    validate_widths(widths)
    header, arrays = [], []
    for width in widths:
        header += [width, len(values)]
        arrays.append(_pack_chunks(values, width))
        continuation_mask = values >= 1 << width
        if not continuation_mask.any():
            return b"".join(
                map(aligned, [np.array([len(header) // 2, *header], "<u8"), *arrays])
            )
        arrays += _build_rank_bitmap(continuation_mask)
        values = values.compress(continuation_mask) >> width
    raise ValueError(f"some values need more than the {sum(widths)} bits of the levels")


class _Level:
    def __init__(
        self, reader: BufferReader, width: int, count: int, last: bool
    ) -> None:
        self.width, self.count = width, count
        self.packed = reader.take("u1", -(-count * width // 8))
        num_words = 0 if last else count // 64 + 1
        self.bitmap = reader.take("<u8", num_words)
        self.block_ranks = reader.take("<u4", -(-num_words // _WORDS_PER_BLOCK))
        self.word_ranks = reader.take("u1", num_words)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        base_rank = (
            self.block_ranks[word_index // _WORDS_PER_BLOCK].astype(np.int64)
            + self.word_ranks[word_index]
        )
        return base_rank + np.bitwise_count(self.bitmap[word_index] & low_bits_mask)


def _unpack_fields_at(
    packed: np.ndarray, width: int, positions: np.ndarray
) -> np.ndarray:
    bit_offsets = positions * width
    return (packed[bit_offsets >> 3] >> (bit_offsets & 7)) & (1 << width) - 1


def _unpack_field_range(
    packed: np.ndarray, width: int, begin: int, end: int
) -> np.ndarray:
    fields_per_byte = 8 // width
    byte_slice = packed[begin // fields_per_byte : -(-end // fields_per_byte)]
    fields = np.column_stack(
        [
            (byte_slice >> slot * width) & (1 << width) - 1
            for slot in range(fields_per_byte)
        ]
    )
    return fields.ravel()[begin % fields_per_byte :][: end - begin]


class AddressableCodes:
    """Zero-copy, random-access view of DAC-encoded values."""

    def __init__(self, reader: BufferReader) -> None:
        num_levels = int(reader.take("<u8", 1)[0])
        header = reader.take("<u8", 2 * num_levels).reshape(num_levels, 2).tolist()
        self.levels = [
            _Level(reader, *sizes, last=level_number == num_levels)
            for level_number, sizes in enumerate(header, 1)
        ]

    def __len__(self) -> int:
        return self.levels[0].count

    def at(self, positions: np.ndarray, depth: int = 0) -> np.ndarray:
        """Decode the values at `positions`. Each reads one chunk, one bitmap word and two rank entries per level."""
        level = self.levels[depth]
        values = _unpack_fields_at(level.packed, level.width, positions).astype("<u4")
        if depth + 1 < len(self.levels):
            continuation_indices = np.flatnonzero(
                _unpack_fields_at(level.bitmap.view(np.uint8), 1, positions)
            )
            values[continuation_indices] |= (
                self.at(level.rank(positions[continuation_indices]), depth + 1)
                << level.width
            )
        return values

    def between(self, begin: int, end: int, depth: int = 0) -> np.ndarray:
        """Decode the range [begin, end). Chunks are contiguous on every level, so only the endpoints need a rank query."""
        level = self.levels[depth]
        values = _unpack_field_range(level.packed, level.width, begin, end).astype(
            "<u4"
        )
        if depth + 1 < len(self.levels):
            continuation_indices = np.flatnonzero(
                _unpack_field_range(level.bitmap.view(np.uint8), 1, begin, end).view(
                    bool
                )
            )
            values[continuation_indices] |= (
                self.between(*level.rank(np.array([begin, end])).tolist(), depth + 1)
                << level.width
            )
        return values
