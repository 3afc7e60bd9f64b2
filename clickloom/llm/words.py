"""Vectorized word hashing for batches of texts, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import GOLDEN_RATIO_64, concat_ranges, mix64, unpack_binary

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = bytes(
    _LETTER if byte > 127 or chr(byte).isalnum() else _MARK if byte > 32 else _SPACE
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(
    texts: pa.Array, punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lower-cased words, and the offsets of each text's words.

    A word is a run of letters and digits. All non-ASCII characters count as letters, except the
    space and punctuation blocks at U+0080-00BF, U+2000-207F and U+3000-303F. If ``punctuation`` is
    true, each run of ASCII punctuation also counts as a word.
    """
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    padded = bytearray(data) + bytes(8)
    byte_classes = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
    _mask_multibyte_punctuation(data, byte_classes)
    is_boundary = np.ones(len(byte_classes), bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_classes = byte_classes[boundaries[:-1]]
    word_runs = np.flatnonzero(
        run_classes != _SPACE if punctuation else run_classes == _LETTER
    )
    starts = boundaries[word_runs]
    return _hash_spans(
        padded, starts, boundaries[word_runs + 1] - starts
    ), starts.searchsorted(offsets)


def _mask_multibyte_punctuation(data: np.ndarray, byte_classes: np.ndarray) -> None:
    lead_positions = np.flatnonzero(data >= 0xC2)
    first = data[lead_positions]
    second = data[lead_positions + 1]
    two_byte_starts = lead_positions[first == 0xC2]
    three_byte_starts = lead_positions[
        ((first == 0xE2) & (second <= 0x81)) | ((first == 0xE3) & (second == 0x80))
    ]
    byte_classes[two_byte_starts[:, None] + np.arange(2)] = _SPACE
    byte_classes[three_byte_starts[:, None] + np.arange(3)] = _SPACE


def _hash_spans(
    padded: bytearray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte spans in eight-byte chunks."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(tail_chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes
