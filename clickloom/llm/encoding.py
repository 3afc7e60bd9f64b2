"""Text encoding with a ``tokenizers`` tokenizer file, caching the token ids of each distinct word.

A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. Texts are therefore split
at guaranteed boundaries, the library encodes the pieces missing from the worker's cache, and the
token ids are concatenated. The result is identical to encoding the whole text. Other tokenizer
types fall back to encoding whole texts.
"""

import functools
import operator
import re
from codecs import charmap_decode
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from clickloom.llm.arrays import pack_binary, unpack_binary

# Limits on the number and length of cached pieces: about 100 MB per worker.
_MAX_CACHED_PIECES = 690_000
_MAX_CACHED_PIECE_BYTES = 40
_WORDS_PER_CALL = 24
# Latin and Cyrillic letters, which are classified as letters in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+")

_OTHER, _ALPHANUMERIC, _STOP, _NEWLINE, _SPACE, _UNSURE = range(6)


def _classify_byte(byte: int) -> int:
    if byte <= 32:
        return {10: _NEWLINE, 32: _SPACE}.get(byte, _UNSURE)
    return (
        _STOP
        if byte in b".,:;!?"
        else _ALPHANUMERIC if bytes([byte]).isalnum() else _OTHER
    )


def _byte_alphabet() -> str:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, count(256))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_ALPHABET = _byte_alphabet()


class Encoder:
    """Encodes texts as arrays of little-endian ``dtype`` token ids, adding no special tokens."""

    def __init__(self, definition: str, dtype: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._dtype = dtype
        self._cuts_words = _supports_word_splitting(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each non-null text."""
        if not self._cuts_words:
            return self._encode_whole(texts.cast(pa.large_binary()).to_pylist())
        data, offsets = unpack_binary(texts)
        split_points = _find_safe_split_points(data, offsets)
        pieces = pack_binary(data, split_points).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._look_up(_to_bytes_list(pieces.dictionary)).take(pieces.indices)
        )
        return _to_bytes_list(
            pack_binary(ids, id_offsets[split_points.searchsorted(offsets)])
        )

    def _look_up(self, pieces: list[bytes]) -> pa.Array:
        cached_ids = list(map(self._known.get, pieces))
        words, other_pieces = [], []
        for piece in compress(pieces, map(operator.not_, cached_ids)):
            (words if _PLAIN_WORD.fullmatch(piece.decode()) else other_pieces).append(
                piece
            )
        new_entries = dict(
            zip(
                words + other_pieces,
                self._encode_words(words) + self._encode_whole(other_pieces),
            )
        )
        if len(self._known) + len(new_entries) > _MAX_CACHED_PIECES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_PIECES * 2 // 3))
        self._known.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= _MAX_CACHED_PIECE_BYTES
        )
        return pa.array(
            [ids or new_entries[piece] for piece, ids in zip(pieces, cached_ids)],
            pa.large_binary(),
        )

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, self._dtype).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Run the model directly on chunks of NUL-terminated words, which need no pre-tokenizer."""
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        byte_level_texts = [
            charmap_decode(b"\0".join([*chunk, b""]), "strict", _ALPHABET)[0]
            for chunk in chunks
        ]
        encodings = self._merger.encode_batch_fast(
            byte_level_texts, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._dtype
        )
        word_ends = np.flatnonzero(ids == self._merger.token_to_id(_ALPHABET[0]))
        return _to_bytes_list(
            pack_binary(
                np.delete(ids, word_ends),
                np.append(0, word_ends - np.arange(len(word_ends))),
            )
        )


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str, dtype: str) -> Encoder:
    """Return the process-wide encoder, whose cache is reused across tasks."""
    return Encoder(definition, dtype)


def _to_bytes_list(binary_array: pa.Array) -> list[bytes]:
    return binary_array.to_numpy(zero_copy_only=False).tolist()


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and not (tokenizer.model.dropout or tokenizer.model.ignore_merges)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and [token for token in tokenizer.get_vocab() if _ALPHABET[0] in token]
        == [_ALPHABET[0]]
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or max(token.content.encode().translate(_BYTE_CLASSES)) >= _STOP
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and offsets where the pre-tokenizer splits regardless of context.

    It always splits before whitespace that follows non-whitespace, after an isolated newline,
    and before punctuation (``.,:;!?``) that follows a letter or digit.
    """
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    byte_classes[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = _UNSURE
    byte_classes[
        np.flatnonzero((data >= 0xE1) & (data <= 0xE3))[:, None] + np.arange(3)
    ] = _UNSURE
    is_non_space = byte_classes <= _STOP
    is_newline = byte_classes == _NEWLINE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (
        is_newline[1:] | (byte_classes[1:] == _SPACE)
    )
    is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] == _STOP
    )
    is_boundary[2:-1] |= is_non_space[:-2] & is_newline[1:-1] & is_non_space[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
