"""Encode texts as token ids, serialized as little-endian 32-bit integers."""

from __future__ import annotations

import string
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwise.llm.support.texts import iter_text_chunks

ID_BYTES = 4
BYTES_PER_BATCH = 4 << 20

_REMEMBERED_BYTES = 64 << 20
_PROBE_TEXT = "It's 12.5%, isn't it?\r\n\n\tÉté  (naïve) A-b x\v\fy " + "z".join(
    string.punctuation
)

# Sentinels that separate texts: a byte that never occurs in UTF-8 and an unused token id.
_BREAK, _BREAK_ID = b"\xff", 2**32 - 1


def serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that lowercases, drops whitespace and splits letters from punctuation encodes each
    word independently. If a probe text confirms this, token ids are cached per word, which is
    several times faster than recomputing the merges. Otherwise, texts are tokenized whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words = pa.array([_BREAK])
        self._ids = pa.array([serialize_token_ids([_BREAK_ID])])
        added_token_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = set(string.punctuation) - set(added_token_chars)
        self._kinds = bytes(
            (
                1
                if chr(byte) in string.ascii_letters
                else 3 if chr(byte) in delimiters else 0
            )
            for byte in range(256)
        )
        self.by_word = self._by_word(_PROBE_TEXT.encode()) == self._whole(
            _PROBE_TEXT.encode()
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return [self._whole(text) for text in texts]
        sanitized = (text.replace(_BREAK, "�".encode()) for text in texts)
        chunks = iter_text_chunks(
            (b" " + _BREAK + b" ").join(sanitized), 2 * BYTES_PER_BATCH
        )
        ids = b"".join(map(self._by_word, chunks))
        ends = (
            np.flatnonzero(np.frombuffer(ids, "<u4") == _BREAK_ID) * ID_BYTES
        ).tolist()
        starts = [0, *(end + ID_BYTES for end in ends)]
        return [ids[start:end] for start, end in zip(starts, [*ends, None])]

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return serialize_token_ids(encoding.ids)

    def _word(self, word: bytes) -> bytes:
        if not word.isalpha():
            return self._whole(word)
        # ASCII letters need no Unicode normalization or pre-tokenization.
        return serialize_token_ids(
            [token.id for token in self._model.tokenize(word.lower().decode())]
        )

    def _by_word(self, text: bytes) -> bytes:
        char_classes = np.frombuffer(text.translate(self._kinds), np.uint8)
        split_positions = np.flatnonzero(char_classes[1:] - char_classes[:-1] == 2) + 1
        spaced_text = np.insert(
            np.frombuffer(text, np.uint8), split_positions, ord(" ")
        ).tobytes()
        words = pc.ascii_split_whitespace(
            pa.array([spaced_text]).view(pa.string())
        ).flatten()
        dict_encoded = words.view(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.buffers()[2][: ids.total_values_length].to_pybytes()

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids, tokenizing and caching any cache misses.

        A full cache evicts its newer half, since frequent words tend to be seen first.
        """
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            older_half = slice(len(self._words) // 2 + 1)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        matches = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        new_ids = pa.array(
            [self._word(word) for word in new_words.to_numpy(False)], pa.binary()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return one shared encoder per Python worker, so its word cache is reused across tasks."""
    return TextEncoder(definition)
