"""Tokenise batches of text with a given tokenizer, encoding each distinct word only once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from answerlake.llm.texts import lengths_to_offsets, list_array, text_bytes

# A byte-level pre-tokenizer always splits between a letter and any of these delimiters, and
# between any visible character and a whitespace delimiter.
_WORD_DELIMITERS = b" \n.,;:!?"
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256


class CachingEncoder:
    """Computes ``Tokenizer.encode(text, add_special_tokens=False).ids`` several times faster.

    Byte-level BPE never merges across pre-tokenizer boundaries. Texts are split at positions that
    are guaranteed to be such boundaries, and the token ids of the resulting words are stored in a
    bounded cache. Other tokenizer types fall back to encoding the full text. With
    ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._token_bytes = _token_lengths(json.loads(tokenizer_json))
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null text."""
        if self._token_bytes is None:
            return pa.array(
                self._ids(texts.fill_null("").to_pylist()), self._word_ids.type
            )
        data, text_offsets = text_bytes(texts)
        offsets = _find_word_boundaries(data, text_offsets)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ids = self._look_up(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        )
        return list_array(
            ids.values, ids.offsets.to_numpy()[offsets.searchsorted(text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Cached words come first in the dictionary, in order."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(encoded.dictionary[n_cached:])]
        )
        self._words, self._word_ids = (
            encoded.dictionary[:_MAX_CACHED_WORDS],
            ids[:_MAX_CACHED_WORDS],
        )
        return ids.take(encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches and map the token ids back to words by byte offset."""
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        )
        encoded = (self._ids([batch], is_pretokenized=True)[0] for batch in batches)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return list_array(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                text_bytes(words)[1]
            ),
        )

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _token_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None if the tokenizer cannot encode word by word."""
    model = config["model"]
    added = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_cacheable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(
            set(token["content"].encode()) & set(_WORD_DELIMITERS) for token in added
        )
    )
    if not is_cacheable:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the word boundary offsets in UTF-8 ``data``, including all ``text_offsets``."""
    delimiter_table = bytes(value in _WORD_DELIMITERS for value in range(256))
    indices = np.frombuffer(data.tobytes().translate(delimiter_table), bool).nonzero()[
        0
    ]
    prev_byte = data[indices - 1]
    is_space = data[indices] <= ord(" ")
    is_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible = (prev_byte - np.uint8(0x21) < 0x5E) | (
        data.take(indices - 2, mode="clip") >= 0xC3
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[indices] = is_letter | is_space & is_visible
    is_boundary[text_offsets] = True
    return is_boundary.nonzero()[0]
