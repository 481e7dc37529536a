"""Encode text as token ids using a byte-level BPE vocabulary in the `tokenizers` JSON format."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from zellige.llm.arrays import flatten_to_bytes, lengths_to_offsets
from zellige.llm.word_cache import (
    TOKEN_IDS_TYPE,
    WordCache,
    scatter_lists,
    build_id_lists,
)

# Regex used by the byte-level pre-tokenizer to split text.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short words that start with a space and end in a visible character are safe to concatenate in any order.
_PLAIN_WORD_PATTERN = r"^ [\pL\pM\pN\pP\pS \n]*[\pL\pM\pN\pP\pS]\z"
_PLAIN_WORD_BYTES = 128
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class ByteBpe:
    """A much faster encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Texts are split into words, and BPE merges run only on cache misses. Plain words are encoded in bulk
    by `tiktoken` with the same vocabulary; the rest fall back to `tokenizers`. Broadcast it before use.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = None
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = pre_tokenizer.get("use_regex", True) and not (
            config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        )
        if pre_tokenizer.get("type") != "ByteLevel" or not is_supported:
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normaliser and prefix space"
            )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null, valid UTF-8."""
        if self._cache is None:
            self._load()
        data, offsets = flatten_to_bytes(texts)
        # A space after a visible character is always a token boundary.
        space_positions = (
            np.flatnonzero((data[2:] == ord(" ")) & (data[1:-1] > ord(" "))) + 2
        )
        is_word_start = np.zeros(len(data), bool)
        is_word_start[space_positions] = ~np.isin(
            data[space_positions - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
        )
        return self._cache.encode(data, offsets, is_word_start)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The vocabulary maps bytes that are not visible Latin-1 characters to code points starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(remapped_bytes, start=256))
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self._bulk = tiktoken.Encoding(
            "bulk", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._cache = WordCache(self._encode_words)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        words = words.cast(pa.string())
        is_plain = np.array(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        is_plain &= pc.binary_length(words).to_numpy() <= _PLAIN_WORD_BYTES
        for token in self._added_tokens:
            is_plain &= ~np.array(pc.match_substring(words, token))
        data, offsets = flatten_to_bytes(words.filter(is_plain))
        flat_ids = self._bulk.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        bulk_ids = build_id_lists(
            flat_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[flat_ids]), offsets),
        )
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.filter(~is_plain).tolist()
        ]
        return scatter_lists(
            [bulk_ids, pa.array(fallback_ids, TOKEN_IDS_TYPE)],
            [np.flatnonzero(is_plain), np.flatnonzero(~is_plain)],
        )
