"""A byte-level BPE tokenizer for Arrow columns, loaded from a ``tokenizer.json`` file.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that
training data loaders read.
"""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tickerloom.llm import arrays
from tickerloom.llm.bpe_merges import MergeTable

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TEXT_BYTES_PER_BATCH = 6 << 20

# Vocabulary files map these bytes to their own code points, and the rest to code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_UNPRINTABLE_BYTES, 256)
)

# Normalizer and pre-tokenizer config for vocabularies that lower-case text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# With that config, chunks of these characters split wherever the byte class changes: ASCII
# except the apostrophe, and Latin and Cyrillic letters with a simple lower-case mapping.
_SIMPLE_CHUNK_PATTERN = "^[!-&(-~À-ÖØ-öø-įĲ-žЀ-џ]+$"
_OTHER, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _OTHER
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Tokenizer:
    """Encodes and decodes like the ``tokenizers`` library, without adding special tokens.

    The library is used only to normalise and pre-tokenize text outside the fast path, so that
    results follow its Unicode tables. Its BPE merge implementation is not used.
    """

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.added).items()
        }
        n_ids = max(id_to_token) + 1

        alphabet = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.inner_symbol = np.array([vocabulary[c] for c in alphabet], np.int32)
        self.final_symbol = np.array(
            [vocabulary[c + word_suffix] for c in alphabet], np.int32
        )
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            np.union1d(self.inner_symbol, self.final_symbol).tolist(),
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs],
            n_ids,
        )

        empty_model_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(spec | empty_model_spec)
        )
        self.normalizer = hf_tokenizer.normalizer
        self.splitter = hf_tokenizer.pre_tokenizer
        self.drops_spaces = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self.added))
        )
        escaped_tokens = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

        self.decodes_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: (
                _to_bytes(token)
                if self.decodes_bytes and token in vocabulary
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(n_ids + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as token ids. Each distinct chunk and word is encoded only once."""
        if not self.drops_spaces:
            return self._encode_any(texts)
        chunks, chunk_ids, text_offsets = arrays.split_words(texts)
        is_simple = pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for added_token in self.added:
            is_simple &= ~pc.match_substring(chunks, added_token).to_numpy(
                zero_copy_only=False
            )
        encoded = pa.concat_arrays(
            [
                self._encode_plain(chunks.filter(is_simple)),
                self._encode_any(chunks.filter(~is_simple)),
            ]
        )
        encoded_indices = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        return arrays.concatenate_groups(
            encoded.take(encoded_indices).take(chunk_ids), text_offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode non-null token id values, keeping special tokens and skipping unknown ids."""
        data, offsets = arrays.to_bytes_and_offsets(token_ids)
        tokens = self.spellings.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self.spellings) - 1)
        )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        separator = pa.scalar(b"" if self.decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        if not self.decodes_bytes:
            return joined.cast(pa.string())
        texts = [
            str(view, "utf-8", "replace") for view in arrays.iter_byte_views(joined)
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.dictionary_encode()
        data, offsets = arrays.to_bytes_and_offsets(words.dictionary)
        symbols = self.inner_symbol[data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self.final_symbol[data[last_byte_indices]]
        tokens, token_offsets = self.merges.encode(symbols, offsets)
        return arrays.to_binary_array(
            tokens.astype(TOKEN_ID_DTYPE), token_offsets
        ).take(words.indices)

    def _encode_plain(self, chunks: pa.Array) -> pa.Array:
        data, chunk_offsets = arrays.to_bytes_and_offsets(pc.utf8_lower(chunks))
        byte_classes = _BYTE_CLASSES[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) | (
            byte_classes[1:] == _DIGIT
        )
        is_boundary[chunk_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = self._encode_words(arrays.to_binary_array(data, word_offsets))
        return arrays.concatenate_groups(
            encoded, np.searchsorted(word_offsets, chunk_offsets)
        )

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        added_token_indices = {token: i for i, token in enumerate(self.added)}
        words, encoded_indices, offsets = [], [], [0]
        for text in texts.to_pylist():
            for part in self.added_pattern.split(text):
                if part in added_token_indices:
                    encoded_indices.append(added_token_indices[part])
                    continue
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                for word, _ in self.splitter.pre_tokenize_str(normalized):
                    encoded_indices.append(len(added_token_indices) + len(words))
                    words.append(_to_bytes(word))
            offsets.append(len(encoded_indices))
        added_ids = np.array(list(self.added.values()), TOKEN_ID_DTYPE)
        encoded = pa.concat_arrays(
            [
                arrays.to_binary_array(added_ids, np.arange(len(added_ids) + 1)),
                self._encode_words(pa.array(words, pa.large_binary())),
            ]
        )
        return arrays.concatenate_groups(
            encoded.take(np.array(encoded_indices, int)), np.array(offsets)
        )


@lru_cache(2)
def _read_tokenizer(path: Path, modified: int) -> Tokenizer:
    return Tokenizer(json.loads(path.read_text("utf-8")))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Read a tokenizer file, by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file; tasks are sent its tables, about 10 MB.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return _read_tokenizer(file, file.stat().st_mtime_ns)
