"""Byte-pair encoding and decoding of text columns, matching the output of the ``tokenizers`` library.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers, the
format that training data loaders memory-map. Encoding and decoding are row-wise and need no shuffle.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from casemill.llm.batches import (
    TokenCache,
    to_binary_array,
    lengths_to_offsets,
    to_flat_bytes,
    sliced_udf,
    text_udf,
)
from casemill.llm.bpe_merges import MergeTable

ID_BYTES = 4

# The word pattern built into the byte-level pre-tokenizer.
BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A byte-level vocabulary maps these bytes to the same code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# For code points below the combining marks, NFC normalization is a no-op and all Unicode versions agree.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")


class BpeTokenizer:
    """Encodes and decodes columns with a byte-level BPE model loaded from a ``tokenizer.json``.

    Null is treated as empty in both directions. Texts are encoded in full, with no extra tokens,
    truncation or padding. An added token that appears in a text is encoded as that token and preserved
    on decoding. Decoding skips unknown ids and replaces invalid UTF-8 with U+FFFD. A file with
    unsupported settings raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = spark.sparkContext.broadcast(load_vocabulary(path))

    def encode(self, text: Column | str) -> Column:
        vocabulary = self._vocabulary
        return text_udf("bpe_encode", "binary", lambda: Encoder(vocabulary.value))(text)

    def decode(self, ids: Column | str) -> Column:
        vocabulary = self._vocabulary
        return sliced_udf("bpe_decode", "string", lambda: Decoder(vocabulary.value))(
            ids
        )


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return [] if stage is None else stage.get(sequence_key, [stage])


def _get_word_pattern(pre_tokenizers: list[dict]) -> str | None:
    match pre_tokenizers:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if not any(" " in word for word in regex.findall(pattern, "a b  1 2  . .")):
            return pattern
    return None


def load_vocabulary(path: str) -> dict:
    """Load the parts of a ``tokenizer.json`` needed for encoding and decoding, as plain values."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    pattern = _get_word_pattern(
        _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    )
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if pattern != BYTE_LEVEL_WORD_PATTERN:
        supported_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer": all(step in supported_normalizers for step in normalizers),
        "pre-tokenizer": pattern is not None,
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added tokens": not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"{path}: unsupported {', '.join(unsupported)}")

    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merge_pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    byte_chars = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
    to_bytes = str.encode if config["decoder"] is None else _token_to_bytes
    id_to_bytes = {
        token_id: to_bytes(token)
        for token, token_id in (token_to_id | added_tokens).items()
    }
    return {
        "pattern": pattern,
        "lowercase": {"type": "Lowercase"} in normalizers,
        "splitter": json.dumps(
            config
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
        "added": added_tokens,
        "byte_ids": np.array([token_to_id[char] for char in byte_chars], np.int32),
        "final_byte_ids": np.array(
            [token_to_id[char + suffix] for char in byte_chars], np.int32
        ),
        "merges": [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        ],
        "spellings": [
            id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)
        ],
        "separator": b" " if config["decoder"] is None else b"",
    }


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


class Encoder:
    """Encodes texts as packed token ids. Texts are chunked at spaces, and each distinct chunk is encoded once."""

    def __init__(self, vocabulary: dict):
        self._vocabulary = vocabulary
        self._merges = MergeTable(vocabulary["merges"])
        self._find_words = regex.compile(vocabulary["pattern"]).findall
        self._splitter = tokenizers.Tokenizer.from_str(vocabulary["splitter"])
        longest_first = sorted(vocabulary["added"], key=len, reverse=True)
        self._added_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        # A space followed by one of the flagged bytes always starts a word, regardless of the preceding text.
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in longest_first)]
        ] = False
        self._cache = TokenCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._begins_word[data[1:]]
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(data, boundaries)
            .cast(pa.large_string())
            .dictionary_encode()
        )
        ids, id_offsets = self._cache.token_ids(chunks, self._encode_chunks)
        return to_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            return self._find_words(
                text.lower() if self._vocabulary["lowercase"] else text
            )
        if self._splitter.normalizer is not None:
            text = self._splitter.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._splitter.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if not self._added_tokens.search("\n".join(chunks)):
            return self._encode_plain(chunks)
        splits = [self._added_tokens.split(chunk) for chunk in chunks]
        plain_parts = [part for parts in splits for part in parts[::2]]
        packed_ids = dict(zip(plain_parts, self._encode_plain(plain_parts)))
        packed_ids |= {
            token: token_id.to_bytes(ID_BYTES, "little")
            for token, token_id in self._vocabulary["added"].items()
        }
        return [b"".join(packed_ids[part] for part in parts) for parts in splits]

    def _encode_plain(self, chunks: list[str]) -> list[bytes]:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            words += self._words(chunk)
            chunk_offsets.append(len(words))
        data, offsets = to_flat_bytes(pa.array(words, pa.large_string()))
        symbols = self._vocabulary["byte_ids"][data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._vocabulary["final_byte_ids"][
            data[last_positions]
        ]
        ids, id_offsets = self._merges.apply(symbols, offsets)
        return (
            to_binary_array(ids.astype("<u4"), id_offsets[chunk_offsets])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


class Decoder:
    """Decodes packed token ids to texts."""

    def __init__(self, vocabulary: dict):
        self._spellings = pa.array([*vocabulary["spellings"], None], pa.large_binary())
        self._separator = pa.scalar(vocabulary["separator"], pa.large_binary())

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(packed_ids)
        tokens = self._spellings.take(
            np.minimum(data.view("<u4"), len(self._spellings) - 1)
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets // ID_BYTES]
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(valid_offsets, tokens.drop_null()),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
