"""Encode text with a published byte-level BPE vocabulary, and decode token ids.

Both operations run in a single pass with no shuffle. Text is pre-tokenised by
:mod:`riskloom.llm.bpe_words`; words are encoded by :mod:`riskloom.llm.bpe_merges` and cached per task.
"""

import array
import functools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.bpe_merges import BoundedCache, MergeTable
from riskloom.llm.bpe_words import (
    BYTE_SYMBOLS,
    PreTokeniser,
    from_symbols,
    to_byte_symbols,
)
from riskloom.llm.frames import with_kernel_columns
from riskloom.llm.words import counts_to_offsets, lists, records

# The vocabulary is serialised with the tasks, so its size is capped.
MAX_VOCABULARY_BYTES = 64 << 20

_WORD_CACHE_SIZE = 500_000
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """A byte-level BPE vocabulary from ``tokenizer.json``, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        spec = json.loads(Path(path).read_bytes())
        _check_supported(spec)
        model = spec["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        encoder = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._rules = PreTokeniser(spec)
        self._word_ids = BoundedCache(
            functools.partial(_encode_word, encoder), _WORD_CACHE_SIZE
        )

        self._restores_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        to_bytes = from_symbols if self._restores_bytes else str.encode
        token_bytes = [
            to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
        self._blob = b"".join(token_bytes)
        self._offsets = counts_to_offsets(list(map(len, token_bytes))).astype(np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are recognised but never added."""
        utf8_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        packed = [
            self._encode_text(text.decode(errors="replace")) for text in utf8_texts
        ]
        return lists(
            [len(ids) // 4 for ids in packed], np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text using the offset table, skipping unknown and null ids.

        If the file specifies no decoder, the raw token strings are joined with spaces.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        sizes = np.diff(self._offsets)
        is_known = (ids >= 0) & (ids < len(sizes)) & (sizes.take(ids, mode="clip") > 0)
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        if not is_known.all():
            ids = ids[is_known]
            counts = np.diff(counts_to_offsets(is_known)[counts_to_offsets(counts)])
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._blob)]
        tokens = pa.Array.from_buffers(pa.binary(), len(sizes), buffers).take(ids)
        joined = pc.binary_join(
            lists(counts, tokens), b"" if self._restores_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_text(self, text: str) -> bytes:
        packed = []
        for part in self._special.split(text):
            if part in self._special_ids:
                packed.append(array.array("i", [self._special_ids[part]]).tobytes())
            else:
                packed += map(self._word_ids.__getitem__, self._rules.words(part))
        return b"".join(packed)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text``; null or empty text gives an empty array.

    All rows, including duplicates, and all other columns are kept. Any existing ``token_ids`` is replaced.
    """
    return with_kernel_columns(
        docs,
        "text",
        lambda texts: records(token_ids=vocabulary.encode(texts)),
        "token_ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; a null array gives an empty string."""
    return with_kernel_columns(
        df,
        "token_ids",
        lambda ids: records(decoded=vocabulary.decode(ids)),
        "decoded string",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` within a single Python worker."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = vocabulary.encode(texts)
        return records(token_ids=token_ids, decoded=vocabulary.decode(token_ids))

    return with_kernel_columns(
        docs, "text", encode_and_decode, "token_ids array<int>, decoded string"
    )


def _encode_word(merges: MergeTable, word: str) -> bytes:
    return array.array("i", merges.encode(to_byte_symbols(word))).tobytes()


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if model["type"] != "BPE" or not set(BYTE_SYMBOLS) <= model["vocab"].keys():
        raise ValueError("only byte-level BPE vocabularies are supported")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t.get(name) for t in added_tokens)
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(f"not supported in a vocabulary: {', '.join(unsupported)}")
