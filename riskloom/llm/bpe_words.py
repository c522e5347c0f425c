"""Normalise and pre-tokenise text according to a ``tokenizer.json`` file.

Unicode versions differ between libraries, so the tokenizers library is the reference
implementation. Because it is slow, text whose characters behave the same in every Unicode version
takes a fast path that applies the file's regex directly and produces the same words.
"""

import functools
import json
import re
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Latin, Cyrillic, common punctuation, kana and the older CJK ideographs; no combining characters.
FAST_PATH_CHARS = (
    "\x00-\u024f\u0400-\u045f\u2010-\u2027\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5"
)

_NON_FAST_PATH_RE = re.compile(f"[^{FAST_PATH_CHARS}]")
# The built-in pattern that the ByteLevel pre-tokeniser applies when use_regex is enabled.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _build_byte_symbols() -> str:
    """Build the byte alphabet: printable bytes map to themselves, others to code points from 256 up."""
    byte_chars = map(chr, range(256))
    substitutes = map(chr, range(256, 512))
    return "".join(
        c if c > " " and c.isprintable() else next(substitutes) for c in byte_chars
    )


BYTE_SYMBOLS = _build_byte_symbols()
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def to_byte_symbols(word: str) -> str:
    """Convert a word's UTF-8 bytes to byte-level vocabulary symbols."""
    return word.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def from_symbols(name: str) -> bytes:
    """Convert a token's byte symbols back to bytes; tokens with other characters are UTF-8 encoded."""
    return (
        name.encode()
        if name.strip(BYTE_SYMBOLS)
        else name.translate(_SYMBOL_TO_BYTE).encode("latin-1")
    )


class PreTokeniser:
    """The normalisation and pre-tokenisation pipeline of a spec whose last step is ByteLevel."""

    def __init__(self, spec: dict):
        steps = _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
        if not steps or steps[-1]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies are supported")
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalisers = list(
            map(
                _build_normaliser,
                _get_pipeline_steps(spec["normalizer"], "normalizers"),
            )
        )
        pattern = (
            None if None in self._normalisers else _get_word_pattern(*reversed(steps))
        )
        self._pattern = regex.compile(pattern) if pattern else None

    def words(self, text: str) -> list[str]:
        if self._pattern is None or _NON_FAST_PATH_RE.search(text):
            return self.words_by_library(text)
        for normalise in self._normalisers:
            text = normalise(text)
        return self._pattern.findall(text, concurrent=False)

    def words_by_library(self, text: str) -> list[str]:
        if (normaliser := self._library.normalizer) is not None:
            text = normaliser.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [from_symbols(word).decode() for word, _ in pre_tokens]


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])


def _build_normaliser(step: dict) -> Callable[[str], str] | None:
    """Return a function that applies the step to fast-path characters, or None if unsupported."""
    match step:
        case {"type": "NFC"}:
            return str
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return functools.partial(
                re.compile(r"[ \t-\r\x85\xa0]{2,}|[\t-\r\x85\xa0]").sub, " "
            )
    return None


def _get_word_pattern(byte_level: dict, *earlier_steps: dict) -> str | None:
    """Return a single regex equivalent to the pre-tokeniser steps, or None if unsupported."""
    match byte_level["add_prefix_space"], byte_level.get(
        "use_regex", True
    ), earlier_steps:
        case False, True, ():
            return _BYTE_LEVEL_WORD_PATTERN
        case (
            False,
            False,
            ({"behavior": "Removed", "invert": True, "pattern": {"Regex": pattern}},),
        ):
            return pattern
    return None
