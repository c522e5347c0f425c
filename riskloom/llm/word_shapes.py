"""Extract word-shape and context features for the tokens in a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import WHITESPACE, TokenisedTexts, counts_to_offsets

SEPARATORS = WHITESPACE + b"\"'=,;:!?()<>[]{}|#$%&*"

# Cue words that often appear near PII, grouped by meaning.
CUES = (
    "mr mrs dr prof herr frau madame monsieur",
    "dear regards sincerely attn",
    "name surname",
    "street avenue road lane drive boulevard",
    "password passwd secret token api_key apikey bearer",
    "phone tel fax mobile call",
    "ssn passport iban",
    "version release order invoice isbn",
)

_LOWER, _UPPER, _DIGIT, _DOT, _DASH, _AT, _PLUS, _SYMBOL = (
    1 << bit for bit in range(8)
)
_PUNCTUATION_CLASSES = {".": _DOT, "-": _DASH, "@": _AT, "+": _PLUS}
_NEIGHBOURING_BYTES = b' \n.,:=()"'
_CASE_FOLD_MASK = np.uint64(0x2020202020202020)

# Number of possible values for each token attribute.
_ATTRIBUTE_CARDINALITIES = {
    "shape": 64,
    "marks": 256 * 6,
    "length": 42,
    "number": 64 * 21,
    "cue": len(CUES) + 1,
    "frame": (len(_NEIGHBOURING_BYTES) + 1) ** 2,
}
# Each template is a feature cross of (attribute, relative token position) pairs within a line.
_FEATURE_TEMPLATES = (
    (("marks", 0),),
    (("shape", 0), ("length", 0)),
    (("shape", 0), ("frame", 0)),
    *((("number", distance),) for distance in (-2, -1, 0, 1, 2)),
    *((("shape", 0), ("cue", distance)) for distance in (-3, -2, -1, 0, 1, 2)),
)
_FEATURE_OFFSETS = counts_to_offsets(
    [
        np.prod([_ATTRIBUTE_CARDINALITIES[name] for name, _ in template])
        for template in _FEATURE_TEMPLATES
    ]
)
_CONTEXT_RADIUS = 3

FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return _LOWER
    if character.isalnum():
        return _UPPER if character.isupper() else _DIGIT
    return 0 if byte in SEPARATORS else _PUNCTUATION_CLASSES.get(character, _SYMBOL)


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))
_NEIGHBOURING_BYTE_CODES = np.array(
    [_NEIGHBOURING_BYTES.find(byte) + 1 for byte in range(256)], np.int16
)


def _cue_keys(words: TokenisedTexts) -> np.ndarray:
    return (words.leading_bytes(8) | _CASE_FOLD_MASK) + (
        (words.ends - words.starts).astype(np.uint64) << 56
    )


_CUE_WORDS = TokenisedTexts(pa.array(CUES), WHITESPACE)
_CUE_KEYS = _cue_keys(_CUE_WORDS)
_CUE_GROUPS = np.append(_CUE_WORDS.rows + 1, 0)


class Tokens(TokenisedTexts):
    """Tokens with a trailing full stop stripped. ``line_lengths`` is the token count per line."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, SEPARATORS)
        self.ends -= (self.data[self.ends - 1] == ord(".")) & (
            self.ends - self.starts > 1
        )
        line_breaks = self.starts.searchsorted(np.flatnonzero(self.data == ord("\n")))
        self.line_lengths = np.diff(np.unique(np.append(0, line_breaks)))

    def features(self) -> np.ndarray:
        """Return a (templates, tokens) matrix of feature indices, each below ``FEATURE_COUNT``."""
        # Pad between lines so that neighbouring tokens can be looked up by shifting the whole array.
        line_padding = _CONTEXT_RADIUS * np.arange(1, len(self.line_lengths) + 1)
        token_positions = np.arange(len(self)) + np.repeat(
            line_padding, self.line_lengths
        )
        padded_size = len(self) + _CONTEXT_RADIUS * (len(line_padding) + 1)
        padded = {}
        for name, values in self._attributes().items():
            padded[name] = np.zeros(padded_size, np.int16)
            padded[name][token_positions] = values
        features = np.zeros((len(_FEATURE_TEMPLATES), padded_size), np.int16)
        for row, template, offset in zip(
            features, _FEATURE_TEMPLATES, _FEATURE_OFFSETS[:-1], strict=True
        ):
            for name, distance in template:
                row *= _ATTRIBUTE_CARDINALITIES[name]
                row += np.roll(padded[name], -distance)
            row += int(offset)
        return features.take(token_positions, axis=1)

    def _attributes(self) -> dict[str, np.ndarray]:
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        token_classes = np.bitwise_or.reduceat(byte_classes, self.edges)[0::2]

        def count_class_bytes(class_mask: int, max_count: int) -> np.ndarray:
            edge_idx = self.edges.searchsorted(
                np.flatnonzero(byte_classes & class_mask != 0), "right"
            )
            return np.minimum(
                np.bincount(edge_idx[edge_idx % 2 == 1] // 2, minlength=len(self)),
                max_count,
            )

        is_capitalised = byte_classes[self.starts] == _UPPER
        shape = (token_classes & (_LOWER | _UPPER | _DIGIT | _AT)).astype(np.int16)
        shape += np.int16(8) * is_capitalised + np.int16(16) * (token_classes >= _DOT)
        cue_idx = (
            pc.index_in(_cue_keys(self), pa.array(_CUE_KEYS)).fill_null(-1).to_numpy()
        )
        prev_code = _NEIGHBOURING_BYTE_CODES[self.data[self.starts - 1]]
        next_code = _NEIGHBOURING_BYTE_CODES[self.data[self.ends]]
        return {
            "shape": shape,
            "marks": token_classes + 256 * count_class_bytes(_DOT | _DASH, 5),
            "length": np.minimum(
                self.ends - self.starts, _ATTRIBUTE_CARDINALITIES["length"] - 1
            ),
            "number": shape
            + _ATTRIBUTE_CARDINALITIES["shape"] * count_class_bytes(_DIGIT, 20),
            "cue": _CUE_GROUPS[cue_idx],
            "frame": prev_code * (len(_NEIGHBOURING_BYTES) + 1) + next_code,
        }
