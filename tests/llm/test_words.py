import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.frames import slice_by_size
from riskloom.llm.words import WHITESPACE, NON_ALPHANUMERIC, TokenisedTexts
from tests.llm.corpus import plain_words, ngrams, spaced_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "😀", " ", "\n", "\x00", "-", "\x1c", "abcdefgh"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_reference_regexes(texts):
    cases = (WHITESPACE, False, spaced_words), (NON_ALPHANUMERIC, True, plain_words)
    for separators, fold_case, tokenise in cases:
        words = TokenisedTexts(pa.array(texts, pa.string()), separators, fold_case)
        assert words.counts.tolist() == [len(tokenise(text)) for text in texts]
        assert words.strings(np.arange(len(words))).to_pylist() == sum(
            map(tokenise, texts), []
        )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    words = TokenisedTexts(pa.array(texts, pa.string()), WHITESPACE)
    hashes = words.run_hashes(words.windows(size), size).tolist()
    all_ngrams = [ngram for text in texts for ngram in ngrams(spaced_words(text), size)]
    assert (
        len(set(zip(hashes, all_ngrams, strict=True)))
        == len(set(hashes))
        == len(set(all_ngrams))
    )


@settings(deadline=None)
@given(TEXTS)
def test_converts_byte_offsets_to_character_offsets(texts):
    words = TokenisedTexts(pa.array(texts, pa.string()), WHITESPACE)
    starts, ends = words.code_points(words.rows, np.stack([words.starts, words.ends]))
    actual = [
        texts[row][a:b] for row, a, b in zip(words.rows, starts, ends, strict=True)
    ]
    assert actual == sum(map(spaced_words, texts), [])


def test_slice_by_size_does_not_split_values():
    texts = ["abc", None, "x" * 50, "", "de", "fgh"]
    chunks = [chunk.to_pylist() for chunk in slice_by_size(pa.array(texts), limit=10)]
    assert len(chunks) > 1 and sum(chunks, []) == texts
