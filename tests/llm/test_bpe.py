import functools
import hashlib
import itertools
import json
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import bpe, queries
from riskloom.llm.bpe_merges import MergeTable
from riskloom.llm.bpe_words import FAST_PATH_CHARS, PreTokeniser
from tests.llm.corpus import edge_case_rows, create_docs_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "<|endoftext|>",
    "</w>",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\x1c\x85",
]
TEXT_FRAGMENTS = (
    st.sampled_from(EDGE_CASE_STRINGS)
    | st.text(max_size=6)
    | st.text("aberst!.1", max_size=20)
)


@functools.cache
def both(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def expected(hf_tokenizer, text):
    ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, hf_tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=8).map("".join), max_size=4)
)
def test_encode_and_decode_match_hf_tokenizer(name, texts):
    vocabulary, hf_tokenizer = both(name)
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist(), strict=True)
    assert list(actual) == [expected(hf_tokenizer, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_fast_path_pretokenization_matches_hf_tokenizer(name):
    pre_tokenizer = PreTokeniser(json.loads(both(name)[1].to_str()))
    fast_path_chars = re.findall(
        f"[{FAST_PATH_CHARS}]", "".join(map(chr, range(0xD800)))
    )
    text = "".join(f"a{c}1{c}.{c} {c}{c}'S\n" for c in fast_path_chars) + "".join(
        fast_path_chars
    )
    assert pre_tokenizer.words(text) == pre_tokenizer.words_by_library(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_very_long_words(name):
    vocabulary, hf_tokenizer = both(name)
    texts = [
        "a" * 100_001,
        "".join(random.Random(0).choices("thein", k=100_000)),
        "!" * 9_999,
    ]
    ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert ids == [expected(hf_tokenizer, text)[0] for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for letters in itertools.product("ab", repeat=9):
        parts = list(letters)
        while candidates := [
            (merges.index(p), pos)
            for pos, p in enumerate(itertools.pairwise(parts))
            if p in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert [
            tokens[token_id] for token_id in encoder.encode("".join(letters))
        ] == parts


def test_byte_level_round_trip_in_spark_is_lossless(spark):
    vocabulary, _ = both("byte_bpe_50k.json")
    rows = [*edge_case_rows(), (None, "twice"), (None, "twice")]
    decoded_df = bpe.decode(
        bpe.encode(create_docs_df(spark, rows), vocabulary), vocabulary
    )
    assert decoded_df.filter(
        "decoded = coalesce(text, '') AND words = 'extra'"
    ).count() == len(rows)
    assert bpe.round_trip(create_docs_df(spark, []), vocabulary).collect() == []


def test_decode_handles_nulls_unknown_ids_and_partial_utf8():
    vocabulary, hf_tokenizer = both("byte_bpe_50k.json")
    ids = pa.array([None, [None, -1, 64, 99_999], [127]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ["", "a", hf_tokenizer.decode([127])]


def test_report_matches_hf_tokenizer(spark, small_data_dir):
    _, hf_tokenizer = both(queries.VOCABULARY_FILE)
    texts = dict(
        queries.documents(spark, small_data_dir).select("doc_id", "text").collect()
    )
    for doc_id, *actual in queries.bpe_round_trip(spark, small_data_dir).collect():
        ids, decoded = expected(hf_tokenizer, texts.pop(doc_id))
        hash_inputs = " ".join(map(str, ids)), decoded
        assert actual == [
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        ]
    assert not texts
