import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries, queries_sql, substrings
from riskloom.llm.substrings import remove_repeated_windows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    edge_case_rows,
    create_docs_df,
    ngrams,
    spaced_words,
    generate_text,
)


def brute_force_substring_dedup(rows, size):
    rows, first_doc_by_ngram = [row for row in rows if row[0] is not None], {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = spaced_words(text), set()
        for pos, ngram in enumerate(ngrams(words, size)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed_positions.update(range(pos, pos + size))
        deduped = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped


SKETCH_CONFIGS = {
    "default": {},
    "full": {"sketch_width": 1},
    "merged in two steps": {"shard_bytes": 500, "most_pieces": 8},
    "merged through one target": {"shard_bytes": 1000, "most_pieces": 1},
}


@pytest.mark.parametrize("sizes", SKETCH_CONFIGS.values(), ids=SKETCH_CONFIGS)
def test_matches_brute_force_for_each_sketch_config(spark, sizes):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("abcAé", k=rng.randrange(25)))) for n in range(-9, 90)
    ]
    rows += [
        (n, f"{generate_text(n, 9)}\n{generate_text(7, 30)}") for n in range(100, 160)
    ]
    rows += [
        (200, "z " * 50),
        (200, "z " * 9),
        (None, generate_text(7, 30)),
        rows[0],
        *edge_case_rows(),
    ]
    rows += [(9999, rows[-1][1][-500:] + " end")]
    actual = remove_repeated_windows(create_docs_df(spark, rows), 4, 20_000, **sizes)
    assert sorted(map(tuple, actual.collect())) == sorted(
        brute_force_substring_dedup(rows, 4)
    )


def test_sketch_has_low_false_positive_rate():
    block = pa.table(
        {"text": [generate_text(n, 500) for n in range(100)] + [generate_text(0, 500)]}
    )
    layout = substrings._Layout(shards=1)
    addresses, _ = layout.unpack(
        substrings._build_block_sketch(pa.scalar(0), block, 13, layout)
    )
    assert (
        2 * 488
        <= substrings._estimate_repeats(addresses, 1 << 18).sum()
        < 2 * 488 + 1000
    )


@pytest.mark.parametrize("shards", [1, 1000, 1001, 50_000_000])
def test_sketch_round_trips_within_row_limit_for_any_shard_count(shards):
    layout = substrings._Layout.of(shards, most_pieces=1000)
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    addresses = layout.addresses(np.append(hashes, np.array([0, 2**64 - 1], np.uint64)))
    chunks = layout.pieces(pa.scalar(0), addresses)
    assert len(chunks) <= 1000
    assert layout.unpack(chunks)[0].tolist() == sorted(addresses.tolist())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    actual = remove_repeated_windows(create_docs_df(spark, rows)).collect()
    assert list(map(tuple, actual)) == list(brute_force_substring_dedup(rows, 13))


def test_report_matches_sql(spark, data_dir):
    report = queries.substring_dedup(spark, data_dir)
    assert_matches_sql(report, queries_sql.SUBSTRING_DEDUP, data_dir)
