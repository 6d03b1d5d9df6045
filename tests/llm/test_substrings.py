"""Test substring deduplication against brute force, and suffix sorting against ``sorted``."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.substrings.blocks import (
    BlockTable,
    SortSpec,
    sort_and_rank,
    pack,
    unpack,
)
from tallyhouse.llm.substrings.difference_cover import rank_samples
from tallyhouse.llm.substrings.keys import count_below, lexical_order
from tallyhouse.llm.substrings.removal import remove_repeated_strings
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    generate_prose,
    sha256,
    read_sample_rows,
)


def brute_force_deduplicate(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    for content in contents:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if window_counts[content[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"x+", removal_mask)
        ]
        yield spans, bytes(
            b
            for b, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )


def assert_matches_brute_force(spark, texts, length, block_size):
    docs_df = with_conflicting_columns(documents(spark, texts))
    deduplicated_df = remove_repeated_strings(
        docs_df, length, block_size=block_size
    ).orderBy("doc_id")
    assert rows(deduplicated_df, "removed_spans", "kept_bytes") == list(
        brute_force_deduplicate(texts, length)
    )


def make_blocks(spark, strings, block_size):
    packed = [
        (i, pack([np.array(s), np.ones(len(s), bool)])) for i, s in enumerate(strings)
    ]
    blocks_df = make_df(spark, packed, "block int, symbols binary")
    return BlockTable(blocks_df, sum(map(len, strings)), block_size)


def test_sample_matches_brute_force(spark, small_dir):
    docs = read_sample_rows(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            n := len(doc["text"].encode()),
            n - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_deduplicate([d["text"] for d in docs], 400), strict=True
        )
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert sorted_rows(queries.repeated_strings(spark, small_dir)) == sorted(expected)


@pytest.mark.parametrize("length, alphabet", [(1, "ab"), (9, "abé"), (14, "ab")])
def test_random_texts_over_many_blocks(spark, length, alphabet):
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 120))) for _ in range(150)]
    assert_matches_brute_force(spark, [*texts, "xyz"], length, block_size=1)


@pytest.mark.parametrize("length", [19, 60])
def test_mutated_copies_of_periodic_text_over_many_blocks(spark, length):
    rng = random.Random(length)
    source = "".join(rng.choices(["ab", "aab", "a" * 30, "b"], k=60))
    substrings = (
        source[rng.randrange(300) :][: rng.randrange(200)] for _ in range(120)
    )
    texts = [
        "".join(rng.choice("xyz") if rng.random() < 0.02 else c for c in substring)
        for substring in substrings
    ]
    assert_matches_brute_force(spark, texts, length, block_size=1)


def test_length_threshold_and_edge_case_texts(stressed):
    at_threshold = generate_prose(1, 200)[:100]
    below_threshold = generate_prose(2, 200)[:99]
    text_to_split = generate_prose(3, 200)[:100]
    long_text = generate_prose(4, 25_000)
    texts = [
        *(None, "", "tiny", "tiny"),
        *(
            f"<{at_threshold}>",
            f"({at_threshold})",
            f"<{below_threshold}>",
            f"({below_threshold})",
        ),
        *(text_to_split[:50], text_to_split[50:], text_to_split),
        *("a" * 100, "b" * 101, "cd" * 3_000, "é" * 50 + "è", "\0" * 150),
        *(long_text, long_text[65_400:65_700], long_text[131_000:]),
        *(f"{i}{generate_prose(5, 30)}{i}" for i in range(60)),
        *[generate_prose(6, 40)] * 40,
    ]
    assert_matches_brute_force(stressed, texts, 100, block_size=8_000)


def test_duplicate_and_null_ids_remain_separate_rows(spark):
    input_rows = [
        (1, "abcd"),
        (1, "abcd"),
        (1, "wxyz"),
        (None, "-bcd-"),
        (None, "mnop"),
    ]
    deduplicated_df = remove_repeated_strings(
        make_df(spark, input_rows, "doc_id long, text string"), 3
    )
    expected = [(None, b"--"), (None, b"mnop"), (1, b""), (1, b""), (1, b"wxyz")]
    assert sorted_rows(deduplicated_df, "doc_id", "kept_bytes") == expected


@pytest.mark.parametrize("texts", [[], [generate_prose(1, 200), None]])
def test_corpus_without_duplicate_substrings(spark, texts):
    assert_matches_brute_force(spark, texts, 400, block_size=1_000)


def test_sample_suffixes_are_ranked_across_blocks(spark):
    rng = random.Random(1)
    strings = [rng.choices([1, 2], k=n) for n in (1, 2, 3, 25, 26, 27, 27)]
    suffixes = []
    with rank_samples(make_blocks(spark, strings, 32), 27) as ranked_df:
        for block, ranks in rows(ranked_df, "block", "ranks"):
            for residue, residue_ranks in enumerate(unpack(ranks)[0].reshape(2, -1), 1):
                starts = range(residue, len(strings[block]), 3)
                suffixes += [
                    (residue_ranks[i // 3], strings[block][i:]) for i in starts
                ]
    assert [suffix for _, suffix in sorted(suffixes)] == sorted(
        suffix for _, suffix in suffixes
    )


def test_identical_sort_keys_do_not_skew_buckets(spark):
    equal_keys_spec = SortSpec(
        select=lambda block: np.arange(len(block["symbols"][0])),
        describe=lambda block, offsets: [block["symbols"][0][offsets]],
        order=lambda records: np.argsort(records[2], kind="stable"),
        grade=lambda records: np.arange(len(records[0])),
    )
    ranked_df = sort_and_rank(
        make_blocks(spark, [[7] * 200] * 20, 200), equal_keys_spec
    )
    assert max(max_rank for (max_rank,) in rows(ranked_df, "top")) < 3 * 200 + 2 * 20


def test_packing_and_sorting_large_integer_keys():
    rng = np.random.default_rng(0)
    keys = np.stack(
        [rng.choice(rng.integers(0, 2**bits, 4), 500) for bits in (62, 1, 40, 30, 55)]
    )
    assert lexical_order(keys).tolist() == np.lexsort(keys[::-1]).tolist()
    sorted_keys = keys[:, lexical_order(keys[:, :200])]
    expected = [
        bisect_left(sorted_keys.T.tolist(), record) for record in keys.T.tolist()
    ]
    assert count_below(sorted_keys, keys).tolist() == expected
    assert count_below(keys[:, :0], keys).tolist() == [0] * 500
    assert [array.tolist() for array in unpack(pack(keys))] == keys.tolist()
    assert [array.tolist() for array in unpack(pack(keys[:, :0]))] == [[]] * 5
