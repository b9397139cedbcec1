import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.queries import repeated_passages
from starload.llm.repeats import remove_duplicate_substrings
from starload.llm.suffix_arrays import build_suffix_array
from tests.llm.support import (
    with_conflicting_columns,
    generate_text,
    reference_substring_dedup,
)
from tests.support import collect_tuples


def collect_removal_results(df):
    return sorted(
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in df.collect()
    )


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffixes_are_sorted(symbols):
    assert build_suffix_array(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_substring_dedup_handles_boundaries_overlaps_and_edge_cases(frame):
    passage = generate_text(0, 100).replace(" ", "_")
    texts = [
        None,
        "",
        f"<{passage[:199]}>",
        f"({passage[:199]})",
        f"é{passage[300:500]}è",
        f"ĩ{passage[300:500]}é",
        "x" * 200,
        "y" * 201,
        "abc" * 100 + " tail",
        generate_text(1, 40_000)
        + generate_text(2, 50)
        + generate_text(3, 9_000)
        + generate_text(2, 50),
        generate_text(4, 60) + generate_text(5, 60),
        generate_text(4, 60) + "|" + generate_text(5, 60),
        generate_text(6, 80),
        "short",
    ]
    rows = [
        *enumerate(texts),
        (12, generate_text(6, 80)),
        (13, "short"),
        (13, generate_text(7, 80)),
        (13, generate_text(6, 50) + "!"),
    ]
    expected = [
        (row[0], *result)
        for row, result in zip(
            rows, reference_substring_dedup([text for _, text in rows], 200)
        )
    ]
    assert collect_removal_results(
        remove_duplicate_substrings(
            with_conflicting_columns(frame("doc_id long, text string", *rows))
        )
    ) == sorted(expected)


@pytest.mark.parametrize("shard_bytes", [100, 100_000])
def test_resharding_skewed_anchors_does_not_change_result(
    corpus, many_partitions, shard_bytes
):
    rng = random.Random(1)
    shared_text = "".join(rng.choices("abc", k=30))
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(300)]
    texts = [
        text[:20] + shared_text[: 8 + i % 23] + text[20:]
        for i, text in enumerate(texts)
    ] + texts[:9] * 2
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(reference_substring_dedup(texts, 12))
    ]
    assert (
        collect_removal_results(
            remove_duplicate_substrings(
                corpus(*texts), length=12, shard_bytes=shard_bytes
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(corpus):
    assert remove_duplicate_substrings(corpus()).collect() == []


def test_matches_brute_force_reference_on_sample_data(spark, sample, sample_documents):
    expected = [
        (
            doc["doc_id"],
            size := len(doc["text"].encode()),
            size - len(deduped_bytes),
            len(removed_spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc, (removed_spans, deduped_bytes) in zip(
            sample_documents,
            reference_substring_dedup([doc["text"] for doc in sample_documents], 200),
        )
    ]
    assert sorted(collect_tuples(repeated_passages(spark, sample))) == sorted(expected)
