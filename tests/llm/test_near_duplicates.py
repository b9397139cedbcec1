import random

import pytest
from pyspark.sql import functions as F

from starload.llm.minhash import MinHash
from starload.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starload.llm.queries import near_duplicates
from tests.llm.support import (
    with_conflicting_columns,
    reference_near_duplicate_groups,
    generate_text,
)
from tests.support import to_multiset, collect_tuples


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_minhash_signatures_estimate_jaccard_similarity(frame, bits):
    minhash = MinHash(bits=bits)
    words = generate_text(0, 808).split()
    pairs = [
        (shift, " ".join(words[:404]), " ".join(words[shift : shift + 404]))
        for shift in (0, 50, 200, 404)
    ]
    left_sig, right_sig = (
        minhash.sketch(F.col(name))["signature"] for name in ("one", "other")
    )
    estimates_df = frame("shift int, one string, other string", *pairs).select(
        "shift", minhash.estimate(left_sig, right_sig)
    )
    assert dict(collect_tuples(estimates_df)) == pytest.approx(
        {0: 1, 50: 350 / 450, 200: 200 / 600, 404: 0}, abs=0.15
    )


def test_grouping_handles_threshold_transitive_matches_large_clusters_and_edge_cases(
    corpus, many_partitions
):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 100_000)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        "one two three",
        long_text,
        apply_random_edits(long_text, 0, 50),
    ]
    texts += [
        generate_text(3, 104),
        generate_text(3, 79),
        generate_text(4, 104),
        generate_text(4, 78),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(290, -1, -10)]
    texts += [apply_random_edits(generate_text(5, 100), seed, 2) for seed in range(150)]
    texts += [
        apply_random_edits(generate_text(6, 150), seed, seed % 4)
        for seed in range(200, 0, -1)
    ]
    texts += [
        generate_text(7, 70) + " " + generate_text(seed, 20 + seed % 30)
        for seed in range(100, 200)
    ]
    assert sorted(
        collect_tuples(
            find_near_duplicate_groups(with_conflicting_columns(corpus(*texts)))
        )
    ) == reference_near_duplicate_groups(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(frame):
    text = generate_text(8, 100)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 0, 1)),
        (None, text),
        (7, generate_text(9, 50)),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(frame("doc_id long, text string", *rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == dict.fromkeys(
        [(5, text), (7, generate_text(9, 50)), (8, None), (9, None)], 1
    )


def test_empty_input_returns_no_rows(corpus):
    assert find_near_duplicate_groups(corpus()).collect() == []


def test_matches_all_pairs_reference_on_sample_data(spark, sample, sample_documents):
    texts = [
        doc["text"] for doc in sorted(sample_documents, key=lambda doc: doc["doc_id"])
    ]
    assert sorted(
        collect_tuples(near_duplicates(spark, sample))
    ) == reference_near_duplicate_groups(texts)
