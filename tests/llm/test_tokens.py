import os
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm.queries import TOKENIZER_FILE, token_counts
from starload.llm.tokens import TokenCounter, count_tokens
from starload.llm.transducers import prefix_scan
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import collect_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0 \x1c\x85\0'sterlvmdA1½!é字😀",
    "'re",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
    " the",
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_preserves_operand_order(length):
    letters = np.array(list("abcdefghij"[:length]), object)
    assert prefix_scan(letters, np.add).tolist() == list(accumulate(letters))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer(counter, library_counts, texts):
    assert counter.count(texts).tolist() == library_counts(texts)


def test_counts_are_exact_for_pretokens_spanning_multiple_chunks(
    counter, library_counts
):
    random_text = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [
        pattern * repeats
        for pattern in ("a", "-", " ", "abc", "0", "ÃÂ", "字", "=-")
        for repeats in (257, 3001)
    ]
    texts += [
        random_text,
        "b" + "a" * 20_000,
        "'re" * 2000,
        "." + "-" * 1000 + "=" * 999,
    ]
    assert counter.count(texts).tolist() == library_counts(texts)


def test_count_tokens_handles_edge_cases(corpus, counter, library_counts):
    texts = [None, "", "é", "é", generate_text(0, 200_000), " \n" * 400_000 + "x"]
    counts_df = (
        count_tokens(with_conflicting_columns(corpus(*texts)), counter)
        .orderBy("doc_id")
        .select("n_bytes", "n_tokens")
    )
    assert collect_tuples(counts_df) == list(
        zip((len((text or "").encode()) for text in texts), library_counts(texts))
    )
    assert count_tokens(corpus(), counter).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter("word_bpe_49k.json")


def test_token_counts_on_sample_data(spark, sample, sample_documents, library_counts):
    counts = library_counts([doc["text"] for doc in sample_documents])
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024)
        for doc, n in zip(sample_documents, counts)
    ]
    assert sorted(collect_tuples(token_counts(spark, sample))) == sorted(expected)
