import pytest
from pyspark.sql import functions as F

from starload.llm.fingerprints import (
    anchors,
    characters,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import collect_tuples

TEXT = generate_text(0, 1000)


def test_anchors_are_closed_syncmers(frame, corpus):
    words = TEXT.split() + ["same"] * 12
    smers_df = frame(
        "at int, one string, two string",
        *((i, *words[i : i + 2]) for i in range(len(words) - 1)),
    )
    hashes = [
        value
        for _, value in sorted(
            collect_tuples(
                smers_df.select("at", F.hash(F.array(F.hash("one"), F.hash("two"))))
            )
        )
    ]
    expected = [
        i
        for i in range(len(words) - 7)
        if min(hashes[i : i + 7]) in (hashes[i], hashes[i + 6])
    ]
    ((actual,),) = collect_tuples(
        corpus(" ".join(words)).select(anchors(F.col("text")))
    )
    assert [anchor % 2**32 for anchor in actual] == expected
    assert max(next_pos - pos for pos, next_pos in zip(expected, expected[1:])) <= 6


@pytest.mark.parametrize(
    ("options", "shift"), [({}, 3), ({"k": 20, "s": 5, "symbols": characters}, 13)]
)
def test_anchors_are_independent_of_surrounding_text(corpus, options, shift):
    docs_df = fingerprint_documents(
        corpus(TEXT, f"fresh 😀 head {TEXT} and tail"), **options
    )
    (standalone_anchors,), (embedded_anchors,) = collect_tuples(
        docs_df.orderBy("doc_id").select("anchors")
    )
    assert {anchor + shift for anchor in standalone_anchors} <= set(embedded_anchors)


def test_similarity_reflects_content_and_order(frame):
    words = TEXT.split()
    expected_ranges = {
        TEXT: (1, 1),
        f"{generate_text(1, 100)} {TEXT}": (0.9, 0.99),
        " ".join(words[:750]) + " " + generate_text(2, 250): (0.68, 0.82),
        " ".join(words[:400] + words[410:]): (0.95, 0.999),
        " ".join(words[750:] + words[500:750] + words[250:500] + words[:250]): (
            0.15,
            0.35,
        ),
        generate_text(3, 1000): (0, 0),
        None: (0, 0),
    }
    pairs_df = frame(
        "one string, other string", *((TEXT, other) for other in expected_ranges)
    )
    for other, similarity in collect_tuples(
        pairs_df.select(
            "other",
            fingerprint_similarity(anchors(F.col("one")), anchors(F.col("other"))),
        )
    ):
        assert expected_ranges[other][0] <= similarity <= expected_ranges[other][1]


def test_fingerprinting_handles_edge_case_texts(corpus):
    docs_df = with_conflicting_columns(
        corpus(
            None,
            "",
            "two words",
            "two words",
            "two others",
            "la " * 200_000,
            "漢字の文章" * 9,
        )
    )
    result_df = fingerprint_documents(docs_df).orderBy("doc_id")
    fingerprints, self_similarities = zip(
        *collect_tuples(
            result_df.select(
                "fingerprint",
                fingerprint_similarity(F.col("anchors"), F.col("anchors")),
            )
        )
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
    ]
    assert set(self_similarities) == {1.0}
    assert fingerprint_documents(corpus()).collect() == []
