import random

from starload.llm.license_notices import NOTICES
from starload.llm.licenses import ROWS_PER_BAND, min_lsh_bands, scan_licenses
from starload.llm.queries import document_licenses
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import collect_tuples

TEMPLATE_SCHEMA = "license string, text string"


def test_lsh_band_count_is_minimal_for_target_recall():
    bands = min_lsh_bands(0.2, 1e-4)
    band_miss_prob = 1 - 0.2**ROWS_PER_BAND
    assert band_miss_prob**bands <= 1e-4 < band_miss_prob ** (bands - 1)


def test_distinguishes_licenses_in_edge_case_texts(corpus):
    cases = {
        None: [],
        "": [],
        "MIT": [],
        "a general public license to fish": [],
        "/* " + NOTICES["GPL-2.0"][-1].upper().replace(" OF ", "\n * OF "): ["GPL-2.0"],
        "Text: CC BY-NC-SA 4.0. Logo: all rights reserved": [
            "CC-BY-NC-SA-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        generate_text(0, 150_000)
        + " SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    }
    docs_df = with_conflicting_columns(corpus(*cases))
    matches = sorted(collect_tuples(scan_licenses(docs_df.union(docs_df))))
    assert [row[:2] for row in matches] == [
        (n, name) for n, names in enumerate(cases.values()) for name in names
    ]
    assert matches[-1][2:] == (1.0, 150_000, 150_006)


def test_scores_match_full_text_shingle_containment(frame, corpus):
    def get_shingles(text: str) -> set:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    templates = {
        f"L{length}": generate_text(length, length)
        for length in (3, 7, 12, 35, 66, 300)
    }
    texts = []
    for seed in range(1000, 1150):
        words = [
            word if rng.random() > 0.06 else "changed"
            for word in rng.choice([*templates.values()]).split()
        ]
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randint(0, 70)),
                    *words,
                    generate_text(seed + 500, 5),
                ]
            )
        )
    containment = {
        (doc_id, name): len(get_shingles(text) & get_shingles(template))
        / len(get_shingles(template))
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
    }
    matches_df = scan_licenses(
        corpus(*texts),
        frame(
            TEMPLATE_SCHEMA, *templates.items(), ("short", "two words"), ("none", None)
        ),
    )
    assert {row[:2]: row[2] for row in collect_tuples(matches_df)} == {
        pair: score for pair, score in containment.items() if score >= 0.8
    }


def test_empty_inputs_return_no_matches(frame, corpus):
    assert scan_licenses(corpus()).collect() == []
    assert (
        scan_licenses(corpus("all rights reserved"), frame(TEMPLATE_SCHEMA)).collect()
        == []
    )


def test_detects_license_lines_in_sample(spark, sample, sample_documents):
    license_counts = dict(
        collect_tuples(document_licenses(spark, sample).select("doc_id", "n_licenses"))
    )
    for doc in sample_documents:
        lines = {
            line
            for line in doc["text"].lower().split("\n")
            if "license" in line or "rights reserved" in line
        }
        assert (license_counts[doc["doc_id"]] > 0) == bool(lines), lines
