"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from starload.llm.personal_data import find_pii, fit_span_classifier, redact_pii
from starload.llm.queries import personal_data_spans
from starload.llm.weak_labels import estimate_accuracies
from tests.llm.support import base_spans, with_conflicting_columns
from tests.support import collect_tuples

REDACTION_CASES = {
    None: None,
    "": "",
    "😀 Mail jo@example.com\0 or ring +1 (202) 555-0143.": "😀 Mail [EMAIL]\0 or ring [PHONE].",
    "4111 1111 1111 1111 from 203.0.113.7": "[CARD] from [IP]",
    "a@192.0.2.1": "[EMAIL]",
    "4111111111111111 5500000000000004": "[CARD] [CARD]",
    "Her card is 4111111111111112.": "Her card is [CARD].",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "Dear Quentin Marsh, ask Maria Vance.": "Dear [NAME], ask [NAME].",
    "Call (202) 555-0143, SSN 123-45-6789": "Call [PHONE], SSN [NATIONAL_ID]",
    "born on 1990-04-01, lives at 12 Maple Street": "born on [BIRTH_DATE], lives at [ADDRESS]",
    "IBAN DE00 1234 5678 9012 3456 78": "IBAN [IBAN]",
}
NON_PII_TEXTS = [
    "Tracking number 9999888877776665 for 12 boxes in 2026",
    "version 1.2.3.400, commit 0123456789abcdef0123456789abcdef, released 2026-01-05",
    "The General Public License was read in Buenos Aires. Ha Ha Ha",
]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.8, 0.65])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 3)) < true_accuracies, 1, -1)
        * (rng.random((50_000, 3)) < 0.7)
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_accuracies, abs=0.02)


@pytest.mark.parametrize("fitted_on_itself", [True, False])
def test_redacts_pii_and_preserves_other_text(corpus, fitted_on_itself):
    docs_df = with_conflicting_columns(corpus(*REDACTION_CASES, *NON_PII_TEXTS))
    redacted_df = redact_pii(
        docs_df.union(docs_df),
        fit_span_classifier(docs_df if fitted_on_itself else corpus()),
    )
    assert redacted_df.columns == docs_df.columns
    expected = list(enumerate([*REDACTION_CASES.values(), *NON_PII_TEXTS]))
    assert sorted(collect_tuples(redacted_df.select("doc_id", "text"))) == sorted(
        expected * 2
    )


def test_spans_flagged_certain_match_base_patterns(corpus):
    rng = random.Random(0)
    fragments = [
        *"0123456789....@@+ -()_aé😀\n",
        "4111111111111111",
        "255.",
        "256",
        "007.",
        "a.b",
        "+49 30 1234567",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 100_000,
        "x@" + "a." * 50_000,
        "1.2.3.4 é " * 20_000,
        None,
    ]
    docs_df = corpus(*texts, "a" * 1_000_000 + " 1@")
    spans_df = (
        find_pii(docs_df, fit_span_classifier(docs_df))
        .orderBy("doc_id")
        .select("spans")
    )
    certain_spans = [
        [(span.kind, span.start, span.end) for span in spans if span.certain]
        for (spans,) in spans_df.collect()
    ]
    assert certain_spans == [*map(base_spans, texts), []]
    assert {kind for spans in certain_spans[:500] for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_span_counts_and_digests_on_sample_data(spark, sample, sample_documents):
    rows_by_doc_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample).collect()
    }
    for doc in sample_documents:
        row, spans = rows_by_doc_id[doc["doc_id"]], [
            f"{kind}:{start}:{end}" for kind, start, end in base_spans(doc["text"])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(kind in span for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, doc["text"]))
        assert ("secret" in row.spans) == ('token = "' in doc["text"].lower())
