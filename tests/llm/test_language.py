import math
import zlib

import pytest

from starload.llm.language import (
    UNSEEN_COST,
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from starload.llm.queries import document_languages
from tests.llm.support import with_conflicting_columns
from tests.support import collect_tuples

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", "the cat sat on the mat"),
        ("de", "die Katze schläft"),
        (None, "zzz"),
        ("fr", None),
        ("es", "123"),
    ]
    return fit_languages(spark.createDataFrame(rows * 2, LABELLED_SCHEMA))


def test_identifies_language_of_held_out_documents(spark, sample, sample_documents):
    predictions = {
        row.doc_id: row for row in document_languages(spark, sample).collect()
    }
    held_out = [
        doc
        for doc in sample_documents
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(sample_documents)
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_scores_known_word_by_frequency(corpus, model):
    ((language, score),) = collect_tuples(
        identify_languages(corpus("The"), model).select("lang_pred", "score")
    )
    assert model.languages == ["de", "en"]
    assert language == "en"
    assert math.log10(score / (1 - score)) == pytest.approx(
        UNSEEN_COST + math.log10(2 / 6), abs=1e-4
    )


def test_language_identification_handles_edge_case_texts(corpus, model):
    expected = {
        None: "und",
        "": "und",
        "12 + 3 ́": "und",
        "Katzen": "de",
        "äü": "de",
        "日本語": "de",
        "die Katze " * 1000 + "the cat " * 200_000: "en",
    }
    docs_df = with_conflicting_columns(corpus(*expected))
    result_df = identify_languages(docs_df.union(docs_df), model).orderBy("doc_id")
    rows = result_df.select("lang_pred", "score").collect()
    assert result_df.columns == docs_df.columns
    assert [row.lang_pred for row in rows] == [
        language for language in expected.values() for _ in range(2)
    ]
    assert [row.score for row in rows[:6:2]] + [rows[10].score] == [0, 0, 0, 0.5]
    assert sorted(
        collect_tuples(
            filter_by_language_score(docs_df, model).select("doc_id", "score")
        )
    ) == [(n, "extra") for n in (3, 4, 6)]


def test_empty_model_predicts_undetermined(frame, corpus):
    empty_model = fit_languages(frame(LABELLED_SCHEMA))
    assert collect_tuples(identify_languages(corpus("words"), empty_model)) == [
        (0, "words", "und", 0.0)
    ]
    assert identify_languages(corpus(), empty_model).collect() == []


def test_fit_respects_document_and_feature_limits(frame):
    rows = [("xx", f"{first}{second}") for first in "abcdefgh" for second in "abcdefgh"]
    capped_model = fit_languages(
        frame(LABELLED_SCHEMA, *rows), docs_per_language=5, features_per_order=7
    )
    assert len(capped_model.tables[0][0]) == 5
    assert max(len(features) for features, _ in capped_model.tables.values()) == 7
