import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starload.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import to_multiset, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS_BY_LANGUAGE = {"aa": "abcdefgh", "zz": "stuvwxyz"}
QUESTION = generate_text(99, 30, ALPHABETS_BY_LANGUAGE["aa"])


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, frame, folder):
    clean_rows = [
        (n, generate_text(n, 60, ALPHABETS_BY_LANGUAGE[lang]), lang, f"s{n % 3}", None)
        for n, lang in enumerate([*ALPHABETS_BY_LANGUAGE] * 15)
    ]
    # The email address is synthetic.
    edge_cases = {
        30: None,
        31: "123 456",
        32: "неизвестное письмо",
        33: clean_rows[0][1].upper(),
        34: clean_rows[2][1] + " ending",
        35: f"{generate_text(35, 80, ALPHABETS_BY_LANGUAGE['aa'])} {QUESTION}",
        36: f"{generate_text(36, 20, ALPHABETS_BY_LANGUAGE['aa'])} abe@example.com",
        37: generate_text(37, 100_000, ALPHABETS_BY_LANGUAGE["aa"]),
    }
    docs_df = input_df = with_conflicting_columns(
        frame(
            DOCUMENT_SCHEMA,
            *clean_rows,
            clean_rows[5],
            *((n, text, None, None, 7) for n, text in edge_cases.items()),
        )
    )
    remaining_ids = sorted([*range(38), 5])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([30, 31, 32], [5, 33, 34], [35], [])
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes
        assert (
            sorted(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))
            == remaining_ids
        )
    docs_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    redacted = edge_cases[36].replace("abe@example.com", "[EMAIL]")
    assert docs_by_id[36] == (redacted, len(redacted))
    assert all(docs_by_id[doc_id][0] == text for doc_id, text, *_ in clean_rows)

    equal_length_df = docs_df.filter("doc_id < 30")
    mixed_rows = to_multiset(
        corpus_pipeline.mix(spark, equal_length_df, folder).select(
            "doc_id", "source", "text", "copy"
        )
    )
    assert set(mixed_rows.values()) == {1}
    assert all(
        text == docs_by_id[doc_id][0] and copy in (0, 1)
        for doc_id, _, text, copy in mixed_rows
    )
    assert [
        sum(row[1] == source for row in mixed_rows) for source in ("s0", "s1", "s2")
    ] == [20, 17, 8]


def test_empty_corpus_produces_empty_mix(spark, frame, folder):
    frame(DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/mix"])
    mixed_df = spark.read.parquet(f"{folder}/mix")
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert mixed_df.collect() == []
