"""Tests for the physical plans and task retry behavior of the corpus operators."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starload.llm import queries
from starload.llm.fingerprints import fingerprint_documents
from starload.llm.near_duplicates import find_near_duplicate_groups
from starload.llm.repeats import remove_duplicate_substrings
from starload.sources import scratch
from tests.llm.support import (
    reference_near_duplicate_groups,
    generate_text,
    reference_substring_dedup,
)
from tests.support import get_sample_folder, collect_tuples


def fingerprints(spark, folder):
    return fingerprint_documents(queries.read_table(spark, folder, "documents"))


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    """Return a function that runs a query's materialized steps and captures their plans and the result's as one string."""
    original_store = scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df, folder: df.explain() or original_store(df, folder)
    )
    return (
        lambda query: query(spark, get_sample_folder("sf0.001")).explain()
        or capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.source_mix,
        queries.benchmark_leaks,
        queries.personal_data_spans,
        fingerprints,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(plans_of, query):
    plans = plans_of(query)
    assert "FileScan" in plans
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("query", [queries.page_texts, queries.token_counts])
def test_row_wise_operators_evaluate_udf_once_without_shuffle(plans_of, query):
    plans = plans_of(query)
    assert plans.count("ArrowEvalPython") == 1 and "Exchange" not in plans


def test_task_retries_do_not_create_false_duplicates(corpus):
    @F.udf("long", useArrow=False)
    def fail_on_first_attempt(doc_id):
        if doc_id == 17 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return doc_id

    texts = [generate_text(i % 25, 80) + " end" * (i // 25) for i in range(30)]
    docs_df = scratch.materialize(corpus(*texts)).withColumn(
        "doc_id", fail_on_first_attempt("doc_id")
    )
    assert sorted(
        collect_tuples(find_near_duplicate_groups(docs_df))
    ) == reference_near_duplicate_groups(texts)
    deduped_texts = [
        data
        for _, data in sorted(
            collect_tuples(
                remove_duplicate_substrings(docs_df).select("doc_id", "kept")
            )
        )
    ]
    assert deduped_texts == [data for _, data in reference_substring_dedup(texts, 200)]
