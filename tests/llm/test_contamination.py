import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starload.llm import expressions
from starload.llm.contamination import drop_contaminated_documents, find_leaks
from starload.llm.queries import benchmark_leaks
from starload.session import settings
from starload.sources import scratch
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import to_multiset, collect_tuples

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{0} rides {1} {2} to school and then {3} joins {4} for another {5} {6}. How far does {7} ride in all?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Xavier", "Tom", 3.5, "miles", "Tom"
)
PASSAGE = generate_text(0, 40) + " Straße."
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, PASSAGE),
    (3, None),
    (4, ""),
    (5, "the end"),
]
BENCHMARK_ITEMS += [(6, "which river floods so often")]
BENCHMARK_SCHEMA = "item_id long, text string"


def test_detects_copies_and_reparameterised_questions(frame, corpus):
    cases = {
        f"{generate_text(1, 30)}. {QUESTION} {generate_text(2, 30)}": (1, False),
        QUESTION_TEMPLATE.format(
            "Maria Lopez",
            "forty",
            "km",
            "Quentin",
            "Maria Lopez",
            "1,200",
            "km",
            "Maria Lopez",
        ): (1, True),
        QUESTION_TEMPLATE.format(
            "Maria", 4, "km", "Quentin", "Bruno", 9, "hours", "Zelda"
        ): None,
        QUESTION.upper(): (1, False),
        PASSAGE.upper().replace(" ", ",\n"): (2, False),
        PASSAGE.title(): (2, False),
        generate_text(3, 150_000) + " " + PASSAGE: (2, False),
        generate_text(0, 13): (2, False),
        generate_text(0, 12): None,
        "Guess which river floods so often?": (6, False),
        "That is the end": None,
        None: None,
        "": None,
    }
    docs_df = with_conflicting_columns(corpus(*cases))
    leaks_df = find_leaks(
        docs_df.union(docs_df),
        with_conflicting_columns(frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)),
    )
    expected = [(doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak]
    assert (
        sorted(collect_tuples(leaks_df.select("doc_id", "item_id", "reparameterised")))
        == expected
    )
    assert dict(
        collect_tuples(leaks_df.filter("doc_id IN (0, 1, 4)").select("doc_id", "share"))
    ) == {0: 1, 1: 1, 4: 1}


def test_drops_only_contaminated_rows(frame):
    rows = [
        (1, PASSAGE),
        (1, "clean"),
        (None, PASSAGE),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    docs_df = with_conflicting_columns(frame("doc_id long, text string", *rows))
    clean_df = drop_contaminated_documents(
        docs_df, frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == {
        (1, "clean"): 1,
        (2, None): 1,
        (3, "twice"): 2,
    }


def test_empty_inputs_return_no_leaks(frame, corpus):
    assert find_leaks(corpus(PASSAGE), frame(BENCHMARK_SCHEMA)).collect() == []
    assert (
        find_leaks(corpus(), frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)).collect() == []
    )


def test_sample_leaks_match_substring_search(spark, sample, sample_documents):
    items = [
        item["text"].casefold()
        for item in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    ]
    expected = {
        doc["doc_id"]: any(item in doc["text"].casefold() for item in items)
        for doc in sample_documents
    }
    assert any(expected.values())
    assert (
        dict(
            collect_tuples(
                benchmark_leaks(spark, sample).select("doc_id", "contaminated")
            )
        )
        == expected
    )


def test_undersized_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(expressions, "FILTER_WORD_BITS", 10)
    df = spark.range(110_000).select(
        (F.col("id") < 10_000).alias("known"), F.xxhash64("id").alias("key")
    )
    hit_counts = dict(
        collect_tuples(
            expressions.apply_bloom_filter(df, df.filter("known"), "key")
            .groupBy("known")
            .count()
        )
    )
    assert hit_counts[True] == 10_000 and hit_counts[False] < 7_000


def test_filters_windows_before_shuffle_when_benchmark_is_too_large_to_broadcast(
    spark, frame, corpus, monkeypatch, capsys
):
    original_store = scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df, folder: df.explain() or original_store(df, folder)
    )
    monkeypatch.setattr(expressions, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        leaks_df = find_leaks(
            corpus(PASSAGE, generate_text(1, 500)),
            frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS),
        )
    assert collect_tuples(leaks_df.select("doc_id", "item_id")) == [(0, 2)]
    plan = next(
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "_bits" in plan
    )
    filter_input_plan = plan[
        plan.index("BroadcastHashJoin") : plan.index("BroadcastExchange")
    ]
    assert "posexplode" in filter_input_plan and "Exchange" not in filter_input_plan
