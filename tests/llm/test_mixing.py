import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from starload.llm.mixing import (
    balance_mix,
    compute_document_sizes,
    resample_documents,
    allocate_targets,
    word_count,
)
from starload.llm.queries import plan_mix, source_mix
from starload.llm.sql import SOURCE_TARGETS
from starload.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import to_multiset, collect_tuples

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"
DOCUMENT_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture
def tables(frame):
    """Return a factory that builds one target DataFrame per column from {column: {value: target word count}}."""
    return lambda targets: {
        name: frame(f"{name} string, target double", *targets[name].items())
        for name in targets
    }


@pytest.mark.parametrize(("share", "last"), [(1.5, 70), (3, 120)])
def test_allocate_targets_redistributes_excess_above_caps(frame, share, last):
    groups_df = frame(
        "source string, weight int, size long", ("a", 5, 10), ("b", 2, 30), ("c", 1, 60)
    )
    assert dict(
        collect_tuples(allocate_targets(groups_df, share, 2).select("source", "target"))
    ) == {"a": 20, "b": 60, "c": last}


def test_word_count_splits_on_ascii_whitespace_only(corpus):
    counts_df = (
        corpus(None, "", " a\x0bb\xa0c\r\n", "w " * 300_000)
        .orderBy("doc_id")
        .select(word_count("text"))
    )
    assert collect_tuples(counts_df) == [(0,), (0,), (2,), (300_000,)]


def test_source_mix_meets_targets_on_sample_data(spark, sample):
    mixed_df = source_mix(spark, sample)
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample}/documents.parquet'"
        )
        expected = conn.sql(SOURCE_TARGETS).to_arrow_table()
    assert to_multiset(mixed_df.select(expected.schema.names)) == to_multiset(expected)
    rows = mixed_df.collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in rows)
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in rows}, rel=0.02
    )


def test_balance_mix_meets_overlapping_targets_with_multiplicative_rates(frame, tables):
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aab"), rng.randint(1, 50), rng.choice(["en", "en", None]))
        for n in range(600)
    ]
    total = sum(row[2] for row in rows)
    targets = {
        "source": {"a": 0.5 * total, "b": 0.6 * total},
        "lang": {"en": 0.6 * total, None: 0.5 * total},
    }
    mixed_rows = balance_mix(
        frame(f"{DOCUMENT_SIZE_SCHEMA}, lang string", *rows),
        tables(targets),
        max_copies=4,
    ).collect()
    for column, group_targets in targets.items():
        for group, target in group_targets.items():
            group_rows = [row for row in mixed_rows if row[column] == group]
            assert sum(row.rate * row["size"] for row in group_rows) == pytest.approx(
                target, rel=1e-5
            )
            assert sum(row.copies * row["size"] for row in group_rows) == pytest.approx(
                target, abs=50
            )
    rates = {(row.source, row.lang): row.rate for row in mixed_rows}
    assert rates["a", "en"] * rates["b", None] == pytest.approx(
        rates["a", None] * rates["b", "en"], rel=1e-4
    )


def test_plan_mix_handles_edge_cases_and_is_deterministic(frame, many_partitions):
    rows = (
        [(n, "Z", 10) for n in range(40)]
        + [(n, "a", 10) for n in range(40, 60)]
        + [(99, None, 10)] * 40
    )
    sizes_df = with_conflicting_columns(
        frame(
            DOCUMENT_SIZE_SCHEMA,
            *rows,
            (100, "empty", 0),
            (101, "a", None),
            (None, "a", 0),
        )
    )
    input_dfs = sizes_df, sizes_df.repartition(5)
    first_df, second_df = (
        plan_mix(df).select("doc_id", "source", "target", "copies") for df in input_dfs
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    source_totals = {
        row[0]: row[1:]
        for row in collect_tuples(first_df.groupBy("source", "target").sum("copies"))
    }
    assert source_totals["empty"] == (0, 0)
    assert source_totals["Z"] in [(625, 62), (625, 63)] and source_totals[None] in [
        (625, 62),
        (625, 63),
    ]
    assert source_totals["a"][0] == 250


@pytest.mark.parametrize(
    "targets",
    [
        {"source": {"a": 21.0}},
        {"source": {"a": 10.0, "absent": 1.0}},
        {"source": {"a": 12.0}, "lang": {"en": 15.0}},
    ],
)
def test_balance_mix_rejects_infeasible_targets(frame, tables, targets):
    with pytest.raises(ValueError, match="cannot be met"):
        balance_mix(
            frame(f"{DOCUMENT_SIZE_SCHEMA}, lang string", (1, "a", 10, "en")),
            tables(targets),
        )


def test_plan_mix_handles_high_cardinality_and_skewed_sources(spark):
    num_hosts, id_col = 120_000, F.col("id")
    source = F.when(
        id_col < 2 * num_hosts, F.format_string("host%06d", id_col % num_hosts)
    )
    sizes_df = spark.range(3 * num_hosts).select(
        id_col.alias("doc_id"), source.alias("source"), F.lit(10).alias("size")
    )
    plan_df = plan_mix(sizes_df.withColumn("target", F.lit("extra")))
    sources_df = plan_df.groupBy("source", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken")
    )
    actual = sorted(collect_tuples(sources_df.groupBy("target", "taken").count()))
    remaining_budget = 1.5 * 30 * num_hosts - 40 * num_hosts
    assert actual == [(40, 40, num_hosts), (remaining_budget, remaining_budget, 1)]


def test_empty_input_returns_no_rows(frame):
    assert plan_mix(frame(DOCUMENT_SIZE_SCHEMA)).collect() == []


def test_resample_documents_matches_planned_copies(frame):
    rows = [(n, "abc"[n % 3], generate_text(n, 1 + n % 17)) for n in range(90)]
    rows += [(99, None, generate_text(n % 3, 10)) for n in range(40)] + [
        (None, "d", generate_text(n, 5)) for n in range(60)
    ]
    rows += [(100, "a", None), (101, "empty", "")]
    docs_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows))
    plan_df = materialize(plan_mix(compute_document_sizes(docs_df, ["source", "text"])))
    planned_copies = Counter()
    for *row, copies in collect_tuples(
        plan_df.select("doc_id", "source", "text", "copies")
    ):
        planned_copies[tuple(row)] += copies
    assert (
        plan_df.filter("doc_id IS NULL OR doc_id = 99")
        .select("source", "copies")
        .distinct()
        .count()
        > 2
    )
    mixed_df = resample_documents(docs_df, plan_df, ["source"])
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert to_multiset(mixed_df.select("doc_id", "source", "text")) == +planned_copies


def test_resample_documents_scans_text_once_without_shuffle(spark, sample, capsys):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    plan_df = materialize(plan_mix(compute_document_sizes(docs_df, ["source"])))
    mixed_df = resample_documents(docs_df, plan_df, ["source"])
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        dict(collect_tuples(plan_df.select("doc_id", "copies")))
    )
    mixed_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "Exchange hashpartitioning" not in final_plan
    assert (
        sum("FileScan" in line and "text#" in line for line in final_plan.splitlines())
        == 1
    )
