"""Queries that run the corpus operators with default settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) and
`benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.contamination import find_leaks
from starload.llm.expressions import materialize_lookup_table
from starload.llm.language import fit_languages, identify_languages
from starload.llm.licenses import scan_licenses
from starload.llm.mixing import (
    balance_mix,
    compute_group_sizes,
    allocate_targets,
    word_count,
)
from starload.llm.near_duplicates import find_near_duplicate_groups
from starload.llm.personal_data import find_pii, fit_span_classifier
from starload.llm.repeats import remove_duplicate_substrings
from starload.llm.tokens import TokenCounter, count_tokens
from starload.llm.webpages import extract_main_text
from starload.operators.joins import join_null_safe
from starload.operators.ordered import number_rows
from starload.sources.extracts import Extracts
from starload.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Data mix: weights are assigned round-robin to sources in ascending order. The total target is 150% of the corpus.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Extracts(spark, folder, layouts=None).read(name)


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def plan_mix(doc_sizes: DataFrame) -> DataFrame:
    """Given rows with `source` and `size`, add the per-source `source_size` and `target`, and the sampling `rate` and `copies`."""
    doc_sizes = materialize(doc_sizes)
    ranked_sources = number_rows(
        compute_group_sizes(doc_sizes, "source"), "place", [F.asc_nulls_last("source")]
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("place") - 1) % len(SOURCE_WEIGHTS)]
    source_targets = allocate_targets(
        ranked_sources.withColumn("weight", weight), MIX_SHARE, MAX_COPIES
    )
    balanced = balance_mix(doc_sizes, {"source": source_targets}, MAX_COPIES).drop(
        "source_size", "target"
    )
    source_totals = materialize_lookup_table(
        source_targets.select("source", F.col("size").alias("source_size"), "target")
    )
    return join_null_safe(balanced, source_totals, ["source"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses detected in each document, with the containment score of the best match."""
    docs = read_table(spark, folder, "documents")
    license_matches = (
        scan_licenses(docs)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_licenses"),
            F.array_join(F.sort_array(F.collect_list("license")), ",").alias(
                "licenses"
            ),
            F.max("containment").alias("containment"),
        )
    )
    doc_licenses = join_null_safe(
        docs.select("doc_id"), license_matches, ["doc_id"], "left"
    )
    return doc_licenses.fillna({"n_licenses": 0, "licenses": "", "containment": 0.0})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and report each document's removal counts and output hash."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.75 on five-word shingles, and flag each group's smallest ID."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the mix so that every source reaches its target."""
    docs = read_table(spark, folder, "documents")
    mix_plan = plan_mix(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and list the matching item IDs."""
    docs = read_table(spark, folder, "documents")
    leaks = (
        find_leaks(docs, read_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.array_join(
                F.sort_array(F.collect_set("item_id")).cast("array<string>"), ","
            ).alias("items"),
            F.max("share").alias("share"),
            F.some("reparameterised").alias("reparameterised"),
        )
    )
    doc_leaks = join_null_safe(docs.select("doc_id"), leaks, ["doc_id"], "left")
    return doc_leaks.fillna(
        {"contaminated": False, "items": "", "share": 0.0, "reparameterised": False}
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document, and flag documents that exceed the 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), TokenCounter(TOKENIZER_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII spans in each document, and count and hash the `certain` spans of the four base kinds."""

    def format_spans(column: str) -> Column:
        formatted = F.transform(
            column,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, folder, "documents")
    doc_spans = find_pii(docs, fit_span_classifier(docs))
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
