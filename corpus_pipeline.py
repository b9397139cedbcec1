"""Build a training mix from raw documents: language ID, deduplication, decontamination, PII redaction and mixing.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages handle empty input, nulls and duplicate rows, and pass extra columns through.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.contamination import drop_contaminated_documents
from starload.llm.language import fit_languages, filter_by_language_score
from starload.llm.mixing import compute_document_sizes, resample_documents
from starload.llm.near_duplicates import drop_near_duplicates
from starload.llm.personal_data import fit_span_classifier, redact_pii
from starload.llm.queries import held_out, plan_mix, read_table
from starload.session import configure_session
from starload.sources.scratch import materialize_and_clean_up


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no trained language with probability above 0.5."""
    configure_session(spark)
    return filter_by_language_score(docs, fit_languages(docs.filter(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    redacted = redact_pii(docs, fit_span_classifier(docs))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the planned mix, adding a zero-based `copy` index that replaces any existing one."""
    configure_session(spark)
    return resample_documents(
        docs, plan_mix(compute_document_sizes(docs, ["source"])), ["source"]
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet on shared storage."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args(argv)
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
