"""Entry points for running the documentation jobs on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.docs import export, lineage
from starload.sources.extracts import Extracts
from starload.sources.tables import Warehouse


def _read_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Extracts(spark, sf_dir).read("doc_files")


def lineage_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the lineage edges from all diagrams into one dependency list."""
    return lineage.build_dependency_list(lineage.drawn_flows(_read_docs(spark, sf_dir)))


def lineage_matrix_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the edges that differ between a project's dependency matrix and its diagram."""
    docs = _read_docs(spark, sf_dir)
    return lineage.find_lineage_drift(
        lineage.drawn_flows(docs), lineage.extract_matrix_edges(docs)
    )


def lineage_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each table's downstream tables across projects, for impact analysis of a change or failure."""
    return lineage.find_downstream_tables(
        lineage.drawn_flows(_read_docs(spark, sf_dir))
    )


def lineage_load_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group tables into waves that can load in parallel, and flag those blocked by a dependency cycle."""
    return lineage.assign_load_waves(lineage.drawn_flows(_read_docs(spark, sf_dir)))
