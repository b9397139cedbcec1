"""Table-level lineage extracted from the diagrams and dependency matrices of all projects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.docs.markdown import DIAGRAM, MATRIX, of_kind, records, with_lines
from starload.functions.text import strip, whole
from starload.operators.graph import shortest_paths, topological_levels

# Diagram syntax for lineage: nodes are `ALIAS[ table ]` and edges are `ALIAS --> ALIAS`.
NODE_PATTERN = whole(r"(\w+)\[(.*)\]")
EDGE_PATTERN = whole(r"(\w+)\p{IsWhite_Space}*-->\p{IsWhite_Space}*(\w+)")

EDGE_COLUMNS = ("source_table", "target_table")


def drawn_flows(docs: DataFrame) -> DataFrame:
    """Extract each diagram's distinct edges as `doc_id`, `project_id`, `source_table`, `target_table`.

    An alias resolves to its first declaration in the same file, and edges with an undeclared
    alias are dropped. Each file is resolved within a single row, so no shuffle is needed.
    """

    def extract_node_field(group: int) -> Column:
        return F.transform(
            "nodes", lambda line: strip(F.regexp_extract(line, NODE_PATTERN, group))
        )

    def resolve_table(edge_line: Column, group: int) -> Column:
        position = F.array_position(
            "aliases", F.regexp_extract(edge_line, EDGE_PATTERN, group)
        ).cast("int")
        return F.get("tables", position - 1).alias(EDGE_COLUMNS[group - 1])

    edge_lines = F.filter("lines", lambda line: line.rlike(EDGE_PATTERN))
    edges = F.array_distinct(
        F.transform(
            edge_lines,
            lambda line: F.struct(resolve_table(line, 1), resolve_table(line, 2)),
        )
    )
    return (
        with_lines(docs.filter(of_kind(DIAGRAM)))
        .withColumn("nodes", F.filter("lines", lambda line: line.rlike(NODE_PATTERN)))
        .withColumns(
            {"aliases": extract_node_field(1), "tables": extract_node_field(2)}
        )
        .select("doc_id", "project_id", F.inline(edges))
        .dropna(subset=EDGE_COLUMNS)
    )


def extract_matrix_edges(docs: DataFrame) -> DataFrame:
    """Extract edges from the Source and Target columns of dependency matrices, in the `drawn_flows` schema."""
    edges = records(docs.filter(of_kind(MATRIX)), ("source", "target")).dropna(
        subset=("source", "target")
    )
    return edges.select("doc_id", "project_id", "source", "target").toDF(
        "doc_id", "project_id", *EDGE_COLUMNS
    )


def build_dependency_list(edges: DataFrame) -> DataFrame:
    """Return each distinct edge with the number of files and projects it appears in."""
    return edges.groupBy(*EDGE_COLUMNS).agg(
        F.count("*").alias("file_count"),
        F.count_distinct("project_id").alias("project_count"),
    )


def find_lineage_drift(diagram_edges: DataFrame, matrix_edges: DataFrame) -> DataFrame:
    """Return edges found only in a project's diagrams or only in its matrices; `found_in` indicates which."""
    all_edges = diagram_edges.withColumn("is_drawn", F.lit(True)).unionByName(
        matrix_edges.withColumn("is_drawn", F.lit(False))
    )
    found_in = F.when(F.every("is_drawn"), DIAGRAM).when(~F.some("is_drawn"), MATRIX)
    return (
        all_edges.groupBy("project_id", *EDGE_COLUMNS)
        .agg(found_in.alias("found_in"))
        .filter(F.isnotnull("found_in"))
    )


def find_undocumented_tables(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return lineage tables missing from all data dictionaries, with out-degree (`feeds`) and in-degree (`fed_by`)."""
    endpoints = (
        edges.select(*EDGE_COLUMNS)
        .distinct()
        .unpivot([], list(EDGE_COLUMNS), "end", "table_name")
    )
    degrees = endpoints.groupBy("table_name").agg(
        F.count_if(F.col("end") == "source_table").alias("feeds"),
        F.count_if(F.col("end") == "target_table").alias("fed_by"),
    )
    return degrees.join(
        catalog.select("table_name").distinct(), "table_name", "left_anti"
    )


def find_downstream_tables(edges: DataFrame) -> DataFrame:
    """Return all tables downstream of each table, with the shortest-path distance to each."""
    return shortest_paths(_to_graph_edges(edges)).toDF(
        "upstream_table", "downstream_table", "distance"
    )


def assign_load_waves(edges: DataFrame) -> DataFrame:
    """Assign each table its earliest load `wave`. Tables in or downstream of a cycle are `blocked` with a null wave."""
    return (
        topological_levels(_to_graph_edges(edges))
        .toDF("table_name", "wave")
        .withColumn("blocked", F.isnull("wave"))
    )


def _to_graph_edges(edges: DataFrame) -> DataFrame:
    return edges.select(*EDGE_COLUMNS).toDF("source", "target")
