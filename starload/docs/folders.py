"""Documentation file I/O: read one folder per project and write one Word file per volume."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.docs.markdown import DIAGRAM, DICTIONARY, MATRIX
from starload.functions.text import first_label
from starload.model import DOC_FILES
from starload.operators.ordered import number_rows
from starload.session import is_local
from starload.sources.files import HadoopFileSystem

# Files are classified by the first pattern that matches their name.
FILE_KIND_PATTERNS = {
    DIAGRAM: r"\.mmd$",
    DICTIONARY: "(?i)dictionary",
    MATRIX: "(?i)matrix",
    "note": r"\.md$",
}


def read_doc_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the Markdown and diagram files under `root` as `DOC_FILES` rows plus a `folder` column.

    Each folder is a project. File and project IDs are assigned in path order.
    """
    path = F.col("_metadata.file_path")
    doc_kind = first_label(
        {
            name: F.col("_metadata.file_name").rlike(pattern)
            for name, pattern in FILE_KIND_PATTERNS.items()
        }
    )
    files = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{md,mmd}"
    ).select(
        F.regexp_replace(path, "/[^/]*$", "").alias("folder"),
        doc_kind.alias("doc_kind"),
        path.alias("file_path"),
        F.col("value").alias("body"),
    )
    files = number_rows(files, "doc_id", ["file_path"])
    projects = number_rows(files.select("folder").distinct(), "project_id", ["folder"])
    return files.join(projects, "folder").select(*DOC_FILES.columns, "folder")


def save_word_files(files: DataFrame, output_dir: str) -> int:
    """Write each volume as `<project_id>-<volume>.docx` from the executors and return the file count.

    `output_dir` is a URI or a path on Spark's default file system. It must not exist yet and must be
    accessible to pyarrow. On a cluster, a local path is rejected unless an explicit `file://` scheme
    marks it as shared by all nodes. Task retries are idempotent: they write the same bytes to the same paths.
    """
    hadoop_fs = HadoopFileSystem(files.sparkSession, output_dir)
    if (
        hadoop_fs.is_on_local_disk
        and not is_local(files.sparkSession)
        and not output_dir.startswith("file:")
    ):
        raise ValueError(
            f"{output_dir} would be another folder on each executor; name shared storage"
        )
    arrow_fs, root = pyarrow.fs.FileSystem.from_uri(hadoop_fs.uri(output_dir))
    if arrow_fs.get_file_info(root).type != pyarrow.fs.FileType.NotFound:
        raise FileExistsError(output_dir)
    arrow_fs.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with arrow_fs.open_output_stream(
                    f"{root}/{file['project_id']}-{file['volume']}.docx"
                ) as stream:
                    stream.write(file["docx"])
            yield batch.select(["volume"])

    return files.mapInArrow(write_batches, "volume int").count()
