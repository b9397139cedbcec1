"""Export manuals as Word files.

Spark renders each element as XML and groups the output into size-limited volumes, so a very large
project is split across several files. Python UDFs only zip each volume and unzip it for validation.
They process one volume at a time from Arrow batches whose size is capped by `session.configure_session`.
"""

import io
import zipfile
from itertools import chain
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starload import model
from starload.docs.manual import CHAPTERS
from starload.operators.ordered import sum_before, with_running_aggregates
from starload.schema import Field, TableSpec

VOLUME_BYTES = 2_000_000

MANUAL_FILES = TableSpec(
    "docs",
    "manual_files",
    (
        Field("project_id", model.ID),
        Field("volume", model.INT),
        Field("docx", BinaryType(), required=True),
    ),
)

# The parts and namespaces of a minimal Office Open XML document (ECMA-376).
_SCHEMAS = "http://schemas.openxmlformats.org"
_WORD_NAMESPACE = f'xmlns:w="{_SCHEMAS}/wordprocessingml/2006/main"'
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.wordprocessingml"
_DOCUMENT_PART = "word/document.xml"

# Paragraph and run (character) properties for each element style.
_STYLES = {
    "title": ('<w:jc w:val="center"/>', '<w:b/><w:sz w:val="56"/>'),
    "chapter": ("<w:keepNext/><w:pageBreakBefore/>", '<w:b/><w:sz w:val="44"/>'),
    "heading1": ('<w:keepNext/><w:outlineLvl w:val="0"/>', '<w:b/><w:sz w:val="36"/>'),
    "heading2": ('<w:keepNext/><w:outlineLvl w:val="1"/>', '<w:b/><w:sz w:val="30"/>'),
    "heading3": ('<w:keepNext/><w:outlineLvl w:val="2"/>', '<w:b/><w:sz w:val="24"/>'),
    "quote": ('<w:ind w:left="720"/>', "<w:i/>"),
    "bullet": ('<w:numPr><w:numId w:val="1"/></w:numPr>', ""),
    "numbered": ('<w:numPr><w:numId w:val="2"/></w:numPr>', ""),
    "rule": ('<w:pBdr><w:bottom w:val="single"/></w:pBdr>', ""),
    "diagram": ("", '<w:rFonts w:ascii="Courier New" w:hAnsi="Courier New"/>'),
    "paragraph": ('<w:spacing w:after="120"/>', ""),
    "header_cell": ("", "<w:b/>"),
    "cell": ("", ""),
    "spacer": ("", ""),
}
_GENERATED_STYLES = ("title", "chapter", "spacer")
_CONTINUATION_CAPTION = '<w:tblCaption w:val="continued"/>'
_LIST_MARKERS = {1: ("bullet", "•"), 2: ("decimal", "%1.")}
_BORDERS = "".join(
    f'<w:{side} w:val="single"/>'
    for side in ("top", "left", "bottom", "right", "insideH", "insideV")
)


def build_word_files(
    elements: DataFrame,
    volume_bytes: int = VOLUME_BYTES,
    project_names: DataFrame | None = None,
) -> DataFrame:
    """Build `MANUAL_FILES` rows from stored manual elements. The output is byte-for-byte deterministic.

    Volume n contains the paragraphs and table rows that start within the nth `volume_bytes` chunk of
    the manual's XML, so a long table can span volumes. Each volume is titled with the project's `name`
    from `project_names`, falling back to its ID. Each chapter starts on a new page with a heading.
    """
    static_parts = _build_static_parts()

    @F.arrow_udf(BinaryType())
    def build_docx_udf(documents: pa.Array) -> pa.Array:
        def build_docx(document: bytes) -> bytes:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as package:
                for part_name, xml in {
                    **static_parts,
                    _DOCUMENT_PART: document,
                }.items():
                    package.writestr(
                        zipfile.ZipInfo(part_name), xml, zipfile.ZIP_DEFLATED
                    )
            return buffer.getvalue()

        return pa.array(
            [build_docx(document.as_py()) for document in documents], pa.binary()
        )

    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("before", "markup")))["markup"], ""
    )
    volumes = (
        _add_headings_and_table_tags(_render_fragments(elements, volume_bytes))
        .groupBy("project_id", "volume")
        .agg(body.alias("body"))
    )
    project_name = F.concat(F.lit("Project "), "project_id")
    if project_names is not None:
        volumes = volumes.join(project_names, "project_id", "left")
        project_name = F.coalesce("name", project_name)
    title = _render_paragraph(
        F.lit("title"), F.concat(project_name, F.lit(", volume "), "volume")
    )
    document = _fill_template(
        f"<w:document {_WORD_NAMESPACE}><w:body>%s%s</w:body></w:document>",
        title,
        F.col("body"),
    )
    return volumes.select(
        "project_id", "volume", build_docx_udf(document.cast("binary")).alias("docx")
    )


def count_word_file_elements(files: DataFrame) -> DataFrame:
    """Count each manual's paragraphs, tables and rows, excluding generated ones. Fail on a malformed Word file."""
    count_cols = ["paragraph_count", "table_count", "table_row_count"]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in count_cols))
    def count_elements_udf(packages: pa.Array) -> pa.Array:
        def count_elements(content: bytes) -> tuple[int, int, int]:
            with zipfile.ZipFile(io.BytesIO(content)) as package:
                body = ElementTree.fromstring(package.read(_DOCUMENT_PART))[0]
            styles = [
                name
                for style in body.findall("{*}p/*/{*}pStyle")
                for name in style.attrib.values()
            ]
            table_count = len(body.findall("{*}tbl")) - len(
                body.findall("{*}tbl/*/{*}tblCaption")
            )
            return (
                sum(style not in _GENERATED_STYLES for style in styles),
                table_count,
                len(body.findall("{*}tbl/{*}tr")),
            )

        result_type = pa.struct([(name, pa.int64()) for name in count_cols])
        return pa.array(
            [count_elements(package.as_py()) for package in packages], result_type
        )

    counts_per_file = files.withColumn("counts", count_elements_udf("docx")).select(
        "project_id", "counts.*"
    )
    return counts_per_file.groupBy("project_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _render_fragments(elements: DataFrame, volume_bytes: int) -> DataFrame:
    """Render each paragraph and table row as `markup`, with its byte offset in the manual (`before`) and `volume`."""
    style = F.concat_ws("", F.coalesce("style", "kind"), "heading_level")
    paragraph = F.array(_render_paragraph(style, F.col("content")))
    markup_array = F.when(
        F.col("kind") == "table", _render_table_rows(F.col("cells"))
    ).otherwise(paragraph)
    order_cols = ["chapter", "doc_id", "place"]
    fragments = elements.withColumn(
        "columns", F.array_max(F.transform("cells", F.size))
    ).select(
        "project_id",
        *order_cols,
        "columns",
        F.posexplode(markup_array).alias("row", "markup"),
    )
    table_overhead = F.when(
        F.col("row") == 0,
        F.octet_length(F.concat(_render_table_start(), _render_table_end())),
    )
    size_bytes = F.octet_length("markup") + F.zeroifnull(table_overhead)
    with_offsets = with_running_aggregates(
        fragments, ["project_id"], [*order_cols, "row"], before=sum_before(size_bytes)
    )
    return with_offsets.withColumn(
        "volume", F.floor(F.col("before") / volume_bytes).cast("int") + 1
    )


def _add_headings_and_table_tags(fragments: DataFrame) -> DataFrame:
    """Insert chapter headings and opening and closing table tags within each volume."""
    volume_window = Window.partitionBy("project_id", "volume").orderBy("before")
    element_key = F.struct("doc_id", "place")
    is_table_row = F.isnotnull("columns")
    heading = _render_paragraph(
        F.lit("chapter"), F.element_at(F.lit(list(CHAPTERS.values())), F.col("chapter"))
    )
    markup = F.concat_ws(
        "",
        F.when(
            ~F.lag("chapter").over(volume_window).eqNullSafe(F.col("chapter")), heading
        ),
        F.when(
            is_table_row
            & ~F.lag(element_key).over(volume_window).eqNullSafe(element_key),
            _render_table_start(),
        ),
        "markup",
        F.when(
            is_table_row
            & ~F.lead(element_key).over(volume_window).eqNullSafe(element_key),
            _render_table_end(),
        ),
    )
    return fragments.withColumn("markup", markup)


def _fill_template(template: str, *values: Column) -> Column:
    """Substitute a value for each `%s`. Unlike `format_string`, this avoids parsing the template for every row."""
    first, *rest = map(F.lit, template.split("%s"))
    return F.concat(first, *chain.from_iterable(zip(values, rest, strict=True)))


def _render_paragraph(style: Column, text: Column) -> Column:
    sanitized = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x00-\x08\x0B-\x1F\ufffe\uffff]", ""
    )
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        sanitized = F.replace(sanitized, F.lit(character), F.lit(entity))
    template = '<w:p><w:pPr><w:pStyle w:val="%s"/></w:pPr><w:r><w:t xml:space="preserve">%s</w:t></w:r></w:p>'
    return _fill_template(template, style, sanitized)


def _render_table_rows(rows: Column) -> Column:
    def render_row(cells: Column, index: Column) -> Column:
        style = F.when(index == 0, "header_cell").otherwise("cell")
        padded_cells = F.concat(
            cells, F.array_repeat(F.lit(""), F.size(rows[0]) - F.size(cells))
        )
        rendered_cells = F.transform(
            padded_cells,
            lambda cell: _fill_template(
                "<w:tc>%s</w:tc>", _render_paragraph(style, cell)
            ),
        )
        return _fill_template("<w:tr>%s</w:tr>", F.array_join(rendered_cells, ""))

    return F.transform(rows, render_row)


def _render_table_start() -> Column:
    template = f"<w:tbl><w:tblPr><w:tblBorders>{_BORDERS}</w:tblBorders>%s</w:tblPr><w:tblGrid>%s</w:tblGrid>"
    caption = F.when(F.col("row") > 0, _CONTINUATION_CAPTION).otherwise("")
    return _fill_template(
        template, caption, F.repeat(F.lit("<w:gridCol/>"), F.col("columns"))
    )


def _render_table_end() -> Column:
    """Close the table and add a spacer paragraph so that Word does not merge adjacent tables."""
    return _fill_template("</w:tbl>%s", _render_paragraph(F.lit("spacer"), F.lit("")))


def _build_static_parts() -> dict[str, str]:
    """Return the package parts shared by all volumes, keyed by part name."""

    def render_relationships(**targets: str) -> str:
        relationships = "".join(
            f'<Relationship Id="{rel_type}" Type="{_SCHEMAS}/officeDocument/2006/relationships/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets.items()
        )
        return f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{relationships}</Relationships>'

    content_types = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    for part, part_type in (
        ("document", "document.main"),
        ("styles", "styles"),
        ("numbering", "numbering"),
    ):
        content_types += f'<Override PartName="/word/{part}.xml" ContentType="{_MEDIA_TYPE}.{part_type}+xml"/>'
    styles = "".join(
        f'<w:style w:type="paragraph" w:styleId="{name}"><w:name w:val="{name}"/>'
        f"<w:pPr>{paragraph_props}</w:pPr><w:rPr>{run_props}</w:rPr></w:style>"
        for name, (paragraph_props, run_props) in _STYLES.items()
    )
    numbering = "".join(
        f'<w:abstractNum w:abstractNumId="{num_id}"><w:lvl w:ilvl="0"><w:start w:val="1"/>'
        f'<w:numFmt w:val="{num_format}"/><w:lvlText w:val="{marker}"/></w:lvl></w:abstractNum>'
        for num_id, (num_format, marker) in _LIST_MARKERS.items()
    )
    numbering += "".join(
        f'<w:num w:numId="{num_id}"><w:abstractNumId w:val="{num_id}"/></w:num>'
        for num_id in _LIST_MARKERS
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">{content_types}</Types>',
        "_rels/.rels": render_relationships(officeDocument=_DOCUMENT_PART),
        "word/_rels/document.xml.rels": render_relationships(
            styles="styles.xml", numbering="numbering.xml"
        ),
        "word/styles.xml": f"<w:styles {_WORD_NAMESPACE}>{styles}</w:styles>",
        "word/numbering.xml": f"<w:numbering {_WORD_NAMESPACE}>{numbering}</w:numbering>",
    }
