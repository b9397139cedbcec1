import io
import zipfile
from xml.etree import ElementTree

from starload.cli import main
from starload.docs import queries, sql
from starload.sources.scratch import materialize
from tests.support import run_sql, collect_tuples


def read_markdown_files(folder):
    return collect_tuples(
        run_sql(
            folder, "SELECT doc_id, body FROM doc_files WHERE doc_kind <> 'diagram'"
        )
    )


def read_lineage_edges(folder):
    return [row[:2] for row in collect_tuples(run_sql(folder, sql.LINEAGE_EDGES))]


def extract_docx_texts(content):
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    return [run.text or "" for run in parts["word/document.xml"].findall(".//{*}t")]


def test_cli_converts_doc_folders_to_docx(spark, tmp_path, capsys):
    files = {
        "sales/Data_Dictionary.md": "# Tables\n| a |\n| b |",
        "sales/flows.mmd": "A --> B",
        "sales/notes.md": "not part of a manual",
        "stock/deep/matrix.md": "| Source | Target |",
        "stock/picture.png": "",
    }
    for name, text in files.items():
        (tmp_path / "docs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "docs" / name).write_text(text)
    main(
        [
            "manuals",
            *(
                f"--{name}={tmp_path / name}"
                for name in ("warehouse", "docs", "output")
            ),
        ]
    )
    assert "saved 2 files with 2 paragraphs and 2 tables" in capsys.readouterr().out
    sales_texts, stock_texts = (
        extract_docx_texts((tmp_path / "output" / f"{project_id}-1.docx").read_bytes())
        for project_id in (1, 2)
    )
    assert sales_texts[0].endswith("docs/sales, volume 1")
    assert sales_texts[1:] == [
        "Data dictionary",
        "Tables",
        "a",
        "b",
        "",
        "Lineage diagram",
        "A --> B",
    ]
    assert stock_texts[1:] == ["Dependency matrix", "Source", "Target", ""]


def test_project_index_maps_each_manual_to_its_source_folder(spark, tmp_path):
    for i in range(150):
        (folder := tmp_path / "docs" / f"{'long' * 30}{i}").mkdir(parents=True)
        (folder / "dictionary.md").write_text(folder.name)
    main(
        [
            "manuals",
            *(
                f"--{name}={tmp_path / name}"
                for name in ("warehouse", "docs", "output")
            ),
        ]
    )
    projects = collect_tuples(
        spark.read.csv(str(tmp_path / "output" / "projects"), header=True)
    )
    assert len(projects) == 150
    for project_id, folder in projects:
        assert (
            extract_docx_texts(
                (tmp_path / "output" / f"{project_id}-1.docx").read_bytes()
            )[-1]
            == folder.rpartition("/")[2]
        )
