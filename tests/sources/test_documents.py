import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from signalmill.sources.documents import read_documents
from signalmill.sources.location import Location

WORD_DOCUMENT_XML = """<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"><w:body>
<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:t>Keep </w:t></w:r><w:r><w:t>R&amp;D</w:t><w:tab/></w:r></w:p>
<w:p><w:r><w:t> </w:t></w:r></w:p>
<w:p><w:hyperlink><w:r><w:t>close</w:t></w:r></w:hyperlink></w:p>
</w:body></w:document>"""


def test_returns_text_or_reject_reason_for_each_file(spark, tmp_path):
    # All files are synthetic; the broken.* files are intentionally corrupt.
    files = {
        "plain notes+1.txt": "caf\N{LATIN SMALL LETTER E WITH ACUTE}\r\n".encode(),
        "GUIDE.MD": b"# Title \xff",
        "blank.txt": " \N{NO-BREAK SPACE}\n".encode(),
        "empty 100%.txt": b"",
        "picture.png": b"\x89PNG",
        "broken.docx": b"no archive",
        "broken.pdf": b"no document",
        "_draft.txt": b"not finished",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with zipfile.ZipFile(tmp_path / "memo.docx", "w") as archive:
        archive.writestr("word/document.xml", WORD_DOCUMENT_XML)

    documents = read_documents(spark, str(tmp_path)).collect()

    assert {row.source: row.text for row in documents if not row.reject_reason} == {
        "plain notes+1.txt": "caf\N{LATIN SMALL LETTER E WITH ACUTE}\r\n",
        "GUIDE.MD": "# Title \N{REPLACEMENT CHARACTER}",
        "memo.docx": "Keep R&D\t\nclose",
    }
    assert {
        row.source: row.reject_reason.split(":")[0]
        for row in documents
        if row.reject_reason
    } == {
        "blank.txt": "blank",
        "empty 100%.txt": "blank",
        "picture.png": "unsupported type",
        "broken.docx": "unreadable",
        "broken.pdf": "unreadable",
        "_draft.txt": "hidden",
    }


def test_reads_multiple_small_files_per_task(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.txt").write_text(f"note {i}")
    original_conf = spark.conf.getAll

    documents = read_documents(spark, str(tmp_path))

    assert {row.source: row.text for row in documents.collect()} == {
        f"{n}.txt": f"note {n}" for n in range(400)
    }
    assert len(documents.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert documents.sparkSession is spark and spark.conf.getAll == original_conf


def test_extracts_multiple_docx_files_per_task(spark, tmp_path):
    for i in range(300):
        with zipfile.ZipFile(tmp_path / f"{i}.docx", "w") as archive:
            archive.writestr("word/document.xml", WORD_DOCUMENT_XML)

    documents = read_documents(spark, str(tmp_path))

    assert [row.text for row in documents.collect()] == ["Keep R&D\t\nclose"] * 300
    assert len(documents.inputFiles()) <= spark.sparkContext.defaultParallelism + 1


def test_executor_file_listing_matches_driver_listing(spark, tmp_path, monkeypatch):
    directory = tmp_path / "50% of the notes"
    (directory / "older").mkdir(parents=True)
    for name in (
        "a b+c.txt",
        "100%.md",
        ".secret.txt",
        "_draft.txt",
        ".gone.txt.crc",
        "late.txt._COPYING_",
    ):
        (directory / name).write_text(f"About {name}")
    (directory / "empty.txt").touch()
    (directory / "link.txt").symlink_to(directory / "100%.md")
    rows_with_subdir = read_documents(spark, str(directory)).collect()
    (directory / "older").rmdir()
    for cls, name in (
        (DataFrameReader, "load"),
        (Location, "file_count"),
        (Location, "glob"),
    ):
        monkeypatch.setattr(
            cls, name, lambda *_: pytest.fail("The driver listed the folder")
        )

    for path in (str(directory), f"file://{directory}/"):
        assert sorted(read_documents(spark, path).collect()) == sorted(rows_with_subdir)
    assert len(rows_with_subdir) == 6


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_large_docx_files_are_extracted_in_small_batches(
    spark, tmp_path, configure, monkeypatch
):
    for i in range(40):
        with zipfile.ZipFile(tmp_path / f"{i}.docx", "w") as archive:
            archive.writestr("word/document.xml", WORD_DOCUMENT_XML)
            archive.writestr("word/media/picture.bmp", bytes(1 << 20))
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    original_arrow_udf = F.arrow_udf

    def with_batch_size_check(func, return_type):
        def wrapper(values: pa.Array) -> pa.Array:
            if values.nbytes > 6e6:
                raise MemoryError(f"A batch of {values.nbytes} bytes")
            return func(values)

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", with_batch_size_check)

    assert [row.text for row in read_documents(spark, str(tmp_path)).collect()] == [
        "Keep R&D\t\nclose"
    ] * 40
