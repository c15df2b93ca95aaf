"""Text extraction from PDF and DOCX files. PDF support requires the optional pypdf package on the executors."""

import io
import zipfile
from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.batches import map_values

BINARY_TYPES = ("pdf", "docx")

_WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_PARAGRAPH, _RUN, _TEXT = (f"{_WORD_NAMESPACE}{name}" for name in ("p", "r", "t"))
_WORD_BREAKS = {
    f"{_WORD_NAMESPACE}tab": "\t",
    f"{_WORD_NAMESPACE}br": "\n",
    f"{_WORD_NAMESPACE}cr": "\n",
}


def extract_file_text(file_type: Column, content: Column) -> Column:
    """Return a struct with a PDF or DOCX file's ``text`` or its extraction ``error``; null for other file types."""
    file = F.when(
        file_type.isin(*BINARY_TYPES),
        F.struct(file_type.alias("type"), content.alias("content")),
    )
    return map_values(file, _extract_text_or_error, "struct<text:string,error:string>")


def _extract_text_or_error(file: dict) -> dict[str, str]:
    try:
        text = (_extract_pdf_text if file["type"] == "pdf" else _extract_docx_text)(
            file["content"]
        )
        return {"text": text.encode(errors="replace").decode()}
    except Exception as error:
        return {"error": f"unreadable: {error}"}


def _extract_docx_text(content: bytes) -> str:
    """Return the non-blank paragraphs joined by newlines."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        document = ElementTree.fromstring(archive.read("word/document.xml"))
    return "\n".join(
        filter(str.strip, map(_extract_paragraph_text, document.iter(_PARAGRAPH)))
    )


def _extract_paragraph_text(paragraph: ElementTree.Element) -> str:
    nodes = [node for run in paragraph.iter(_RUN) for node in run]
    return "".join(
        [
            node.text or "" if node.tag == _TEXT else _WORD_BREAKS.get(node.tag, "")
            for node in nodes
        ]
    )


def _extract_pdf_text(content: bytes) -> str:
    from pypdf import PdfReader

    return "\n".join(
        filter(
            None, (page.extract_text() for page in PdfReader(io.BytesIO(content)).pages)
        )
    )
