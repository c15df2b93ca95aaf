import io
import tracemalloc
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from signalmill.functions.file_text import extract_file_text

NAMESPACE = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def test_docx_batch_extraction_limits_peak_memory(spark, monkeypatch):
    # The document is synthetic.
    text, content = "word " * 2000, io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr(
            "word/document.xml",
            f'<document xmlns="{NAMESPACE}"><p><r><t>{text}</t></r></p></document>',
        )
    files = pa.array([{"type": "docx", "content": content.getvalue()}] * 2000 + [None])
    monkeypatch.setattr(F, "arrow_udf", lambda function, _: lambda *columns: function)
    extract = extract_file_text(F.col("type"), F.col("content"))

    tracemalloc.start()
    try:
        extracted, (_, peak_bytes) = extract(files), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert extracted.to_pylist() == [{"text": text, "error": None}] * 2000 + [None]
    assert peak_bytes < 10e6
