"""Plain text from uploaded posting files.

Files are read where they lie with Spark's ``binaryFile`` source (or any DataFrame
with ``path``, ``length`` and ``content``). The format is the file name's extension.
Plain text is decoded by Spark itself; a ``.docx`` archive is opened with the standard
library inside an Arrow-batched pandas UDF. PDF and legacy Word bodies need a decoder
the caller supplies, as a function from bytes to text.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Mapping
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.shipping import ship_package
from ..functions.text import CONTROL_AND_SPACE, normalize_newlines

OK = "ok"
TOO_LARGE = "too_large"
UNSUPPORTED = "unsupported"
NO_DECODER = "no_decoder"
ERROR = "error"

_WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def read_upload_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` as ``path, modification_time, length, content`` rows."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return (reader.option("recursiveFileLookup", "true").load(path)
            .withColumnRenamed("modificationTime", "modification_time"))


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def upload_id_from_path(path_col: str = "path"):
    """The upload id at the start of a file name such as ``8300000000001_posting.txt``."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    return F.nullif(F.regexp_extract(name, r"^([0-9]+)", 1), F.lit("")).cast("long")


def stream_upload_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``path`` as a stream of uploads with ``upload_id`` from the file name."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(path).withColumnRenamed("modificationTime", "modification_time")
            .withColumn("upload_id", upload_id_from_path()))


def file_format(path_col: str = "path"):
    """The file name's extension after its last dot, lower-cased; '' when there is none."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def docx_text(content: bytes) -> str:
    """Text of a .docx body: each paragraph's runs joined, each paragraph ending in a line feed.

    The body is parsed as a stream and parsed elements are let go, so its size is no limit. A
    paragraph inside another (a text box) counts for both.
    """
    paragraphs: list[list[str]] = []
    open_paragraphs: list[list[str]] = []
    parents: list[ElementTree.Element] = []
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open("word/document.xml") as part:
        for event, element in ElementTree.iterparse(part, events=("start", "end")):
            if event == "start":
                parents.append(element)
                if element.tag == _WORD_NS + "p":
                    open_paragraphs.append([])
                    paragraphs.append(open_paragraphs[-1])
                continue
            parents.pop()
            if element.tag == _WORD_NS + "t":
                for paragraph in open_paragraphs:
                    paragraph.append(element.text or "")
            elif element.tag == _WORD_NS + "p":
                open_paragraphs.pop()
            if parents:
                parents[-1].remove(element)
    return "".join("".join(paragraph) + "\n" for paragraph in paragraphs)


def _finish(text: str) -> str:
    text = re.sub(r"\r\n?", "\n", text)
    return text.strip(CONTROL_AND_SPACE)


def _decode_batches(decoders: Mapping[str, Callable[[bytes], str]]):
    def decode(fmt: pd.Series, content: pd.Series) -> pd.DataFrame:
        status, text = [], []
        for f, body in zip(fmt, content):
            decoder = decoders.get(f)
            if decoder is None or body is None:
                status.append(None)
                text.append(None)
                continue
            try:
                text.append(_finish(decoder(bytes(body))))
                status.append(OK)
            except Exception:
                text.append("")
                status.append(ERROR)
        return pd.DataFrame({"status": status, "text": text})
    return decode


def extract_text(files: DataFrame, decoders: Mapping[str, Callable[[bytes], str]] | None = None,
                 max_bytes: int = config.MAX_UPLOAD_BYTES) -> DataFrame:
    """Add ``format``, ``status`` and ``text`` to a table of files.

    txt is decoded as UTF-8 with each invalid sequence replaced; docx is unzipped;
    other formats use ``decoders`` when given (e.g. ``{"pdf": my_pdf_to_text}``).
    status: ok, too_large (over ``max_bytes``), unsupported, no_decoder or error; text is
    '' unless ok. Line ends become LF and the text is stripped.
    """
    ship_package()
    all_decoders = {"docx": docx_text}
    all_decoders.update(decoders or {})
    python_formats = sorted(all_decoders)
    fmt = file_format()
    df = files.withColumn("format", fmt)
    too_large = F.col("length") > F.lit(max_bytes)
    needs_python = F.col("format").isin(python_formats) & ~too_large
    decode = F.pandas_udf(_decode_batches(all_decoders), "status string, text string")
    # Only the files Python decodes cross into Python; the others pass a null body.
    df = df.withColumn("_py", decode(F.col("format"), F.when(needs_python, F.col("content"))))
    txt = normalize_newlines(F.make_valid_utf8(F.col("content").cast("string")))
    status = (F.when(too_large, F.lit(TOO_LARGE))
              .when(F.col("format") == "txt", F.lit(OK))
              .when(needs_python, F.col("_py.status"))
              .when(F.col("format").isin("pdf", "doc"), F.lit(NO_DECODER))
              .otherwise(F.lit(UNSUPPORTED)))
    text = (F.when(too_large, F.lit(""))
            .when(F.col("format") == "txt", txt)
            .when(needs_python, F.col("_py.text"))
            .otherwise(F.lit("")))
    return df.withColumn("status", status).withColumn("text", text).drop("_py")
