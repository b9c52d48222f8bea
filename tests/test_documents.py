"""Text extraction from uploaded files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from skillmatch.sources.documents import extract_text

WORD_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def _docx(paragraphs):
    body = "".join(f'<w:p><w:r><w:t>{a}</w:t></w:r><w:r><w:t>{b}</w:t></w:r></w:p>' for a, b in paragraphs)
    xml = f'<?xml version="1.0"?><w:document xmlns:w="{WORD_NS}"><w:body>{body}</w:body></w:document>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def test_formats_and_statuses(spark):
    docx = _docx([("Skills", ":"), ("- A", "")])
    # Made-up files: a cut-off archive and invalid UTF-8 bytes are corrupted on purpose.
    files = [
        (1, "file:/u/1_a.TXT", b"\xef\xbb\xbfLine 1\r\nLine 2\rEnd \x00 "),
        (2, "file:/u/2_b.rtf", b"{\\rtf1 x}"),
        (3, "file:/u/3_c.docx", docx[: len(docx) // 2]),
        (4, "file:/u/4_d.docx", docx),
        (5, "file:/u/5_e.pdf", b"%PDF-1.4"),
        (6, "file:/u/6_noext", b"x"),
        (7, "file:/u/7_bad.txt", b"ok \xff\xfe end"),
        (8, "file:/u/8_big.txt", b"x"),
    ]
    rows = [(i, p, dt.datetime(2025, 1, 1), len(c) if i != 8 else 16 * 1024 * 1024, c) for i, p, c in files]
    df = spark.createDataFrame(rows, "upload_id long, path string, modification_time timestamp, length long, content binary")
    got = {r.upload_id: (r.format, r.status, r.text) for r in extract_text(df).collect()}
    assert got[1] == ("txt", "ok", "﻿Line 1\nLine 2\nEnd")
    assert got[2] == ("rtf", "unsupported", "")
    assert got[3] == ("docx", "error", "")
    assert got[4] == ("docx", "ok", "Skills:\n- A")
    assert got[5] == ("pdf", "no_decoder", "")
    assert got[6] == ("", "unsupported", "")
    assert got[7][1] == "ok" and got[7][2].startswith("ok ") and got[7][2].endswith(" end") and "�" in got[7][2]
    assert got[8] == ("txt", "too_large", "")
    with_pdf = extract_text(df, {"pdf": lambda b: "decoded\r\n"})
    assert {r.upload_id: r.text for r in with_pdf.collect()}[5] == "decoded"


def test_files_read_where_they_lie(spark, tmp_path):
    from skillmatch.sources.documents import read_upload_files, upload_id_from_path

    # Made-up posting files.
    (tmp_path / "7_a.txt").write_bytes(b"Skills:\r\n- A\r\n")
    (tmp_path / "8_b.docx").write_bytes(_docx([("Major: ", "X")]))
    files = read_upload_files(spark, str(tmp_path)).withColumn("upload_id", upload_id_from_path())
    got = {r.upload_id: (r.format, r.status, r.text) for r in extract_text(files).collect()}
    assert got == {7: ("txt", "ok", "Skills:\n- A"), 8: ("docx", "ok", "Major: X")}


def test_docx_of_any_size_is_read():
    """A small archive whose body unzips to more than 64 MiB, with a text box inside a paragraph."""
    import io
    import zipfile

    from skillmatch.sources.documents import docx_text

    space = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
    filler = "<w:p><w:r><w:t>" + "x" * 1_000_000 + "</w:t></w:r></w:p>"
    body = f"<w:document {space}><w:body><w:p><w:t>a</w:t><w:p><w:t>b</w:t></w:p><w:t>c</w:t></w:p>{filler * 70}</w:body></w:document>"
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("word/document.xml", body)
    text = docx_text(file.getvalue())
    assert text.startswith("abc\nb\nxxx") and len(text) == 6 + 70 * 1_000_001
