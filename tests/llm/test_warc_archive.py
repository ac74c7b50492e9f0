"""Round trips of made-up pages through the archive and through exported files."""

import base64
import glob
import hashlib
import re

import pytest

from ratingkit.llm.warc_archive import export_warc, read_archive, write_archive

PAGES = [(5, "http://a/", "<p>same</p>"), (2, "http://b/\r\nX: y", "<p>same</p>"), (9, None, "<p>same</p>"),
         (1, "http://c/", None), (3, "http://d/", ""), (4, "http://e/", "ü\r\n\r\nWARC/1.1\r\n" * 3),
         (6, "http://f/", "long " * 40_000), (7, "http://g/", "longer than ten")]


def parse(data):
    """Records of a WARC file, by their own lengths."""
    out = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[size:size + 4] == b"\r\n\r\n"
        out.append((head.decode(), rest[:size]))
        data = rest[size + 4:]
    return out


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    records = read_archive(spark, write_archive(pages, min_revisit_bytes=least))
    got = {r.id: r for r in records.collect()}
    assert len(got) == len(PAGES)
    for i, _, html in PAGES:
        data = (html or "").encode()
        equal = [j for j, _, h in PAGES if (h or "") == (html or "")]
        revisit = len(data) >= least and i != min(equal)
        assert bytes(got[i].payload) == data and got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].record_type == ("revisit" if revisit else "response")
        assert got[i].refers_to == (str(min(equal)) if revisit else None)
        (head, block), = parse(bytes(got[i].record))
        assert block.partition(b"\r\n\r\n")[2] == (b"" if revisit else data)
        assert "\r\nX: y" not in head

    export_warc(records, str(tmp_path / "files"))
    files = [open(f, "rb").read() for f in glob.glob(str(tmp_path / "files/part-*"))]
    assert sum(len(parse(f)) for f in files) == len(PAGES)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(1, "u", "x"), (1, "u", "x"), (None, "u", "x"), (None, "u", "only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((str(r.id), r.record_type, str(r.refers_to), r.payload_bytes)
                 for r in read_archive(spark, write_archive(pages)).collect())
    assert got == [("1", "response", "None", 1), ("1", "response", "None", 1),
                   ("None", "response", "None", 4), ("None", "revisit", "1", 1)]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(spark, write_archive(pages)).count() == 0
