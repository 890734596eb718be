"""Web archives: exact round trips and damaged input."""

import gzip
from hashlib import sha256
from io import BytesIO

import pytest

from triplake.llm import warc


def test_pages_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5000)
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9, "x" * 100
    pages = [(3, "http://a/ü\n", long), (1, None, long), (2, "b", long), (4, "c", "short")]
    pages += [(5, "c", "short"), (6, "c", None), (7, "c", other), (8, "c", "y" * 99), (9, "", "y" * 99)]
    pages += [(i, "d", f"{i}" * 500) for i in range(10, 40)] + [(None, "e", other)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(frame).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        first = 1 if html == long and i != 1 else None
        kind = "revisit" if first else "response"
        assert found[i] == (len(payload), sha256(payload).hexdigest(), kind, first)
    assert warc.archive_pages(frame.limit(0)).collect() == []


def test_damaged_archive():
    record = warc.build_record(1, "u", b"payload", "00", None)
    assert [r for r, *_ in warc.read_records(BytesIO(record * 2))] == [record] * 2
    with pytest.raises(EOFError):
        list(warc.read_records(BytesIO(record[:-20])))
    with pytest.raises(ValueError):
        list(warc.read_records(BytesIO(b"GET / HTTP/1.1\r\n")))


def test_one_member_for_each_record(tmp_path):
    from pyarrow import fs

    records = [warc.build_record(i, "u", b"%d" % i * 50, "00", None) for i in range(5)]
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"".join(records)))
    batches = warc._normalise_one(fs.LocalFileSystem(), str(tmp_path / "a.gz"), str(tmp_path))
    index = [row for b in batches for row in b.to_pylist()]
    data = (tmp_path / index[0]["archive"]).read_bytes()
    for row, record in zip(index, records, strict=True):
        assert gzip.decompress(data[row["offset"] :][: row["length"]]) == record
    assert (tmp_path / (index[0]["archive"] + ".index.jsonl")).read_text().count("\n") == 5
