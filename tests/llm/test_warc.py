"""Archives read back against the pages that went in, at every way to cut them."""

import datetime as dt
import hashlib
import io

from pyspark.sql import functions as F

from tidemark.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, digest int"


def expected(pages):
    first = {}
    for page, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 100 and page is not None:
            first[data] = min(page, first.get(data, page))
    rows = []
    for page, _, html in pages:
        data = (html or "").encode()
        target = first.get(data)
        revisit = target is not None and target != page
        rows.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", target if revisit else None))
    return sorted(rows, key=repr)


def report(spark, folder):
    return sorted((tuple(r) for r in warc.archive_report(spark, str(folder)).collect()), key=repr)


PAGES = [(5, "http://a", "x" * 100), (3, None, "x" * 100), (9, "http://b\r\nEvil: 1", "x" * 100), (1, "u", "x" * 99), (2, "u", "x" * 99),
         (4, "u", None), (6, "u", ""), (None, "u", "x" * 100), (3, None, "x" * 100), (7, "u", "ü\r\n\r\nWARC/1.1\r\n\x1f" * 50_000)]


def test_odd_pages(spark, tmp_path):
    spark.createDataFrame([(*p, "x", 1) for p in PAGES], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert report(spark, tmp_path) == expected(PAGES)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert report(spark, tmp_path) == []


def test_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
        assert report(spark, folder) == expected(pages)


def test_each_record_has_one_reader_at_any_split_size(spark, tmp_path):
    # The noise holds the gzip magic where no record starts.
    noise = "".join(chr(33 + i * i % 90) for i in range(3000))
    pages = spark.createDataFrame([(i, "u", noise[i:] + str(i)) for i in range(40)], "page_id long, url string, html string")
    archives = warc.write_archives(pages.coalesce(2), f"file://{tmp_path}/warc",
                                   dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=1))))
    junk = tmp_path / "junk.warc.gz"
    content = b"\x1f\x8b\x08junk" + b"".join(open(r["path"].removeprefix("file://"), "rb").read() + b"\x1f\x8b\x08\x00" for r in archives.collect())
    junk.write_bytes(content)
    found = spark.createDataFrame([(f"file://{junk}", len(content))], "path string, size long")
    for size in (7, 1000, 1 << 20):
        rows = warc.read_archives(found, size).select(F.col("headers")["WARC-Record-ID"], F.col("headers")["WARC-Date"]).collect()
        ids = [f"<urn:page:{i}:{hashlib.sha256((noise[i:] + str(i)).encode()).hexdigest()}>" for i in range(40)]
        assert sorted(r[0] for r in rows) == sorted(ids) and {r[1] for r in rows} == {"2026-03-01T11:00:00Z"}


def test_archives_are_read_once():
    class Counted(io.BytesIO):
        n = 0

        def read(self, size=-1):
            data = super().read(size)
            self.n += len(data)
            return data

    text = "".join(chr(33 + i * i % 90) for i in range(2000))
    record = lambda i: warc._record("2026-03-01T11:00:00Z", i, "u", (text[i % 1999:] + str(i)).encode() * (1 + i % 3), f"{i}", None, False)
    data = b"".join(map(record, range(12_000)))
    raw = Counted(data)
    found = list(warc._members(raw, 0, len(data)))
    assert len(found) == 12_000 and len(data) > 3 << 20 and raw.n < 1.1 * len(data)


def test_folders_by_the_names_of_hadoop():
    assert warc._file_system("dbfs:/tmp/x")[1] == "/dbfs/tmp/x"
    for scheme in ("s3", "s3a", "s3n"):
        store, path = warc._file_system(f"{scheme}://bucket/x?region=eu-west-1")
        assert store.type_name == "s3" and path == "bucket/x"
