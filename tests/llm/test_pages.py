from __future__ import annotations

import datetime as dt
import hashlib
import re

import duckdb
import pytest

from plateline.llm.archives import read_archives, write_archives
from plateline.llm.queries import PAGE_VERDICTS_SQL, archived_pages, page_verdicts
from plateline.llm.url_rules import Rule, judged_urls


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_verdicts_equal_sql(spark, data_root, tables):
    folder = str(data_root / tables)
    con = duckdb.connect()
    con.execute(f"create view pages as select * from '{folder}/pages.parquet'")
    want = sorted(con.execute(PAGE_VERDICTS_SQL).fetchall(), key=str)
    assert sorted((tuple(r) for r in page_verdicts(spark, folder).collect()), key=str) == want


def test_odd_urls(spark):
    urls = ["HTTP://A.Example.NET:80/x", "http://net", "http://x.net/", "x.net/", None, "", "a://b.org/fr/?q#f", "://net/", "http://ünet/é", "http://evilnet/"]
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, host int")
    rules = [Rule("block", "net", "/"), Rule("allow", "org", "/fr/"), Rule("block", "org", "/fr/")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged_urls(spark, pages, rules).collect()}
    assert found[0] == ("a.example.net:80", "/x", None, "allow")
    assert found[1] == ("net", "", None, "allow")
    assert found[2] == ("x.net", "/", "net/", "block")
    assert found[3] == found[4] == found[5] == ("", "", None, "allow")
    assert found[6] == ("b.org", "/fr/", "org/fr/", "block")
    assert found[7] == ("net", "/", "net/", "block")
    assert found[9][3] == "allow"
    assert judged_urls(spark, pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judged_urls(spark, pages, []).collect()} == {"allow"}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 30
    rows = [(5, "http://a/\r\nX: y", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (None, "u", long), (3, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(spark, pages, str(tmp_path / "out"))
    found = [tuple(r) for r in read_archives(spark, str(tmp_path / "out")).collect()]
    want = []
    for page, _, html in rows:
        payload = (html or "").encode()
        again = html == long and page != 3
        want.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 3 if again else None))
    assert sorted(found, key=str) == sorted(want, key=str)
    write_archives(spark, pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_large_pages_get_files_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("plateline.llm.archives.FILE_SIZES", [(100, 50), (1_000, 5), (1 << 31, 1)])
    sizes = [0, 0, 99, 100, 101, 1_000, 1_001, 70_000] * 3
    pages = spark.createDataFrame([(k, "u", f"{k:02d}"[:n] + "x" * (n - 2)) for k, n in enumerate(sizes)], "page_id long, url string, html string")
    write_archives(spark, pages.coalesce(1), str(tmp_path / "out"))
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"]) for r in read_archives(spark, str(tmp_path / "out")).collect()}
    assert found == {k: (n, "response") for k, n in enumerate(sizes)}
    assert max(f.stat().st_size for f in (tmp_path / "out").glob("*.txt")) < 72_000


def test_archives_are_dated_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        write_archives(spark, spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(f.read_text() for f in (tmp_path / "out").glob("*.txt"))
    written = dt.datetime.fromisoformat(re.search("WARC-Date: (.*)", text)[1].strip())
    assert abs(dt.datetime.now(dt.UTC) - written) < dt.timedelta(minutes=5)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archives_of_the_tables(spark, data_root, tables):
    folder = str(data_root / tables)
    con = duckdb.connect()
    sql = """
        with p as (select page_id, coalesce(html, '') as html, octet_length(encode(coalesce(html, ''))) as n
                   from read_parquet(?))
        select page_id, n, sha256(html), first, from_page from (
            select *, min(page_id) over (partition by html) as original,
                case when n >= 100 and page_id <> original then 'revisit' else 'response' end as first,
                case when n >= 100 and page_id <> original then original end as from_page from p)
    """
    want = sorted(con.execute(sql, [f"{folder}/pages.parquet"]).fetchall(), key=str)
    assert sorted((tuple(r) for r in archived_pages(spark, folder).collect()), key=str) == want
