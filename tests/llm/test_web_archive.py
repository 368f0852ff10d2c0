"""Archives read back whole, and single captures found through the index."""

import hashlib

from tickerlake.llm.web_archive import look_up, read_archive, write_archive


def expected(rows):
    payloads = {}
    for page_id, _, html in rows:
        payloads.setdefault(html or "", []).append(page_id)
    out = []
    for page_id, url, html in rows:
        data, ids = (html or "").encode(), [i for i in payloads[html or ""] if i is not None]
        stored = max(ids, default=None) if len(data) >= 1000 else page_id
        again = stored is not None and page_id != stored
        out.append((page_id, url, "revisit" if again else "response", stored if again else None, hashlib.sha1(data).hexdigest(), len(data), None if again else html or ""))
    return sorted(out, key=str)


def made_up_pages():
    rows = [(i, f"https://www.site{i % 9}.example.com:80/a/{i % 50}?q=ü#top", f"<p>page {i % 40}</p>" * (30 + i % 40 * 4)) for i in range(900)]
    rows += [(2000, None, None), (2001, "no url\r\n", ""), (2002, "http://x/", "a\r\n\r\nb" * 400), (2003, "HTTP://X", "a\r\n\r\nb" * 400)]
    return [*rows, (2004, "http://long", "ö🙂" * 200_000), (None, "http://none", rows[3][2]), rows[5], rows[5]]


def test_round_trip_and_look_up(spark, scratch):
    rows = made_up_pages()
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, key int").repartition(4)
    directory = write_archive(df, scratch)
    assert sorted((tuple(r) for r in read_archive(directory, scratch).collect()), key=str) == expected(rows)
    urls = spark.createDataFrame([("http://www.site3.example.com/a/12?q=ü",), ("http://x/",), ("http://absent",), (None,)], "url string")
    found = [(r.asked, r.page_id) for r in look_up(urls, directory, scratch).collect()]
    assert sorted(found) == sorted([(u, i) for u, i in [("http://x/", 2002)]] + [
        ("http://www.site3.example.com/a/12?q=ü", i) for i in range(900) if i % 9 == 3 and i % 50 == 12])


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(write_archive(df, scratch), scratch).collect() == []
