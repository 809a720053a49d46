"""What is read back from archives: against the pages themselves, and with a damaged record."""

from __future__ import annotations

import base64
import hashlib

from jobstream.llm import web_archive

PAGES = "page_id long, url string, html string, key string"


def archive(spark, tmp_path, rows):
    pages = spark.createDataFrame([(*row, "other") for row in rows], PAGES)
    captures = web_archive.write_archives(pages, str(tmp_path / "archive"))
    return captures, web_archive.write_index(captures, str(tmp_path / "index"), files=3, block_lines=7)


def read(captures, files, tmp_path):
    found = web_archive.look_up(captures, str(tmp_path / "index"), files, str(tmp_path / "archive"))
    return {r.page_id: r for r in found.collect()}


def test_results_equal_the_pages(spark, tmp_path):
    rows = [(i, f"https://h{i % 5}.example/{i}", f"made up é {i % 13}") for i in range(60)] + [(70, None, None), (71, "x", "")]
    found = read(*archive(spark, tmp_path, rows), tmp_path)
    holder = {}
    for i, _, html in rows:
        holder[html or ""] = max(i, holder.get(html or "", 0))
    for i, _, html in rows:
        payload, first = (html or "").encode(), holder[html or ""]
        want = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *(("response", None) if first == i else ("revisit", first)), True)
        assert tuple(found[i])[1:] == want
    captures, files = archive(spark, tmp_path / "none", [])
    assert read(captures, files, tmp_path / "none") == {}


def test_revisits_of_a_damaged_response_are_not_intact(spark, tmp_path):
    captures, files = archive(spark, tmp_path, [(1, "a", "same"), (2, "b", "same"), (3, "c", "same"), (4, "d", "fine")])
    response = captures.where("page_id = 3").first()
    with open(tmp_path / "archive" / response.file, "r+b") as f:
        f.seek(response.offset + response.length // 2)
        f.write(b"\0\0\0\0")
    found = read(captures, files, tmp_path)
    assert {i: (r.intact, r.payload_bytes) for i, r in found.items()} == {1: (False, None), 2: (False, None), 3: (False, None), 4: (True, 4)}
