"""The paged feed source against page files written by the test."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from lakeforge.sources import paged_feed
from lakeforge.sources.paged_feed import read_paged_feed

SCHEMA = "k bigint, v double, s string"


def write_pages(records: list[dict], size: int) -> str:
    """Page files as a service would serve them: pages past the end are empty."""
    folder = tempfile.mkdtemp(prefix="feed-")
    pages = [records[i:i + size] for i in range(0, len(records), size)]
    pages += [[] for _ in range(len(pages) + 2)]
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page-{i}.json"), "w") as f:
            json.dump({"value": page}, f)
    return os.path.join(folder, "page-{page}.json")


def made_up(n: int) -> list[dict]:
    # Made-up records; one repeats another and one lacks a field.
    recs = [{"k": i, "v": i * 1.5, "s": f"r{i}"} for i in range(n)]
    if n >= 2:
        recs[1] = dict(recs[0])
    if n >= 3:
        del recs[2]["s"]
    return recs


@pytest.mark.parametrize("n", [0, 4, 5, 23])
@pytest.mark.parametrize("readers", [1, 2, 3, 7])
def test_every_record_once_at_any_reader_count(spark, n, readers):
    recs = made_up(n)
    url = write_pages(recs, 2)
    got = Counter(map(tuple, read_paged_feed(spark, url, SCHEMA, page_size=2, readers=readers).collect()))
    want = Counter((r["k"], float(r["v"]), r.get("s")) for r in recs)
    assert got == want


def test_failing_page_raises_after_retries(spark):
    url = write_pages(made_up(6), 2)
    os.remove(url.format(page=1))
    with pytest.raises(Exception, match="failed after 2 attempts"):
        read_paged_feed(spark, url, SCHEMA, page_size=2, readers=2, retries=1).collect()


# Sizes of made-up pages that a page size of 2 makes inconsistent, and what is wrong with them.
BROKEN = [([2, 1, 0, 2], "page 1 is short|page 2 is short"), ([2, 2, 1, 2], "page 2 is short"), ([2, 0, 2], "page 1 is empty but"),
          ([2, 2, 2, 0, 2, 2, 2, 2], "page 3 is empty but"), ([2, 3], "page 1 holds 3"), ([1, 2], "page 0 is short")]


@pytest.mark.parametrize("readers", [1, 2, 3, 9])
def test_inconsistent_feeds_fail_at_any_reader_count(spark, readers):
    for sizes, message in BROKEN:
        url = write_pages([], 2)
        for page in range(2 * len(sizes) + 2):
            with open(url.format(page=page), "w") as f:
                json.dump({"value": made_up(sizes[page] if page < len(sizes) else 0)}, f)
        with pytest.raises(Exception, match=message):
            read_paged_feed(spark, url, SCHEMA, page_size=2, readers=readers).collect()


@pytest.mark.parametrize("pages", [0, 1, 2, 3, 4, 7, 8, 9, 100, 1000])
def test_few_requests_find_the_end(monkeypatch, pages):
    asked = []
    monkeypatch.setattr(paged_feed, "fetch_page", lambda url, page, *rest: asked.append(page) or [1] * (page < pages))
    reader = paged_feed.PagedFeedReader({"url": "x"}, StructType([]))
    assert reader.page_count() == pages
    assert len(asked) <= 3 * pages.bit_length() + 1 and max(asked) <= max(2 * pages, 0)
