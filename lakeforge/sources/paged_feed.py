"""A paged record feed (OData-style ``{"value": [...]}`` pages) as a Spark data source.

Usage::

    register(spark)
    df = (spark.read.format("paged_feed")
          .option("url", "https://host/feed?$format=json&$skip={skip}&$top={top}")
          .option("pageSize", 10000).option("readers", 8)
          .schema("Categoria string, Data string, ...").load())

The number of pages is unknown in advance, so it is searched for before any reader
starts: pages 0, 1, 3, 7 and so on are asked for until one is empty, then the first
empty page is found by halving. That takes about twice as many requests as the page
count has binary digits. The pages before it are dealt out to the readers, which run on
executors; their number caps the load placed on the service.

Every record is returned exactly once. Whether the feed is consistent doesn't depend on the
readers either: every page but the last must be full, and pages after the first empty one, tried
at growing distances, must be empty too. Otherwise the read fails rather than
losing rows. A page that keeps failing raises after a bounded number of retries.

The URL may use ``{page}``, ``{skip}`` and ``{top}``. Besides ``http(s)``, a
local path or ``file://`` URL names one JSON file per page, or a folder holding that
file. This is how pages recorded from a service are replayed; like the service, the recording
must answer pages past the end, up to twice the number of pages, with empty ones.

This module imports nothing from the rest of the package, so executors can
run it from the pickled class alone.
"""

from __future__ import annotations

import glob
import json
import os
import time
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType


class FeedError(RuntimeError):
    """The feed could not be read completely and consistently."""


def fetch_page(url_template: str, page: int, size: int, retries: int = 3, backoff: float = 0.2) -> list:
    """The records of one page; retried with exponential backoff, then :class:`FeedError`."""
    url = url_template.format(page=page, skip=page * size, top=size)
    last = None
    for attempt in range(retries + 1):
        try:
            if url.startswith(("http://", "https://")):
                with urllib.request.urlopen(url, timeout=60) as resp:
                    body = json.load(resp)
            else:
                path = url[len("file://"):] if url.startswith("file://") else url
                if os.path.isdir(path):
                    (path,) = glob.glob(f"{path}/[!._]*")
                with open(path, encoding="utf-8") as f:
                    body = json.load(f)
            return list(body["value"])
        except Exception as e:  # any failure of the request or the payload is retried
            last = e
            if attempt < retries:
                time.sleep(backoff * (2 ** attempt))
    raise FeedError(f"page {page} failed after {retries + 1} attempts: {last!r}")


def _converter(data_type):
    if isinstance(data_type, (LongType, IntegerType)):
        return lambda v: None if v is None else int(v)
    if isinstance(data_type, DoubleType):
        return lambda v: None if v is None else float(v)
    if isinstance(data_type, StringType):
        return lambda v: None if v is None else str(v)
    return lambda v: v


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.url = options["url"]
        self.page_size = int(options.get("pageSize", 10000))
        self.readers = int(options.get("readers", 1))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 0.2))
        self.fields = [(f.name, _converter(f.dataType)) for f in schema.fields]

    def _page(self, page: int) -> list:
        return fetch_page(self.url, page, self.page_size, self.retries, self.backoff)

    def page_count(self) -> int:
        """The number of pages before the first empty one."""
        full, empty = -1, 0
        while self._page(empty):
            full, empty = empty, 2 * empty + 1
        while empty - full > 1:
            middle = (full + empty) // 2
            if self._page(middle):
                full = middle
            else:
                empty = middle
        ahead = 1
        while ahead <= empty:
            if self._page(empty + ahead):
                raise FeedError(f"page {empty} is empty but page {empty + ahead} is not")
            ahead *= 2
        return empty

    def partitions(self):
        count = self.page_count()
        return [InputPartition((first, count)) for first in range(max(1, min(self.readers, count)))]

    def read(self, partition):
        first, count = partition.value
        for page in range(first, count, self.readers):
            records = self._page(page)
            if len(records) > self.page_size:
                raise FeedError(f"page {page} holds {len(records)} records, more than the page size")
            if len(records) < self.page_size and page < count - 1:
                raise FeedError(f"page {page} is short but page {count - 1} is not empty")
            for r in records:
                yield tuple(conv(r.get(name)) for name, conv in self.fields)


class PagedFeedDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedFeedReader(self.options, schema)


def register(spark) -> None:
    """Make ``format("paged_feed")`` available in this session."""
    from pyspark import cloudpickle

    import lakeforge.sources.paged_feed as module

    cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(PagedFeedDataSource)


def read_paged_feed(spark, url: str, schema: str | StructType, page_size: int = 10000, readers: int = 4,
                    retries: int = 3):
    """The feed's records as a DataFrame with up to ``readers`` parallel partitions."""
    register(spark)
    return (
        spark.read.format("paged_feed").schema(schema)
        .option("url", url).option("pageSize", page_size).option("readers", readers).option("retries", retries)
        .load()
    )
