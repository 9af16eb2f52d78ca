"""A paged search API as a Spark data source.

Each (query, run day) is one input partition covering [day 09:00, next day
09:00) UTC; its task requests the first page and follows ``meta.next_token``
until it is absent, emitting one bronze row per page.  Cursor chains are
sequential, so parallelism comes from the windows.  Retried tasks repeat their
requests; the rows should be landed raw (``plans.social.land_bronze``) before
any parsing.

Transports (option ``transport``):

* ``file``: pages stored as ``<root>/<query>/<yyyy-mm-dd>/<token>.json``, the
  first page under the token ``_first`` (used for replays and tests);
* ``http``: ``GET <url>?query=..&start_time=..&end_time=..[&next_token=..]``
  with the wanted fields and an optional bearer token, returning the page as JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sluice.session import ship_package
from sluice.sources.pages import BRONZE

FIRST_TOKEN = "_first"
# What a request asks for: the fields of the bronze schema. Without them an API sends only ids and texts.
WANTED_FIELDS = {
    "tweet.fields": "author_id,conversation_id,created_at,id,in_reply_to_user_id,public_metrics,text",
    "expansions": "author_id",
    "user.fields": "id,name,username,created_at",
}
# A query and day with the parameters and the answer of one of its requests.
ANSWERS = ("extract_date date, query string, request_no int, tweet_fields string, expansions string, user_fields string, "
           "start_time string, end_time string, next_token string, page string")


class SearchWindow(InputPartition):
    def __init__(self, query: str, day: str, start: str, end: str):
        self.query, self.day, self.start, self.end = query, day, start, end


def _file_get(root: str):
    def get(window: SearchWindow, token: str | None) -> dict:
        name = urllib.parse.quote(window.query, safe="")
        with open(f"{root}/{name}/{window.day}/{token or FIRST_TOKEN}.json", encoding="utf-8") as fh:
            return json.load(fh)
    return get


def http_search(url: str, bearer: str | None = None, timeout: float = 30.0) -> Callable[[dict], dict]:
    """A function that sends a request with given parameters to a search service and returns the page."""
    def search(params: dict) -> dict:
        headers = {"Authorization": f"Bearer {bearer}"} if bearer else {}
        request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.loads(response.read().decode("utf-8"))
    return search


def parameters(window: SearchWindow, token: str | None) -> dict:
    """What a request for a page of ``window`` asks for; the first one has no token."""
    asked = {"query": window.query, "start_time": window.start, "end_time": window.end, **WANTED_FIELDS}
    return asked | {"next_token": token} if token else asked


def _http_get(url: str, bearer: str | None, timeout: float):
    search = http_search(url, bearer, timeout)
    return lambda window, token: search(parameters(window, token))


def day_window(query: str, day: dt.date, hour: int = 9) -> SearchWindow:
    """The run day of ``query``: from ``hour`` o'clock UTC to the same time on the next day."""
    start = dt.datetime.combine(day, dt.time(hour))
    bounds = [(start + dt.timedelta(days=d)).strftime("%Y-%m-%dT%H:%M:%S.00Z") for d in (0, 1)]
    return SearchWindow(query, day.isoformat(), *bounds)


def follow(get: Callable[[SearchWindow, str | None], dict], window: SearchWindow) -> Iterator[tuple[int, str | None, dict]]:
    """Number, token and page of each request for ``window``, until a page names no next one.

    A token that comes again would never end, so it is an error, as is a page that can't be had.
    """
    token, number, seen = None, 1, set()
    while True:
        page = get(window, token)
        yield number, token, page
        token = (page.get("meta") or {}).get("next_token")
        if not token:
            return
        if token in seen:
            raise ValueError(f"page {number} of {window.query!r} on {window.day} repeats the token {token!r}")
        seen.add(token)
        number += 1


def _post(p: dict | None):
    if p is None:
        return None
    m = p.get("public_metrics")
    metrics = None if m is None else tuple(m.get(k) for k in ("like_count", "quote_count", "reply_count",
                                                            "retweet_count"))
    return (p.get("author_id"), p.get("conversation_id"), p.get("created_at"), p.get("id"),
            p.get("in_reply_to_user_id"), metrics, p.get("text"))


def _page_row(window: SearchWindow, page_no: int, page: dict) -> tuple:
    data = page.get("data")
    users = (page.get("includes") or {}).get("users") if page.get("includes") is not None else None
    includes = None if page.get("includes") is None else (
        None if users is None else [(u.get("created_at"), u.get("id"), u.get("name"), u.get("username"))
                                    for u in users],)
    meta = page.get("meta")
    return (window.day, window.query, page_no, None if data is None else [_post(p) for p in data], includes,
            None if meta is None else (meta.get("next_token"),))


class PagedSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        o = self.options
        first, last = dt.date.fromisoformat(o["start"]), dt.date.fromisoformat(o["end"])
        hour = int(o.get("window_start_hour", "9"))
        out = []
        for q in o["query"].split("\n"):
            day = first
            while day <= last:
                out.append(day_window(q, day, hour))
                day += dt.timedelta(days=1)
        return out

    def read(self, partition: SearchWindow):
        o = self.options
        if o.get("transport", "file") == "file":
            get = _file_get(o["root"])
        else:
            get = _http_get(o["url"], o.get("bearer_token"), float(o.get("timeout", "30")))
        began = False
        try:
            for page_no, _token, page in follow(get, partition):
                began = True
                yield _page_row(partition, page_no, page)
        except FileNotFoundError:
            # A day without a first page has no results; a page that a token names must be there.
            if began:
                raise


class PagedSearchDataSource(DataSource):
    """``spark.read.format("paged_search")`` with options query, start, end and a transport."""

    @classmethod
    def name(cls) -> str:
        return "paged_search"

    def schema(self):
        return BRONZE

    def reader(self, schema):
        return PagedSearchReader(self.options)


def read_search_pages(spark: SparkSession, query: str, start: str, end: str, **options):
    """Bronze rows for every page of ``query`` in each daily window from ``start`` to ``end``."""
    ship_package(spark)
    spark.dataSource.register(PagedSearchDataSource)
    reader = spark.read.format("paged_search").option("query", query).option("start", start).option("end", end)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def search_answers(windows: DataFrame, connect: Callable[[dict], Callable[[dict], dict]], hour: int = 9) -> DataFrame:
    """One row per request for each (extract_date, query) of ``windows``: its parameters and the page as JSON text.

    ``connect`` gets a row of ``windows`` (which may hold more columns, such as an address) and returns the function
    that sends requests, for example ``lambda row: http_search(url)``. A window is followed within one task, since
    each request needs the token of the one before. Reading the result sends the requests, so store it first.
    """
    ship_package(windows.sparkSession)
    fields = [("extract_date", pa.date32()), ("query", pa.string()), ("request_no", pa.int32())]
    schema = pa.schema(fields + [(n.split()[0], pa.string()) for n in ANSWERS.split(", ")[3:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                search = connect(row)
                window = day_window(row["query"], row["extract_date"], hour)
                for number, token, page in follow(lambda w, t: search(parameters(w, t)), window):
                    sent = parameters(window, token)
                    yield pa.RecordBatch.from_pylist([{
                        "extract_date": row["extract_date"], "query": row["query"], "request_no": number,
                        "tweet_fields": sent["tweet.fields"], "expansions": sent["expansions"], "user_fields": sent["user.fields"],
                        "start_time": sent["start_time"], "end_time": sent["end_time"], "next_token": token,
                        "page": json.dumps(page, ensure_ascii=False)}], schema=schema)

    return windows.withColumn("extract_date", F.to_date("extract_date")).mapInArrow(run, ANSWERS)
