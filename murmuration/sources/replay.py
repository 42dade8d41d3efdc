"""Replay fetching of the feed as a Spark Python data source.

A replay of the interval [from, to) is cut into half-open UTC slices; each
slice is one input partition, fetched on an executor, so a long replay is
spread over the cluster instead of streaming through one receiver.  Every
attempt becomes a row shaped like the stored feed responses (``fetch_id``,
``stream_mode``, ``slice_from``, ``slice_to``, ``fetched_at``, ``http_status``,
``body``), so the same selection and decoding apply: per slice the first fully
decodable 2xx response counts.

Requests carry Basic authentication, ask for gzip and JSON, and use a one-hour
socket timeout (Python's client has one timeout for connecting and reading).
Status 429, 500 and 503, connection errors and answers that were cut off are
retried a bounded number of times with exponential back-off; the read ends when every slice has a success or has used its
attempts.  ``file://`` URLs work too, which is how the tests run it.

Usage::

    register(spark)
    spark.read.format("feed_replay")
        .option("url", "https://host/replay.json?fromDate={from}&toDate={to}")
        .option("from", "201611090000").option("to", "201611100000")
        .option("sliceMinutes", "10").option("user", u).option("password", p)
        .option("starts", "201611090000,201611090120")   # only these slices; default: all
        .option("run", "2")   # gives later fetches of a slice other fetch_ids
        .load()
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from murmuration.sources.feed import is_complete

# The reader runs in Python workers; ship this module with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIME_FORMAT = "%Y%m%d%H%M"
SLICE_MINUTES = "10"
READ_TIMEOUT_S = 3600
RETRY_STATUSES = (429, 500, 503)
SCHEMA = (
    "fetch_id BIGINT, stream_mode STRING, slice_from TIMESTAMP, slice_to TIMESTAMP, "
    "fetched_at TIMESTAMP, http_status INT, body BINARY"
)


def slices(start: dt.datetime, end: dt.datetime, minutes: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open slices [a, b) covering [start, end); the last one may be shorter."""
    out, step = [], dt.timedelta(minutes=minutes)
    a = start
    while a < end:
        b = min(a + step, end)
        out.append((a, b))
        a = b
    return out


def parse_time(text: str) -> dt.datetime:
    """A UTC ``yyyyMMddHHmm`` time, the feed's replay format."""
    return dt.datetime.strptime(text, TIME_FORMAT).replace(tzinfo=dt.timezone.utc)


def _open(url: str, headers: dict[str, str], timeout: float):
    """One request: (status, body bytes); HTTP errors return their status and no body."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read()
    except urllib.error.HTTPError as err:
        return err.code, None
    except urllib.error.URLError as err:
        # a missing file behind a file:// URL is a definite "not found"
        if isinstance(err.reason, FileNotFoundError):
            return 404, None
        raise
    except FileNotFoundError:
        return 404, None


def fetch_slice(url: str, headers: dict[str, str], attempts: int, backoff_s: float,
                opener: Callable = _open, sleep: Callable = time.sleep,
                clock: Callable = lambda: dt.datetime.now(dt.timezone.utc)) -> Iterator[tuple]:
    """Yield ``(attempt, fetched_at, status, body)`` until a whole 2xx answer or the attempts run out.

    Retries follow 429, 500, 503, connection errors and answers that were cut off; other
    statuses end the slice.
    """
    for attempt in range(attempts):
        try:
            status, body = opener(url, headers, READ_TIMEOUT_S)
        except (http.client.HTTPException, OSError):
            status, body = 0, None
        yield attempt, clock(), status, body
        cut_off = 200 <= status <= 299 and not is_complete(body)
        if status not in RETRY_STATUSES and status != 0 and not cut_off:
            return
        if attempt + 1 < attempts:
            sleep(backoff_s * (2 ** attempt))


class _Slice(InputPartition):
    def __init__(self, index: int, start: dt.datetime, end: dt.datetime):
        super().__init__(index)
        self.index, self.start, self.end = index, start, end


class _ReplayReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.start = parse_time(options["from"])
        self.end = parse_time(options["to"])
        self.minutes = int(options.get("sliceMinutes", SLICE_MINUTES))
        self.run = options.get("run", "")
        starts = options.get("starts")
        self.starts = None if starts is None else {parse_time(t) for t in starts.split(",")}
        self.attempts = int(options.get("attempts", "5"))
        self.backoff_s = float(options.get("backoffSeconds", "1"))
        self.headers = {"Accept": "application/json", "Accept-Encoding": "gzip"}
        if options.get("user") is not None:
            token = f"{options['user']}:{options.get('password', '')}".encode()
            self.headers["Authorization"] = "Basic " + base64.b64encode(token).decode()

    def partitions(self):
        return [_Slice(i, a, b) for i, (a, b) in enumerate(slices(self.start, self.end, self.minutes))
                if self.starts is None or a in self.starts]

    def read(self, partition: _Slice):
        url = self.url.replace("{from}", partition.start.strftime(TIME_FORMAT)).replace(
            "{to}", partition.end.strftime(TIME_FORMAT))
        for attempt, fetched_at, status, body in fetch_slice(url, self.headers, self.attempts, self.backoff_s):
            digest = hashlib.blake2b(f"{partition.start} {attempt} {self.run}".encode(), digest_size=8).digest()
            fetch_id = int.from_bytes(digest) >> 1
            yield (fetch_id, "replay", partition.start, partition.end, fetched_at, status, body)


class FeedReplaySource(DataSource):
    """``spark.read.format("feed_replay")``: replay fetches, one partition per time slice."""

    @classmethod
    def name(cls) -> str:
        return "feed_replay"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _ReplayReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("feed_replay")`` available in this session."""
    spark.dataSource.register(FeedReplaySource)
