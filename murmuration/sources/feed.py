"""Decoding of feed responses: gzip bodies of UTF-8, line-delimited JSON.

Spark has no gzip function for binary columns, so decompression runs in
``mapInPandas`` on the executors, a piece of one response at a time; everything around it
(choosing responses, filtering lines, publishing) is DataFrame work.  A body is
usable only when it is one complete gzip stream of valid UTF-8; a cut-off
response yields no lines at all rather than a silently shortened slice.
"""

from __future__ import annotations

import codecs
import re
import sys
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decoding functions run in Python workers; shipping this module with the
# job lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# a line ends at LF, CRLF or a lone CR
_LINE_END = re.compile(r"\r\n|\r|\n")
INFLATED_AT_ONCE = 1 << 20  # bytes


class Undecodable(ValueError):
    """A body that is not one complete gzip stream of valid UTF-8."""


def _text_of(body: bytes) -> Iterator[str]:
    """The inflated text piece by piece; raises :class:`Undecodable` where it breaks off."""
    inflater, decoder = zlib.decompressobj(16 + zlib.MAX_WBITS), codecs.getincrementaldecoder("utf-8")()
    rest = memoryview(body)
    try:
        while not inflater.eof:
            # what doesn't fit into a piece stays compressed
            piece = inflater.decompress(rest[:INFLATED_AT_ONCE], INFLATED_AT_ONCE)
            taken = min(len(rest), INFLATED_AT_ONCE) - len(inflater.unconsumed_tail) - len(inflater.unused_data)
            if not taken and not piece and not inflater.eof:
                raise Undecodable("cut off")
            rest = rest[taken:]
            yield decoder.decode(piece)
        yield decoder.decode(b"", final=True)
    except (zlib.error, UnicodeDecodeError) as error:
        raise Undecodable(str(error)) from error
    if len(rest):
        raise Undecodable("more data follows the stream")


def line_batches(body: bytes) -> Iterator[list[str]]:
    """The lines of a gzip body, some at a time, so that no more than these is in memory.

    A terminator at the very end starts no further line; an empty body has no lines; empty and
    white-space-only lines are kept.  Raises :class:`Undecodable`, perhaps after some lines.
    """
    held: list[str] = []  # the unfinished line
    for text in _text_of(body):
        if held and held[-1].endswith("\r"):  # may be half of a CRLF
            text = "\r" + text
            held[-1] = held[-1][:-1]
        after_cr = text.endswith("\r")
        lines = _LINE_END.split(text[:-1] if after_cr else text)
        if len(lines) > 1:
            yield ["".join(held) + lines[0], *lines[1:-1]]
            held = []
        held.append(lines[-1] + "\r" * after_cr)
    last = "".join(held)
    if last:
        yield [last.removesuffix("\r")]


def is_complete(body: bytes | None) -> bool:
    """Whether a body is there and fully decodable."""
    try:
        return body is not None and all(True for _ in _text_of(body))
    except Undecodable:
        return False


STATUS_SCHEMA = "fetch_id long, decodable boolean, lines long, nonempty_lines long"
LINES_SCHEMA = "fetch_id long, line_no long, value string"


def _status(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for fid, body in zip(b["fetch_id"], b["body"]):
            lines = nonempty = 0
            try:
                for some in line_batches(body):
                    lines += len(some)
                    nonempty += sum(1 for x in some if x != "")
                rows.append((fid, True, lines, nonempty))
            except Undecodable:
                rows.append((fid, False, 0, 0))
        yield pd.DataFrame(rows, columns=["fetch_id", "decodable", "lines", "nonempty_lines"])


def _lines(checked: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for fid, body in zip(b["fetch_id"], b["body"]):
                if not checked and not is_complete(body):
                    continue  # inflated twice, so that no line of a broken response gets out
                number = 1
                for some in line_batches(body):
                    yield pd.DataFrame({
                        "fetch_id": [fid] * len(some),
                        "line_no": range(number, number + len(some)),
                        "value": some,
                    })
                    number += len(some)

    return run


def successful(feed: DataFrame) -> DataFrame:
    """Responses with a 2xx status and a body."""
    return feed.where(F.col("http_status").between(200, 299) & F.col("body").isNotNull())


def fetch_status(feed: DataFrame) -> DataFrame:
    """Per successful response: whether it decodes completely, and its line counts."""
    return successful(feed).select("fetch_id", "body").mapInPandas(_status, STATUS_SCHEMA)


def lines_of(feed: DataFrame, checked: bool = False) -> DataFrame:
    """One row per line of every successful, fully decodable response; ``checked`` if all are known to be so."""
    return successful(feed).select("fetch_id", "body").mapInPandas(_lines(checked), LINES_SCHEMA)
