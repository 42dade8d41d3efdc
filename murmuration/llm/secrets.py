"""Finding credentials in whole texts with one automaton for all rules.

Every byte of a text is read once by a minimal deterministic automaton that knows
all rules and reports where a match ends.  Only there, a small automaton of that
rule reads backward to the match's first byte, and for secrets of many lines
another one reads on to their last.  The scan runs inside tasks over
Arrow batches and needs no shuffle; the automata are built once from the rules
and travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import text
from murmuration.llm.automaton import compile_patterns


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: leftmost, non-overlapping matches of ``pattern`` that also fit ``keep``.

    A match that doesn't fit ``keep`` is dropped but still consumes its text.
    Patterns end in an open repetition, so a match ends where its characters do.
    The secret also takes in the longest text before a match that fits ``before``
    and the longest behind it that fits one of ``after``.  Matches of one kind never overlap.
    """

    kind: str
    pattern: str
    keep: str
    either_case: bool = False
    before: str = ""
    after: tuple[str, ...] = ()


_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    SecretRule("assign", _ASSIGN + "+", _ASSIGN + "{12,}", either_case=True),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16,}"),
)

_KEY_MARK = r"[A-Z0-9\x20]*PRIVATE KEY(\x20BLOCK)?"
_KEY_TEXT = "[A-Za-z0-9+/=]"
# what stands between a key's lines, also when quoted, commented or written in a program
_KEY_GAP = r"""([\x20\t\r\n"'`>|#*,;]|\\[nrt])"""
_KEY_HEADER = r"((Proc-Type|DEK-Info):\x20?[^\x20\n]+[\x20\n]|(Version|Comment|Hash|Charset):[^\n]*\n)"
# A key goes on for as long as its lines are long, so prose between two marks stays.  The piece behind them may
# be a line that was cut, so it goes too, even if it is a word.  The same holds before a lone closing line.
_KEY_WITHOUT_END = (f"({_KEY_GAP}*{_KEY_HEADER})*{_KEY_GAP}*{_KEY_TEXT}{{16,}}"
                    f"({_KEY_GAP}+{_KEY_TEXT}{{16,}})*({_KEY_GAP}+{_KEY_TEXT}+)?")
# the closing line; a checksum may stand before it on a line of its own
_WHOLE_KEY = f"{_KEY_WITHOUT_END}({_KEY_GAP}+{_KEY_TEXT}+)?{_KEY_GAP}*-{{5,}}END[A-Z0-9\\x20]*-*"
_KEY_WITHOUT_BEGIN = f"(({_KEY_TEXT}+{_KEY_GAP}+)?({_KEY_TEXT}{{16,}}{_KEY_GAP}+)+({_KEY_TEXT}+{_KEY_GAP}+)?)?"

# published token formats of widely used services
RULES = BASE_RULES + (
    SecretRule("github", "gh[oprsu]_[A-Za-z0-9]+", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]{35,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", "[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("private_key", f"-----BEGIN {_KEY_MARK}-+", f"-----BEGIN {_KEY_MARK}-{{5,}}",
               after=(_WHOLE_KEY, _KEY_WITHOUT_END)),
    SecretRule("private_key", f"-----END {_KEY_MARK}-+", f"-----END {_KEY_MARK}-{{5,}}", before=_KEY_WITHOUT_BEGIN),
)

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


class SecretScanner:
    """The compiled rules; ``find`` returns ``(start byte, rule number, end byte)`` in text order."""

    def __init__(self, rules: tuple[SecretRule, ...]) -> None:
        self.rules = rules
        self.forward = compile_patterns([(r.pattern, r.either_case) for r in rules], anywhere=True)
        self.backward = [
            compile_patterns([(r.before + r.pattern, r.either_case), (r.before + r.keep, r.either_case)],
                             anywhere=False, backward=True)
            for r in rules
        ]
        self.onward = [[compile_patterns([(a, r.either_case)], anywhere=False) for a in r.after] for r in rules]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        machine = self.forward
        table, accepting, state = machine.table, machine.accepting, machine.start
        hits = []
        for at, column in enumerate(data.translate(machine.columns)):
            state = table[state + column]
            if state >= accepting:
                hits.append((at, state))
        if not hits:
            return []
        found = []
        free = dict.fromkeys((r.kind for r in self.rules), 0)  # the end of each kind's last match
        hits.append((-1, -1))
        for (at, state), (after, following) in zip(hits, hits[1:]):
            live = machine.accepts[following] if after == at + 1 else 0
            ended = machine.accepts[state] & ~live
            while ended:
                rule = (ended & -ended).bit_length() - 1
                ended &= ended - 1
                kind = self.rules[rule].kind
                start, kept = self._first_byte(rule, data, free[kind], at + 1)
                if start >= 0:
                    free[kind] = end = self._end(rule, data, at + 1) if kept else at + 1
                    if kept:
                        found.append((start, rule, end))
        return sorted(found)

    def _end(self, rule: int, data: bytes, end: int) -> int:
        """The end of the secret whose pattern matched up to ``end``."""
        last = end
        for machine in self.onward[rule]:
            table, columns, state = machine.table, machine.columns, machine.start
            for at in range(end, len(data)):
                state = table[state + columns[data[at]]]
                if state == machine.dead:
                    break
                if state >= machine.accepting:
                    last = max(last, at + 1)
        return last

    def _first_byte(self, rule: int, data: bytes, low: int, end: int) -> tuple[int, bool]:
        """The leftmost start, from ``low`` on, of a match that ends at ``end``, and whether to keep it."""
        machine = self.backward[rule]
        table, columns, state = machine.table, machine.columns, machine.start
        start, kept = -1, False
        for at in range(end - 1, low - 1, -1):
            state = table[state + columns[data[at]]]
            if state == machine.dead:
                break
            if state >= machine.accepting:
                start, kept = at, machine.accepts[state] & 2 > 0
        return start, kept


@lru_cache(maxsize=8)
def _scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``(id, secrets)``: one row per input row with its spans in code points, end exclusive.

    Spans are ordered by start, then by rule.  Null and empty texts have none, repeated
    rows are answered each, other columns are ignored, and an empty table stays empty.
    """
    scanner = _scanner(rules)
    kinds = [r.kind for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                spans = [_code_points(data[a:b], scanner) for a, b in zip(offsets[:-1], offsets[1:])]
                rows = [[{"kind": kinds[k], "start": s, "end": e} for s, k, e in found] for found in spans]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(rows, type=_ARROW_SPANS)], ["id", "secrets"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {id_type}, secrets {SPANS_TYPE}").withColumnRenamed("id", id_col)


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _code_points(raw: np.ndarray, scanner: SecretScanner) -> list[tuple[int, int, int]]:
    found = scanner.find(raw.tobytes())
    if found:
        inner = np.flatnonzero((raw & 0xC0) == 0x80)  # bytes that continue a character
        if len(inner):
            return [(s - int(np.searchsorted(inner, s)), k, e - int(np.searchsorted(inner, e))) for s, k, e in found]
    return found


def mask_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The same rows with every secret in ``text_col`` replaced by its kind in angle brackets.

    Overlapping secrets are replaced as one, named for the first.  Null texts stay null;
    every other column keeps its values.
    """
    scanner = _scanner(rules)
    marks = [f"<{r.kind}>".encode() for r in rules]
    position = docs.columns.index(text_col)

    def clean(raw: bytes) -> bytes:
        parts, at = [], 0
        for start, rule, end in scanner.find(raw):
            if start >= at:
                parts += [raw[at:start], marks[rule]]
            at = max(at, end)
        return b"".join([*parts, raw[at:]]) if parts else raw

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(position)
            for row, end, data, offsets in text.slices(column):
                part = batch.slice(row, end - row)
                out = [clean(data[a:b].tobytes()).decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
                null = part.column(position).is_null().to_numpy(zero_copy_only=False)
                yield part.set_column(position, batch.schema.names[position],
                                      pa.array(out, type=pa.string(), mask=null))

    return docs.mapInArrow(mask, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, a digest of those spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[_count_of(k).alias(f"n_{k}") for k in kinds],
        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"),
    )
