"""Secret scans: find credentials by regular expressions, behind a trigram index.

From each rule's expression a Boolean query over three-byte sequences is derived that
every match must satisfy ("aki" and "kia" for an access key id). The trigrams that the
queries name are looked up in all texts of a batch at once, which gives a postings list
for each; the lists are intersected and joined as the query says, and only the texts left
are searched with the expression itself. A rule from which no trigram follows searches
every text. The index is an exact filter: it never changes what is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.words import LOWER, Texts, slices


@dataclass(frozen=True)
class SecretRule:
    """An expression and the fewest characters that ``group`` of a match must have to count."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


# Forms of common credentials.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)

MOST_CHOICES = 64  # alternatives that are spelled out when a query is derived

# A query is True (every text may match), a trigram code, or ("and" | "or", queries).
Query = bool | int | tuple


def find_secrets(
    docs: DataFrame,
    base: tuple[SecretRule, ...] = BASE_RULES,
    more: tuple[SecretRule, ...] = MORE_RULES,
) -> DataFrame:
    """All spans of every document: doc_id and ``found``, an array of (kind, start, end, base).

    Positions count code points, the end is exclusive; spans are ordered by start, then by the
    order of the rules. Matches of one rule never overlap. A null or empty text, or one without
    secrets, gives an empty array. Repeated rows each get their own result.
    """
    rules = [*base, *more]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [(rule, rule.compiled(), trigram_query(rule)) for rule in rules]
        for batch in batches:
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for texts in slices(batch.column(1)):
                _scan(texts, ready, len(base), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, found array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _scan(texts: Texts, ready: list, n_base: int, spans: list[list[dict]]) -> None:
    postings = build_postings(texts, {t for _, _, query in ready for t in _trigrams(query)})
    everything = np.arange(len(texts))
    strings: dict[int, str] = {}
    for order, (rule, pattern, query) in enumerate(ready):
        for i in _candidates(query, postings, everything).tolist():
            if i not in strings:
                strings[i] = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
            for match in pattern.finditer(strings[i]):
                if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                    span = {"kind": rule.kind, "start": match.start(), "end": match.end(), "base": order < n_base}
                    spans[texts.first_row + i].append(span)
    for i in strings:
        spans[texts.first_row + i].sort(key=lambda span: span["start"])  # stable: rules stay in order


def build_postings(texts: Texts, wanted: set[int]) -> dict[int, np.ndarray]:
    """For each wanted trigram, the ascending numbers of the texts that hold it, in any case."""
    if not wanted or len(texts.data) < 3:
        return {}
    data = LOWER[texts.data]
    listed = np.zeros(1 << 24, dtype=bool)
    listed[list(wanted)] = True
    codes = data[:-2].astype(np.int32) << 16
    codes |= data[1:-1].astype(np.int32) << 8
    codes |= data[2:]
    at = np.flatnonzero(listed[codes])
    owner = np.searchsorted(texts.offsets, at, side="right") - 1
    whole = at + 3 <= texts.offsets[owner + 1]
    pairs = np.unique(codes[at[whole]].astype(np.int64) << 32 | owner[whole])
    trigrams, first = np.unique(pairs >> 32, return_index=True)
    return dict(zip(trigrams.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:]), strict=False))


def _candidates(query: Query, postings: dict[int, np.ndarray], everything: np.ndarray) -> np.ndarray:
    if query is True:
        return everything
    if isinstance(query, int):
        return postings.get(query, everything[:0])
    kind, parts = query
    found = [_candidates(part, postings, everything) for part in parts]
    out = found[0]
    for other in found[1:]:
        out = np.intersect1d(out, other, assume_unique=True) if kind == "and" else np.union1d(out, other)
    return out


def _trigrams(query: Query) -> Iterator[int]:
    if isinstance(query, tuple):
        for part in query[1]:
            yield from _trigrams(part)
    elif query is not True:
        yield query


def trigram_query(rule: SecretRule) -> Query:
    """A query that the lower-cased text of every match satisfies."""
    return _both(_trigrams_of(run) for run in _literal_runs(_parser.parse(rule.pattern)))


def _both(parts) -> Query:
    parts = [part for part in dict.fromkeys(parts) if part is not True]
    return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _either(parts) -> Query:
    parts = list(dict.fromkeys(parts))
    if any(part is True for part in parts):
        return True
    return parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _trigrams_of(choices: frozenset[str]) -> Query:
    def one(text: str) -> Query:
        raw = text.lower().encode()
        return _both(raw[i] << 16 | raw[i + 1] << 8 | raw[i + 2] for i in range(len(raw) - 2))

    return _either(one(text) for text in sorted(choices))


def _literal_runs(parsed) -> Iterator[frozenset[str]]:
    """Sets of strings, one string of each set being part of every match.

    Neighbouring literals, alternatives and optional parts are joined while the set stays small.
    """
    run = frozenset([""])
    for choices in _pieces(parsed):
        if choices is not None and len(run) * len(choices) <= MOST_CHOICES:
            run = _joined(run, choices)
        else:
            yield run
            run = choices or frozenset([""])
    yield run


def _pieces(parsed) -> Iterator[frozenset[str] | None]:
    """For each part of an expression, in order, the strings that it can be; None: unknown."""
    for kind, value in parsed:
        if kind is op.LITERAL and value < 128:
            yield frozenset([chr(value).lower()])
        elif kind is op.SUBPATTERN:
            yield from _pieces(value[-1])
        elif kind is op.BRANCH:
            branches = [_whole(branch) for branch in value[1]]
            yield None if None in branches else frozenset().union(*branches)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            part = _whole(value[2])
            yield part | {""} if part is not None and value[0] == 0 else part
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL and v < 128 for k, v in value):
            yield frozenset(chr(v).lower() for _, v in value)
        else:
            yield None


def _whole(parsed) -> frozenset[str] | None:
    """The strings that an expression can be as a whole, if they are few and known."""
    out = frozenset([""])
    for choices in _pieces(parsed):
        if choices is None or len(out) * len(choices) > MOST_CHOICES:
            return None
        out = _joined(out, choices)
    return out


def _joined(heads: frozenset[str], tails: frozenset[str]) -> frozenset[str]:
    return frozenset(a + b for a in heads for b in tails)
