"""Find secrets in texts, and link the parts of credentials that come in pieces.

Three patterns are telling enough to report on their own: a value assigned to
a secret's name, a cloud access id, and a long hexadecimal string. Other parts
of a credential look harmless alone: an account name, a host, a random-looking
word. These weak candidates are reported only when a complementary part lies
near them in the same paragraph.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which findings with the same start are listed.
STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "endpoint", "value")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGN_LENGTH = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
ACCESS_LENGTH = 20
# Runs of 24 characters or more; the lookbehind keeps a run's start its start.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Names may follow an underscore, as in DB_USER=name.
IDENTIFIER = re.compile(
    r"""(?<![a-z0-9])(?:access_?key_?id|client_?id|account|user(?:_?name)?|login)"""
    r"""["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(
    r"""(?<![a-z0-9])(?:[a-z][a-z0-9+]{1,11}://|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[\w.:@-]{4,}""",
    re.IGNORECASE | re.ASCII)
# A random-looking word: 20 characters or more with a digit and both letter cases.
VALUE = re.compile(r"(?<![\w+/-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{20,}={0,2}", re.ASCII)

PARAGRAPH_END = re.compile(r"\n[ \t\r]*\n")
# Parts of one credential lie at most this many characters apart.
REACH = 200

Span = tuple[int, int]


def strong_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost non-overlapping matches per strong kind; short matches are dropped."""
    return {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH],
        "access": [m.span() for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH],
        "hex": [m.span() for m in HEX.finditer(text)],
    }


def weak_spans(text: str) -> dict[str, list[Span]]:
    """Candidates that mean something only together."""
    mixed = lambda s: any(c.isdigit() for c in s) and s.lower() != s and s.upper() != s
    return {
        "identifier": [m.span() for m in IDENTIFIER.finditer(text)],
        "endpoint": [m.span() for m in ENDPOINT.finditer(text)],
        "value": [m.span() for m in VALUE.finditer(text) if mixed(m[0])],
    }


def near(candidates: list[Span], others: list[Span], scope_ends: list[int]) -> list[Span]:
    """Interval join: the candidates whose reach, cut to their paragraph, meets
    one of ``others``. One binary search per candidate, never all pairs."""
    if not candidates or not others:
        return []
    others = sorted(others)
    starts = [start for start, _ in others]
    furthest = list(accumulate((end for _, end in others), max))
    kept = []
    for start, end in candidates:
        scope = bisect_right(scope_ends, start)
        low = max(start - REACH, scope_ends[scope - 1] if scope else 0)
        high = min(end + REACH, scope_ends[scope] if scope < len(scope_ends) else end + REACH)
        before = bisect_left(starts, high)
        if before and furthest[before - 1] > low:
            kept.append((start, end))
    return kept


def credential_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings, by start, then kind."""
    strong, weak = strong_spans(text), weak_spans(text)
    taken = sorted(s for spans in strong.values() for s in spans)
    for kind, spans in weak.items():
        # What a strong finding covers is not reported twice.
        inside = near_cover(spans, taken)
        weak[kind] = [s for s in spans if s not in inside]
    ends = [m.end() for m in PARAGRAPH_END.finditer(text)] if any(weak.values()) else []
    secrets = strong["assign"] + strong["hex"] + weak["value"]
    named = strong["access"] + weak["identifier"] + weak["endpoint"]
    found = dict(strong)
    found["identifier"] = near(weak["identifier"], secrets, ends)
    found["endpoint"] = near(weak["endpoint"], secrets, ends)
    found["value"] = near(weak["value"], named, ends)
    order = {kind: i for i, kind in enumerate(STRONG_KINDS + WEAK_KINDS)}
    return sorted(((k, s, e) for k, spans in found.items() for s, e in spans),
                  key=lambda f: (f[1], order[f[0]], f[2]))


def near_cover(spans: list[Span], covers: list[Span]) -> set[Span]:
    """The spans that share a character with one of the sorted ``covers``."""
    if not covers:
        return set()
    starts = [start for start, _ in covers]
    furthest = list(accumulate((end for _, end in covers), max))
    touched = lambda s: (i := bisect_left(starts, s[1])) > 0 and furthest[i - 1] > s[0]
    return {s for s in spans if touched(s)}


def _findings(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in credential_spans(t or "")]
                         for t in texts], dtype=object)


def find_credentials(docs: DataFrame, text: str = "text", findings: str = "findings") -> DataFrame:
    """Add ``findings``: (kind, start, end) in code points, end exclusive.

    A credential's parts never lie in different rows, so rows are scanned where
    they are read and nothing is shuffled. Null and empty texts have no
    findings. All rows, repeated ones included, and other columns stay; a
    column named like ``findings`` is replaced.
    """
    scan = F.pandas_udf(_findings, "array<struct<kind:string,start:int,end:int>>")
    return docs.withColumn(findings, scan(F.col(text)))
