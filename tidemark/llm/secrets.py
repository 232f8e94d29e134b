"""Find credentials in text and link their parts.

Some secrets give themselves away: an assignment to ``password`` or ``token``, a
cloud access id, a long hexadecimal run. Others are only suspicious: a user name,
a random-looking word, an address. Those weak candidates are reported only where
the other parts of a credential stand near them in the same paragraph, which an
interval join over the sorted parts of the text decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

#: Kinds of spans in the order in which equal starts are listed. The first three are certain.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
CERTAIN = 3

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

IDENTIFIER = re.compile(
    r"""(?<![a-z])(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}""",
    re.IGNORECASE | re.ASCII)
IDENTIFIER_WORDS = ("user", "login", "account", "client", "access")
RANDOM = re.compile(
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,30}://[^\s\"'<>]+")
PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n")

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
CREDENTIAL = pa.struct([("identifier", SPAN), ("secret", SPAN), ("endpoint", SPAN), ("within", RANGE)])
SPAN_SQL = "struct<kind:string,start:bigint,end:bigint>"


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access ids and hexadecimal runs."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def meeting(parts: list[tuple[int, int, int]], low: int, high: int) -> tuple[int, int]:
    """Places, end exclusive, of the parts that meet [low, high). Parts are sorted and do not overlap."""
    first = bisect_left(parts, (low,))
    if first and parts[first - 1][2] > low:
        first -= 1
    return first, bisect_left(parts, (high,))


def nearest(parts: list[tuple[int, int, int]], low: int, high: int, at: int) -> tuple[int, int, int] | None:
    """The part closest to ``at`` of those that meet [low, high)."""
    first, last = meeting(parts, low, high)
    middle = min(max(bisect_left(parts, (at,)), first), last)
    near = parts[max(first, middle - 1):min(last, middle + 1)]
    return min(near, key=lambda part: abs(part[0] - at), default=None)


def disjoint(parts: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sorted parts without those that begin inside an earlier one."""
    out: list[tuple[int, int, int]] = []
    for part in sorted(parts):
        if not out or part[0] >= out[-1][2]:
            out.append(part)
    return out


def link_parts(text: str, certain: list[tuple[int, int, int]], reach: int) -> tuple[list, list]:
    """Weak spans that a complementary part supports, and the credentials that the parts form.

    A secret needs an identifier within ``reach`` characters in its paragraph, an
    identifier needs a secret, an endpoint needs both. A credential is an identifier,
    a secret, an endpoint and a range (low, high): the nearest parts, and where all
    others lie that belong with them. So the links grow with the parts, not their pairs.
    """
    lower = text.lower()
    identifiers = [part for part in certain if part[1] == 1]
    if any(word in lower for word in IDENTIFIER_WORDS):
        identifiers += [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    if not identifiers:
        return [], []
    taken = disjoint(certain)
    free = lambda start, end: nearest(taken, start, end, start) is None
    identifiers = disjoint(identifiers)
    secrets = disjoint([part for part in certain if part[1] != 1]
                       + [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if free(m.start(), m.end())])
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    breaks = [m.start() for m in PARAGRAPH_END.finditer(text)]
    weak, credentials = set(), []
    edges = [0] * (len(endpoints) + 1)  # how many more linked secrets reach an endpoint than the one before it

    def scope(part: tuple[int, int, int]) -> tuple[int, int]:
        after = bisect_left(breaks, part[0])
        low = breaks[after - 1] if after else 0
        high = breaks[after] if after < len(breaks) else len(text)
        return max(low, part[0] - reach), min(high, part[2] + reach)

    for secret in secrets:
        low, high = scope(secret)
        identifier = nearest(identifiers, low, high, secret[0])
        if identifier:
            endpoint = nearest(endpoints, low, high, secret[0])
            credentials.append((identifier, secret, endpoint, (low, high)))
            weak.update((identifier, secret))
            first, last = meeting(endpoints, low, high)
            if first < last:
                edges[first] += 1
                edges[last] -= 1
    for identifier in identifiers:
        if nearest(secrets, *scope(identifier), identifier[0]):
            weak.add(identifier)
    for endpoint, linked in zip(endpoints, accumulate(edges)):
        low, high = scope(endpoint)
        identifier, secret = (nearest(parts, low, high, endpoint[0]) for parts in (identifiers, secrets))
        if linked or (identifier and secret):
            weak.add(endpoint)
        if not linked and identifier and secret:  # they are near the endpoint, but not near each other
            credentials.append((identifier, secret, endpoint, (low, high)))
            weak.update((identifier, secret))
    return sorted(part for part in weak if part[1] >= CERTAIN), credentials


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 400) -> DataFrame:
    """Per row of ``docs``: ``key``, ``spans`` and ``credentials``.

    ``spans`` is a list of (kind, start, end) in code points, end exclusive, by
    start and then by the order of ``KINDS``. ``credentials`` links the parts that
    belong together: the nearest ones, and ``within`` which range all others lie. A null or empty text has neither. Rows are treated one by
    one, so repeated rows and null keys come out as they went in; other columns
    are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def as_span(part: tuple[int, int, int] | None) -> dict | None:
        return part and {"kind": KINDS[part[1]], "start": part[0], "end": part[2]}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, links = [], []
            for value in batch[1]:
                content = value.as_py() or ""
                certain = certain_spans(content)
                weak, credentials = link_parts(content, certain, reach)
                spans.append([as_span(part) for part in sorted(certain + weak)])
                links.append([dict(zip(("identifier", "secret", "endpoint"), map(as_span, parts))) | {"within": {"start": low, "end": high}}
                              for *parts, (low, high) in credentials])
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(spans, pa.list_(SPAN)), pa.array(links, pa.list_(CREDENTIAL))],
                [key, "spans", "credentials"])

    link = f"struct<identifier:{SPAN_SQL},secret:{SPAN_SQL},endpoint:{SPAN_SQL},within:struct<start:bigint,end:bigint>>"
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, spans array<{SPAN_SQL}>, credentials array<{link}>")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by certain kind, a digest of those spans, and all spans as text."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:CERTAIN]))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:CERTAIN]),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.size("credentials").cast("long").alias("n_credentials"))
