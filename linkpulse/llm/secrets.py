"""Secret scanning with multipart credential linking.

Three kinds of secrets are certain on their own: assignments (``assign``),
access ids (``access``) and long hexadecimal strings (``hex``).  Weaker parts,
such as a user name, a random-looking string or a service address, mean little
alone.  They are reported only when complementary parts stand near each other
in one scope (text between blank lines): parts are intervals, and an interval
join finds for each one what lies around it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkpulse.llm.scan import scan_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts: an account name, a random-looking string, a service address.
NAME = re.compile(r"""\b(?:user(?:_?name)?|login|account(?:_?name)?|client_?id|key_?id)["']?\x20{0,4}[:=]\x20{0,4}["']?"""
                  r"([A-Za-z0-9_.@+-]{3,})", re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
ADDRESS = re.compile(r"""\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""")
SCOPE_BREAK = re.compile(r"\n[\x20\t\r]*\n")

KINDS = ("assign", "access", "hex", "name", "random", "address")
# What each kind stands for in a credential.
ROLES = {"access": "id", "name": "id", "assign": "secret", "hex": "secret", "random": "secret", "address": "endpoint"}
# Roles that must all stand near a weak part for it to be reported.
NEEDS = {"name": ("secret",), "random": ("id",), "address": ("id", "secret")}

Span = tuple[str, int, int]


def certain_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end) that count without any context."""
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
            + [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
            + [("hex", *m.span()) for m in HEX.finditer(text)])


def weak_parts(text: str, certain: list[Span]) -> list[Span]:
    """Spans that may be part of a credential and do not overlap a certain secret."""
    found = ([("name", *m.span()) for m in NAME.finditer(text)]
             + [("random", *m.span()) for m in RANDOM.finditer(text)
                if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])]
             + [("address", *m.span()) for m in ADDRESS.finditer(text)])
    if not found or not certain:
        return found
    taken = sorted((start, end) for _, start, end in certain)
    starts = [start for start, _ in taken]
    furthest, ends = 0, []
    for _, end in taken:
        furthest = max(furthest, end)
        ends.append(furthest)
    before = [bisect_left(starts, end) for _, _, end in found]
    return [span for span, i in zip(found, before) if i == 0 or ends[i - 1] <= span[1]]


def link_parts(text: str, certain: list[Span], weak: list[Span]) -> list[Span]:
    """The weak parts whose complements start in the same scope, the text between two blank lines."""
    if not weak:
        return []
    starts: dict[str, list[int]] = {"id": [], "secret": [], "endpoint": []}
    for kind, start, _ in certain + weak:
        starts[ROLES[kind]].append(start)
    for role in starts.values():
        role.sort()
    breaks = [m.start() for m in SCOPE_BREAK.finditer(text)]
    linked = []
    for kind, start, end in weak:
        scope = bisect_right(breaks, start)
        low, high = breaks[scope - 1] if scope else 0, breaks[scope] if scope < len(breaks) else len(text)
        if all(bisect_left(starts[role], low) < bisect_right(starts[role], high) for role in NEEDS[kind]):
            linked.append((kind, start, end))
    return linked


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in
                    sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document, one row per input row.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex`` of
    certain secrets, ``base_sha256`` (digest of their ``kind:start:end`` list),
    ``spans`` (certain and linked spans in the same notation) and
    ``n_linked``.  Positions are code points, ends exclusive.  Null and empty
    texts have no spans.
    """

    def find(text: str) -> tuple:
        certain = certain_secrets(text)
        linked = link_parts(text, certain, weak_parts(text, certain))
        count = [sum(kind == k for kind, _, _ in certain) for k in ("assign", "access", "hex")]
        return (*count, hashlib.sha256(_joined(certain).encode()).hexdigest(), _joined(certain + linked), len(linked))

    long, string = T.LongType(), T.StringType()
    return scan_texts(docs, id_col, text_col, find, [
        T.StructField("n_assign", long), T.StructField("n_access", long), T.StructField("n_hex", long),
        T.StructField("base_sha256", string), T.StructField("spans", string), T.StructField("n_linked", long)])
