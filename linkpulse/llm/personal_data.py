"""Finding personal data, also where it is disguised.

E-mail addresses, IP addresses, payment cards and phone numbers are found in
the text as it stands.  Then transducers undo common disguises: look-alike
letters and digits, spelled-out digits, and "at" and "dot" in place of their
signs.  The same detectors run over the rewritten text, and what they find is
mapped back to the source characters, so masking can work on the original.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkpulse.llm.scan import scan_texts

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
# A match never starts inside a run of digits, so the look-behind only saves time.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, in pairs.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορν",
                       "abekmhopctyxijsdqwABEKMHOPCTYXIJSABEZHIKMNOPTYXaopv"))
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
OTHER_DIGITS = {chr(zero + d): str(d) for zero in (0x0660, 0x06F0, 0x0966) for d in range(10)}
PLAIN = str.maketrans(LOOK_ALIKES | FULL_WIDTH | OTHER_DIGITS)
DISGUISED = re.compile("[" + "".join(map(chr, PLAIN)) + "]")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + "|[0-9]{1,4})"
SPELLED = re.compile(rf"(?<![A-Za-z0-9]){_DIGIT}(?:[\s,-]{{1,3}}{_DIGIT}){{6,}}(?![A-Za-z0-9])", re.IGNORECASE)
SPELLED_HINT = re.compile(r"\b(?:zero|one|two|three|four|five|six|seven|eight|nine)[\s,-]", re.IGNORECASE)
BRACKETED = re.compile(r"\s{0,3}[\[({<]\s{0,3}(at|dot|@|\.)\s{0,3}[\])}>]\s{0,3}", re.IGNORECASE)
SPOKEN_DOT = re.compile(r"(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])", re.IGNORECASE)
# "Look at example.com" names no address, so a spoken "at" needs a disguised dot in the domain after it.
SPOKEN_AT = re.compile(r"(?<=[A-Za-z0-9._%+-])\s+at\s+(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*"
                       r"(?:\s+dot\s+|\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3})[A-Za-z0-9])", re.IGNORECASE)
SIGNS = {"at": "@", "dot": "."}

Span = tuple[str, int, int]


def _emails(text: str) -> list[Span]:
    """Addresses, found from their @ outwards, which takes linear time on any text."""
    found, last = [], 0  # last: where the name before the next @ may begin
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        if domain:
            before = text[last:at][::-1]
            stop = LOCAL_END.search(before)
            start = at - (stop.start() if stop else len(before))
            if start < at:
                found.append(("email", start, domain.end()))
                at = domain.end() - 1
        last = at + 1
        at = text.find("@", last)
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers (kind, start, end) in the text as it stands."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def rewrites(text: str) -> list[tuple[int, int, str]]:
    """What the transducers replace: (start, end, new text), in order and without overlap."""
    edits = []
    if SPELLED_HINT.search(text):
        for m in SPELLED.finditer(text):
            parts = re.findall(r"[A-Za-z]+|[0-9]+", m[0])
            edits.append((*m.span(), "".join(DIGIT_WORDS.get(p.lower(), p) for p in parts)))
    signs = [(*m.span(), SIGNS.get(m[1].lower(), m[1])) for m in BRACKETED.finditer(text)]
    if "dot" in text.lower():
        signs += [(*m.span(), ".") for m in SPOKEN_DOT.finditer(text)]
    if any(new == "." for _, _, new in signs):
        signs += [(*m.span(), "@") for m in SPOKEN_AT.finditer(text)]
    edits += signs
    kept: list[tuple[int, int, str]] = []
    for edit in sorted(edits):
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


def disguised_identifiers(text: str) -> list[Span]:
    """Identifiers that show only after undoing disguises, at their places in the source text."""
    plain = text.translate(PLAIN) if DISGUISED.search(text) else text
    edits = rewrites(plain)
    if not edits and plain is text:
        return []
    pieces, places, last, at = [], [(0, 0, 0)], 0, 0  # places: (in the new text, in the source, source length if new)
    for start, end, new in edits:
        pieces += [plain[last:start], new]
        at += start - last
        places += [(at, start, end - start), (at + len(new), end, 0)]
        at, last = at + len(new), end
    pieces.append(plain[last:])
    news = [p[0] for p in places]

    def source(position: int, end: bool) -> int:
        """Where the character at ``position`` of the new text begins or ends in the source text."""
        new, old, replaced = places[bisect_right(news, position) - 1]
        return old + (replaced * end if replaced else position - new + end)

    return [(kind, source(start, False), source(end - 1, True)) for kind, start, end in
            plain_identifiers("".join(pieces))]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in
                    sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def identifiers(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and the disguised ones that no plain one of their kind covers."""
    plain = plain_identifiers(text)
    hidden = disguised_identifiers(text)
    if hidden:
        seen = set(plain)
        hidden = [h for h in hidden if h not in seen]
        hidden = [h for h in hidden if not any(k == h[0] and s <= h[1] and h[2] <= e for k, s, e in plain)]
    return plain, hidden


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document, one row per input row.

    Returns ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` of plain identifiers, ``base_sha256`` (digest of their
    ``kind:start:end`` list), ``spans`` (plain and disguised ones in the same
    notation) and ``n_disguised``.  Positions are code points of the source
    text, ends exclusive.  Null and empty texts have no spans.
    """

    def find(text: str) -> tuple:
        plain, hidden = identifiers(text)
        counts = [sum(kind == k for kind, _, _ in plain) for k in KINDS]
        return (*counts, hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(plain + hidden), len(hidden))

    long, string = T.LongType(), T.StringType()
    return scan_texts(docs, id_col, text_col, find, [
        *[T.StructField(f"n_{kind}", long) for kind in KINDS], T.StructField("base_sha256", string),
        T.StructField("spans", string), T.StructField("n_disguised", long)])
