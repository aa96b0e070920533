"""A plain, character-by-character URI reference parser used to check the column expressions.

It walks the text the way RFC 2396 parsers do (scheme, opaque or hierarchical
part, server-based or registry-based authority, path, query, fragment) and is
deliberately written without regular expressions so that it is independent
of the Spark implementation it checks.
"""

from __future__ import annotations

import string
import unicodedata

ALPHA = set(string.ascii_letters)
DIGIT = set(string.digits)
ALPHANUM = ALPHA | DIGIT
UNRESERVED = ALPHANUM | set("-_.!~*'()")
URIC = UNRESERVED | set(";/?:@&=+$,[]")
PATH = UNRESERVED | set(";/:@&=+$,")
USERINFO = UNRESERVED | set(";:&=+$,")
REG_NAME = UNRESERVED | set("$,;:@&=+")
SERVER = USERINFO | ALPHANUM | set("-.:@[]")
HEX = set(string.hexdigits)


class Bad(Exception):
    pass


def _other(c: str) -> bool:
    if ord(c) <= 128:
        return False
    cat = unicodedata.category(c)
    return cat not in ("Cc", "Zs", "Zl", "Zp")


def _chars_ok(text: str, allowed: set) -> bool:
    i = 0
    while i < len(text):
        c = text[i]
        if c == "%":
            if i + 2 < len(text) + 0 and text[i + 1] in HEX and text[i + 2] in HEX:
                i += 3
                continue
            return False
        if c in allowed or _other(c):
            i += 1
            continue
        return False
    return True


def _ipv4_end(a: str, p: int) -> int:
    """End of a dotted IPv4 address starting at p (followed by end or ':'), or -1."""
    m = p
    while m < len(a) and (a[m] in DIGIT or a[m] == "."):
        m += 1
    if m <= p:
        return -1
    parts = a[p:m].split(".")
    if len(parts) != 4 or any(x == "" or int(x) > 255 for x in parts):
        return -1
    if m < len(a) and a[m] != ":":
        return -1
    return m


def _hostname_end(a: str, p: int) -> int:
    start = p
    last_label = -1
    n = len(a)
    while p < n:
        q = p
        while q < n and a[q] in ALPHANUM:
            q += 1
        if q <= p:
            break
        last_label = p
        p = q
        while q < n and (a[q] in ALPHANUM or a[q] == "-"):
            q += 1
        if q > p:
            if a[q - 1] == "-":
                raise Bad("dash at label end")
            p = q
        if p < n and a[p] == ".":
            p += 1
        else:
            break
    if p < n and a[p] != ":":
        raise Bad("illegal character in host")
    if last_label < 0:
        raise Bad("no host")
    if last_label > start and a[last_label] not in ALPHA:
        raise Bad("last label must start with a letter")
    return p


def _server_host(a: str) -> str:
    p = 0
    at = a.find("@")
    if at >= 0:
        if not _chars_ok(a[:at], USERINFO):
            raise Bad("userinfo")
        p = at + 1
    if p < len(a) and a[p] == "[":
        q = a.find("]", p + 1)
        if q <= p + 1 or any(c not in HEX and c not in ":." for c in a[p + 1:q]):
            raise Bad("ipv6")
        host = a[p:q + 1]
        p = q + 1
    else:
        q = _ipv4_end(a, p)
        if q <= p:
            q = _hostname_end(a, p)
        host = a[p:q]
        p = q
    if p < len(a) and a[p] == ":":
        port = a[p + 1:]
        if any(c not in DIGIT for c in port):
            raise Bad("port")
        p = len(a)
    if p < len(a):
        raise Bad("trailing characters")
    return host


def _authority(a: str):
    server_chars = _chars_ok(a, SERVER)
    reg_chars = _chars_ok(a, REG_NAME)
    if server_chars:
        try:
            return True, _server_host(a)
        except Bad:
            pass
    if reg_chars:
        return True, None
    return False, None


def _hierarchical(t: str):
    host = None
    p = 0
    n = len(t)
    if t.startswith("//"):
        p = 2
        q = p
        while q < n and t[q] not in "/?#":
            q += 1
        if q > p:
            ok, host = _authority(t[p:q])
            if not ok:
                return False, None
            p = q
        elif q >= n:
            return False, None
    q = p
    while q < n and t[q] not in "?#":
        q += 1
    if not _chars_ok(t[p:q], PATH):
        return False, None
    p = q
    if p < n and t[p] == "?":
        q = t.find("#", p + 1)
        q = n if q < 0 else q
        if not _chars_ok(t[p + 1:q], URIC):
            return False, None
        p = q
    if p < n and t[p] == "#" and not _chars_ok(t[p + 1:], URIC):
        return False, None
    return True, host


def parse(text: str):
    """(parses, host, scheme) of a URI reference."""
    first = next((i for i, c in enumerate(text) if c in ":/?#"), None)
    if first is not None and text[first] == ":":
        scheme = text[:first]
        if not scheme or scheme[0] not in ALPHA or any(c not in ALPHANUM | set("+-.") for c in scheme[1:]):
            return False, None, None
        rest = text[first + 1:]
        if rest.startswith("/"):
            ok, host = _hierarchical(rest)
            return ok, host if ok else None, scheme
        hash_at = rest.find("#")
        ssp = rest if hash_at < 0 else rest[:hash_at]
        ok = ssp != "" and _chars_ok(ssp, URIC) and (hash_at < 0 or _chars_ok(rest[hash_at + 1:], URIC))
        return ok, None, scheme
    ok, host = _hierarchical(text)
    return ok, host if ok else None, None


def referrer_host(text):
    if text is None or text.strip(" \t\n\r\f\v\x1c\x1d\x1e\x1f") == "":
        return None
    ok, host, _ = parse(text)
    if ok and host is None:
        ok, host, _ = parse("http://" + text)
    if not ok or host is None:
        return None
    host = host.lower()
    return host[4:] if host.startswith("www.") else host
