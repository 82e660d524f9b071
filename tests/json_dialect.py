"""A small reader of the producers' lenient JSON, used as an independent test oracle.

It accepts single-quoted strings and unquoted keys, and nothing else beyond
JSON. It returns Python values; ``loads_exact`` raises on anything that is
not exactly one value.
"""

from __future__ import annotations

import re

_WS = " \t\r\n"
_NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
_IDENT = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")
_ESC = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


class Number(str):
    """A JSON number kept as its text."""


class _Reader:
    def __init__(self, s: str):
        self.s, self.i = s, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        for word, v in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return v
        m = _NUMBER.match(self.s, self.i)
        if m and m.end() > self.i:
            self.i = m.end()
            return Number(m.group(0))
        raise ValueError(f"unexpected {c!r} at {self.i}")

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise ValueError("unterminated string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out).encode("utf-16", "surrogatepass").decode("utf-16")
            if c == "\\":
                e = self.s[self.i + 1: self.i + 2]
                if e == "u":
                    out.append(chr(int(self.s[self.i + 2: self.i + 6], 16)))
                    self.i += 6
                    continue
                if e not in _ESC:
                    raise ValueError("bad escape")
                out.append(_ESC[e])
                self.i += 2
                continue
            if ord(c) < 0x20:
                raise ValueError("control character in string")
            out.append(c)
            self.i += 1

    def key(self):
        self.ws()
        if self.peek() in "\"'":
            return self.string()
        m = _IDENT.match(self.s, self.i)
        if not m:
            raise ValueError("bad key")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return out
        while True:
            k = self.key()
            self.ws()
            if self.peek() != ":":
                raise ValueError("expected :")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise ValueError("expected , or }")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise ValueError("expected , or ]")


def loads_exact(s: str):
    r = _Reader(s)
    v = r.value()
    r.ws()
    if r.i != len(s):
        raise ValueError("text after the value")
    return v


_UUID = re.compile(r"[0-9A-Fa-f]{1,8}-[0-9A-Fa-f]{1,4}-[0-9A-Fa-f]{1,4}-[0-9A-Fa-f]{1,4}-[0-9A-Fa-f]{1,12}")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def decode_message(line, extra=()):
    """(id, name, location, *extra) for a valid message line, else None."""
    if line is None:
        return None
    try:
        obj = loads_exact(line)
    except (ValueError, IndexError):
        return None
    if not isinstance(obj, dict):
        return None
    fields = [obj.get(k) for k in ("id", "name", "location")]
    if any(isinstance(v, (dict, list)) for v in fields):
        return None
    raw_id = _text(fields[0])
    if raw_id is not None:
        if not _UUID.fullmatch(raw_id):
            return None
        widths = (8, 4, 4, 4, 12)
        raw_id = "-".join(p.rjust(w, "0") for p, w in zip(raw_id.split("-"), widths)).lower()
    out = [raw_id, _text(fields[1]), _text(fields[2])]
    for k in extra:
        v = obj.get(k)
        out.append(v if isinstance(v, str) and not isinstance(v, Number) else None)
    return tuple(out)
