"""Secrets in texts, with weak parts of a credential reported only beside their counterparts.

Assignments, access ids and long hexadecimal strings are findings of their own. Random-looking
strings, account-like identifiers and service addresses are weak: each is common in clean text.
They are joined by interval inside a scope (a stretch of text without an empty line, at most
``REACH`` characters apart), and reported only where an identifier and a secret meet; an
address is reported with such a pair. Access ids also count as identifiers in this join, and
assignments and hexadecimal strings as secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame

from .spans import Span, scan_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "secret", "endpoint")
MIN_LENGTH = {"assign": 6, "access": 20, "hex": 24}
REACH = 300

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])[A-Z0-9]{16,24}(?![A-Za-z0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,88}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"[a-z][a-z0-9+.]{1,12}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?")


def base_findings(text: str) -> list[Span]:
    """The findings that need no counterpart, leftmost and without overlap within a kind."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_LENGTH["assign"]]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_LENGTH["access"]]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def _random_looking(part: str) -> bool:
    kinds = (any(c.isdigit() for c in part), any(c.isupper() for c in part), any(c.islower() for c in part))
    return all(kinds) and len(set(part)) >= 16


def near(left: list[Span], right: list[Span], breaks: list[int]) -> list[tuple[Span, Span]]:
    """For each left span the closest right span of its scope on either side, at most ``REACH`` away."""
    starts, pairs = [s[0] for s in right], []
    for span in left:
        at = bisect_left(starts, span[0])
        for other in right[max(0, at - 1):at + 1]:
            first, last = sorted((span, other))
            if last[0] - first[2] <= REACH and bisect_left(breaks, first[0]) == bisect_left(breaks, last[0]):
                pairs.append((span, other))
    return pairs


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of ``others``."""
    others = sorted(others)
    starts, reached = [o[0] for o in others], [-1, *accumulate((o[2] for o in others), max)]
    return [s for s in spans if reached[bisect_left(starts, s[2])] <= s[0]]


def linked_findings(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that complete each other, apart from those that base findings already cover."""
    # Each stretch of text is one part: an access id is no secret, and a secret no identifier.
    identifiers = [s for s in base if s[1] == "access"]
    secrets = apart([s for s in base if s[1] == "assign"], identifiers)
    secrets += apart([s for s in base if s[1] == "hex"], identifiers + secrets)
    weak = [(m.start(), "secret", m.end()) for m in SECRET.finditer(text) if _random_looking(m[0])]
    secrets = sorted(secrets + apart(weak, base))
    if not secrets:
        return []
    breaks = [m.start() for m in re.finditer(r"\n[ \t]*\n", text)]
    weak = [(m.start(), "identifier", m.end()) for m in IDENTIFIER.finditer(text)]
    identifiers = sorted(identifiers + apart(weak, secrets))
    pairs = near(identifiers, secrets, breaks) + [(i, s) for s, i in near(secrets, identifiers, breaks)]
    linked = {part for pair in pairs for part in pair}
    endpoints = [(m.start(), "endpoint", m.end()) for m in ENDPOINT.finditer(text)] if linked else []
    linked |= {endpoint for endpoint, _ in near(endpoints, sorted(s for _, s in pairs), breaks)}
    return apart(list(linked), base)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_assign, n_access, n_hex, base_sha256, spans`` for every row of ``docs``.

    Null texts are empty and have no findings; repeated rows are scanned like any other.
    """
    def scanner():
        def scan(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
            found = []
            for text in texts:
                base = base_findings(text)
                found.append((base, linked_findings(text, base)))
            return found
        return scan

    return scan_texts(docs, scanner, BASE_KINDS, KINDS, id_col, text_col)
