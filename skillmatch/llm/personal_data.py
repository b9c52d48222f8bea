"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

Addresses, IPs, card and phone numbers of regular form are found by pattern. A linear-chain
conditional random field, trained here on a small labelled table, labels every word of the text
from its shape and its neighbours' shapes; runs of labelled words that no pattern covered are
added as findings.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .spans import Span, scan_texts
from .texts import text_chunks, word_spans

KINDS = ("email", "ip", "card", "phone")
# An address is a name of these characters, an @ and a domain. Names and numbers are only tried from their
# first character on, so long runs take time in proportion to their length.
NAME = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Labels of the random field; the first means "no personal data".
LABELS = ("none", "phone", "card")
# Training sentences, all made up. {phone:...} and {card:...} mark personal data.
LABELLED = (
    "Call {phone:(555) 010-4477} before noon", "My number is {phone:555-010-9921} at home", "Tel {phone:0555 010 334}",
    "fax: {phone:(020) 7946 0991} or write", "Mobile {phone:07700 900 461} evenings only", "ring {phone:555.010.8834} now",
    "reach us at {phone:555-010-2210}, ask for Kim", "phone {phone:(555) 010 7788}.", "Contact: {phone:030 5550 1234}",
    "card {card:4000.0012.3456.7899} expires soon", "paid with {card:4000/0056/1122/3344} today", "Visa {card:5100.0000.1111.2222}",
    "charge {card:3700.0012.3456.0001}, thanks", "In 2024 we sold 1200 units for 35.50 each", "Version 2.0 was released on 2024-01-15",
    "See section 3.2.1 and figure 14", "The years 1998-2004 were good", "room 404, floor 3, building 12", "ISO 9001 and RFC 2616 apply",
    "between 10 and 20 percent of 5,000,000 people", "order 123456789 shipped", "Prices: 100 200 300 400", "12/05/2023 at 10:30",
    "pages 100-200 of volume 7", "latitude 51.5072 longitude 0.1276", "It was the best of times", "scores 21-14 and 7-0 in 2019",
    "ISBN 978-0-00-000000-2 second edition", "The quick (brown) fox, she said, jumped", "a total of 1.234.567 in 2021",
    "Licensed under the Apache License, Version 2.0.", "No numbers here at all", "id 20240115103000 of the log", "+++ --- ***",
)

DIGIT, LETTER, UPPER, HYPHEN, DOT, PAREN, SLASH, OTHER = (1 << k for k in range(8))
FLAGS = np.full(256, OTHER, np.uint8)
FLAGS[48:58], FLAGS[97:123], FLAGS[65:91], FLAGS[128:] = DIGIT, LETTER, LETTER | UPPER, LETTER
FLAGS[[9, 10, 11, 12, 13, 32, 44, 58, 59]] = 0
FLAGS[45], FLAGS[46], FLAGS[[40, 41]], FLAGS[47] = HYPHEN, DOT, PAREN, SLASH
DIGIT_STEPS = np.array([1, 2, 3, 4, 5, 7, 8, 10, 11, 12, 15, 17])
SHAPES = 256 * (len(DIGIT_STEPS) + 1)
OUTSIDE = SHAPES  # the shape of the place before the first and after the last word


def word_shapes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A code per word: which kinds of characters it has, and how many digits."""
    if not len(starts):
        return np.zeros(0, np.int64)
    flags = np.bitwise_or.reduceat(FLAGS[data], starts)
    digits = np.add.reduceat((FLAGS[data] == DIGIT), starts, dtype=np.int64)
    return flags.astype(np.int64) * (len(DIGIT_STEPS) + 1) + np.searchsorted(DIGIT_STEPS, digits, "right")


def _shape_features() -> np.ndarray:
    shapes = np.arange(SHAPES)
    flags, digits = shapes // (len(DIGIT_STEPS) + 1), shapes % (len(DIGIT_STEPS) + 1)
    bits = (flags[:, None] >> np.arange(8)) & 1
    steps = digits[:, None] == np.arange(len(DIGIT_STEPS) + 1)
    both = steps & ((flags & (LETTER | OTHER)) == 0)[:, None]
    dotted = steps & ((flags & (DOT | SLASH)) > 0)[:, None]
    features = np.hstack([bits, steps, both, dotted, np.zeros((SHAPES, 1))])
    return np.vstack([features, np.eye(features.shape[1])[-1]]).astype(float)


def _labelled_words() -> tuple[list[np.ndarray], list[np.ndarray]]:
    shapes, labels = [], []
    for sentence in LABELLED:
        plain, marks, at = "", [], 0
        for m in re.finditer(r"\{(\w+):([^}]*)\}", sentence):
            plain += sentence[at:m.start()]
            marks.append((len(plain), len(plain) + len(m[2]), LABELS.index(m[1])))
            plain, at = plain + m[2], m.end()
        data = np.frombuffer((plain + sentence[at:]).encode(), np.uint8)
        starts, _, _ = word_spans(data, np.array([0, len(data)]))
        shapes.append(word_shapes(data, starts))
        labels.append(np.array([next((k for a, b, k in marks if a <= s < b), 0) for s in starts]))
    return shapes, labels


def emissions(shapes: np.ndarray, before: np.ndarray, after: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Label scores of words from their own shape and their neighbours'."""
    return tables[0][shapes] + tables[1][before] + tables[2][after]


def train_field(steps: int = 300, rate: float = 0.1, decay: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field to the labelled sentences by gradient ascent on their log-likelihood.

    Returns the score tables (own, previous and next shape by label) and the transition scores.
    Sentences stand between two words that are surely free of personal data.
    """
    features, (shapes, labels) = _shape_features(), _labelled_words()
    n, size = len(LABELS), max(map(len, shapes)) + 1
    grid = np.full((len(shapes), size + 2), OUTSIDE)
    gold, mask = np.zeros((len(shapes), size + 1), int), np.zeros((len(shapes), size), bool)
    for row, (s, y) in enumerate(zip(shapes, labels)):
        grid[row, 1:len(s) + 1], gold[row, 1:len(s) + 1], mask[row, :len(s)] = s, y, True
    inputs = np.stack([features[grid[:, 1:-1]], features[grid[:, :-2]], features[grid[:, 2:]]])
    inputs = inputs.transpose(1, 2, 0, 3).reshape(len(shapes), size, -1)
    weights, moves = np.zeros((inputs.shape[2], n)), np.zeros((n, n))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        scores = np.where(mask[..., None], inputs @ weights, np.array([0.0] + [-50.0] * (n - 1)))
        ahead, back = np.zeros((size + 1, len(shapes), n)), np.zeros((size + 1, len(shapes), n))
        ahead[0, :, 1:] = -50.0
        for t in range(size):
            ahead[t + 1] = np.logaddexp.reduce(ahead[t][:, :, None] + moves, axis=1) + scores[:, t]
        for t in range(size - 1, -1, -1):
            back[t] = np.logaddexp.reduce(moves + (back[t + 1] + scores[:, t])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
        slope, slope_moves = -decay * weights, -decay * moves
        for t in range(size):
            own = np.eye(n)[gold[:, t + 1]] - np.exp(ahead[t + 1] + back[t + 1] - total)
            slope += inputs[:, t].T @ (own * mask[:, t, None])
            pair = np.exp(ahead[t][:, :, None] + moves + (back[t + 1] + scores[:, t])[:, None, :] - total[:, :, None])
            pair = np.eye(n)[gold[:, t]][:, :, None] * np.eye(n)[gold[:, t + 1]][:, None, :] - pair
            slope_moves += (pair * mask[:, t, None, None]).sum(0)
        for value, step, kept in ((weights, slope, speed[0]), (moves, slope_moves, speed[1])):
            kept += step * step
            value += rate * step / (np.sqrt(kept) + 1e-8)
    return np.stack([features @ part for part in np.split(weights, 3)]), moves


def decode(scores: np.ndarray, rows: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label sequence of every row by Viterbi's algorithm.

    A word is fixed to "none" where no choice of neighbours could outweigh its own scores, which
    cuts the chain exactly; the stretches between such words are decoded side by side.
    """
    labels = np.zeros(len(scores), np.int64)
    open_words = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(1) <= 2 * (moves.max() - moves.min()))
    if not len(open_words):
        return labels
    new = np.concatenate([[True], (np.diff(open_words) > 1) | (np.diff(rows[open_words]) > 0)])
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(open_words)))
    for size in np.unique(np.ceil(np.log2(lengths)).astype(int)):
        some = np.flatnonzero(np.ceil(np.log2(lengths)).astype(int) == size)
        begins, spans = open_words[first[some]], lengths[some]
        best, steps = np.where(np.arange(scores.shape[1]) == 0, 0.0, -np.inf) + np.zeros((len(some), 1)), []
        for t in range(int(spans.max())):
            reach = best[:, :, None] + moves
            steps.append(reach.argmax(1).astype(np.int8))
            here = reach.max(1) + scores[np.minimum(begins + t, len(scores) - 1)]
            best = np.where((t < spans)[:, None], here, best)
        at = (best + moves[:, 0]).argmax(1)
        for t in range(len(steps) - 1, -1, -1):
            inside = t < spans
            labels[begins[inside] + t] = at[inside]
            at = np.where(inside, steps[t][np.arange(len(some)), at], at)
    return labels


def addresses(text: str) -> list[Span]:
    """E-mail addresses, leftmost and without overlap."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        size = len(name) - len(name.rstrip(NAME))
        domain = DOMAIN.match(text, at + 1) if size else None
        if domain:
            found.append((at - size, "email", domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) <= 3 and int(digits) <= 255


def base_findings(text: str) -> list[Span]:
    """Data of regular form, leftmost and without overlap within a kind."""
    found = addresses(text)
    found += [(m.start(), "ip", m.end()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [(m.start(), "card", m.end()) for m in CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _is_card(part: str) -> bool:
    digits = [int(c) for c in part if c.isdigit()]
    if not 12 <= len(digits) <= 19:
        return False
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0


def labelled_spans(texts: list[str], tables: np.ndarray, moves: np.ndarray) -> list[list[Span]]:
    """Runs of words that the field labels as personal data, in code points."""
    found: list[list[Span]] = [[] for _ in texts]
    for first, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        starts, ends, before = word_spans(data, offsets)
        shapes, rows = word_shapes(data, starts), np.repeat(np.arange(len(offsets) - 1), np.diff(before))
        if not len(shapes):
            continue
        edge = np.diff(rows) > 0
        previous = np.concatenate([[OUTSIDE], np.where(edge, OUTSIDE, shapes[:-1])])
        following = np.concatenate([np.where(edge, OUTSIDE, shapes[1:]), [OUTSIDE]])
        labels = decode(emissions(shapes, previous, following, tables), rows, moves)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        marked = np.flatnonzero(labels)
        cuts = np.flatnonzero((np.diff(marked) > 1) | (np.diff(labels[marked]) != 0) | (np.diff(rows[marked]) > 0)) + 1
        for run in np.split(marked, cuts) if len(marked) else []:
            row, a, b = rows[run[0]], starts[run[0]], ends[run[-1]]
            part = data[a:b].tobytes().decode()
            start = int(characters[a] - characters[offsets[row]]) + len(part) - len(part.lstrip(".,;:"))
            part = part.strip(".,;:")
            if 7 <= sum(c in "0123456789" for c in part) <= 19:
                found[first + row].append((start, LABELS[labels[run[0]]], start + len(part)))
    return found


def apart(added: list[Span], base: list[Span]) -> list[Span]:
    """The added spans that touch no base span."""
    ordered = sorted((start, end) for start, _, end in base)
    starts, reach = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))
    # Of the base spans that start before an added one's end, the farthest reaching tells.
    return [s for s in added if not (i := bisect_left(starts, s[2])) or reach[i - 1] <= s[0]]


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row of ``docs``.

    Counts and digest cover the findings by pattern; ``spans`` also has those of the random
    field. Null texts are empty and have none.
    """
    field = train_field()

    def scanner():
        def scan(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
            base = [base_findings(text) for text in texts]
            return [(b, apart(added, b)) for b, added in zip(base, labelled_spans(texts, *field))]
        return scan

    return scan_texts(docs, scanner, KINDS, KINDS, id_col, text_col)
