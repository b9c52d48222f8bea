"""Marked spans of texts: their written form and the columns that scans return."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package

Span = tuple[int, str, int]  # start, kind, end in code points, end exclusive


def written(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then by the order of ``kinds``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[0], kinds.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def scan_texts(docs: DataFrame, scanner: Callable[[], Callable[[list[str]], list[tuple[list[Span], list[Span]]]]],
               base_kinds: tuple[str, ...], all_kinds: tuple[str, ...], id_col: str, text_col: str) -> DataFrame:
    """Scan every whole text: counts and digest of the base spans, and all spans as text.

    ``scanner()`` is called once in each task and returns a function from texts to pairs of
    base and added spans. Null texts are empty.
    """
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = scan([text or "" for text in part.column(1).to_pylist()])
                counts = [pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64()) for kind in base_kinds]
                digests = [hashlib.sha256(written(base, all_kinds).encode()).hexdigest() for base, _ in found]
                spans = [written(base + added, all_kinds) for base, added in found]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(digests), pa.array(spans, pa.string())], names)

    names = [id_col, *[f"n_{kind}" for kind in base_kinds], "base_sha256", "spans"]
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` long, " + ", ".join(f"n_{k} long" for k in base_kinds) + ", base_sha256 string, spans string")
