"""Remove passages of 200 bytes or more that stand anywhere else in the corpus.

Texts are cut so that equal passages meet without comparing whole texts. Among the 64-byte
strings inside each 200-byte window the one with the lowest hash is the window's anchor; equal
windows have equal anchors at equal places. Consecutive windows with one anchor form a segment.
Segments of an anchor that occurs once are unique. Of an anchor with several different segments,
each segment's bytes are sorted once, however often it occurs, by a suffix array:

1. suffixes smaller than their successor are sorted directly;
2. all others follow from these in one scan over the buckets of first bytes;
3. common prefixes of neighbours in the order tell which windows occur twice.

Anchors with too many different segments for one task are split by the windows' own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from .storage import saved
from .texts import BYTE_CODES, Powers, mixed, prefix_hashes, span_hashes, text_chunks

LENGTH = 200
ANCHOR = 64
PLACE_BITS = 28
# Bytes sorted at once, and different segments from which an anchor is split further.
BLOCK_BYTES = 2 << 20
HOT_SEGMENTS = 4096
# Ids up to which a list of documents is broadcast; longer lists are joined by shuffling.
BROADCAST_IDS = 2_000_000


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows, anchor hash and content hash of all segments of a chunk."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_hashes(data, BYTE_CODES, powers)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = mixed(span_hashes(sums, places, places + ANCHOR, powers))
    low = np.uint64((1 << PLACE_BITS) - 1)
    anchors = (lowest_in_windows(hashes & ~low | places.astype(np.uint64), LENGTH - ANCHOR + 1) & low).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    inside = places[:len(anchors)] + LENGTH <= offsets[1:][rows]
    starts, rows, anchors = np.flatnonzero(inside), rows[inside], anchors[inside]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(rows) != 0)]))
    count = np.diff(np.append(first, len(starts)))
    begin, at = starts[first], anchors[first]
    content = span_hashes(sums, begin, begin + count + LENGTH - 1, powers)
    content = mixed(content + ((at - begin) * 4096 + count).astype(np.uint64))
    return rows[first], begin - offsets[:-1][rows[first]], count, hashes[at].view(np.int64), content.view(np.int64)


def _all_segments(texts: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(2)):
                row, *values = segments(data, offsets, powers)
                rows = pa.array(first + row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, values)],
                                                 ["id", "version", "start", "windows", "anchor", "content"])

    return texts.mapInArrow(cut, "id long, version int, start long, windows long, anchor long, content long")


def _words(data: np.ndarray) -> np.ndarray:
    """Eight bytes from each place on, as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    return sum(padded[k:len(data) + k] << np.uint64(56 - 8 * k) for k in range(8))


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """All suffixes of ``data`` in order of at least their first 200 bytes.

    A suffix is "early" if it is smaller than its successor. Early suffixes are sorted directly;
    the others stand before them in the bucket of their first byte, in the order in which a scan
    of the buckets meets their successors.
    """
    n = len(data)
    words = np.concatenate([_words(data), np.zeros(LENGTH, np.uint64)])
    change = np.flatnonzero(np.diff(data.astype(np.int16), append=-1))
    rises = data[change] < np.append(data, 0)[change + 1]
    rises[-1:] = False
    early = np.repeat(rises, np.diff(change, prepend=-1))

    order = np.flatnonzero(early)
    order = order[np.argsort(words[order], kind="stable")]
    group = np.cumsum(np.diff(words[order], prepend=words[order][:1]) != 0)
    # Tied suffixes whose first 200 bytes have one hash are equal there and need no more sorting.
    powers = Powers()
    places = np.arange(n)
    whole = span_hashes(prefix_hashes(data, BYTE_CODES, powers), places, np.minimum(places + LENGTH, n), powers)
    tied = np.arange(len(order))
    for depth in range(8, LENGTH, 8):
        differs = (np.diff(group[tied]) == 0) & (np.diff(whole[order[tied]]) != 0)
        first = np.flatnonzero(np.diff(group[tied], prepend=-1))
        if not differs.any():
            break
        uneven = np.logical_or.reduceat(np.concatenate([[False], differs]), first)
        tied = tied[np.repeat(uneven, np.diff(np.append(first, len(tied))))]
        part = order[tied]
        key = words[part + depth]
        by = np.lexsort((key, group[tied]))
        order[tied] = part[by]
        new = np.zeros(len(order), bool)
        new[tied[1:]] = (np.diff(key[by]) != 0) & (np.diff(group[tied][by]) == 0)
        group = group + np.cumsum(new)

    sizes = np.bincount(data, minlength=256)
    begins = np.cumsum(sizes) - sizes
    filled, result = begins.copy(), np.empty(n, np.int64)
    early_bytes = np.bincount(data[order], minlength=256)
    early_ends = np.cumsum(early_bytes)
    for byte in range(256):
        result[begins[byte] + sizes[byte] - early_bytes[byte]:begins[byte] + sizes[byte]] = order[early_ends[byte] - early_bytes[byte]:early_ends[byte]]

    def place_before(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~early[before]]
        firsts = data[before]
        by = np.argsort(firsts, kind="stable")
        counts = np.bincount(firsts, minlength=256)
        at = 0
        for byte in np.flatnonzero(counts):
            result[filled[byte]:filled[byte] + counts[byte]] = before[by[at:at + counts[byte]]]
            filled[byte] += counts[byte]
            at += counts[byte]

    place_before(np.array([n]))
    for byte in np.flatnonzero(sizes):
        done = begins[byte]
        while done < filled[byte]:
            now, done = result[done:filled[byte]], filled[byte]
            place_before(now.copy())
        place_before(result[begins[byte] + sizes[byte] - early_bytes[byte]:begins[byte] + sizes[byte]])
    return result


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each suffix of ``order``, all of 200 bytes or more, shares these with the one before it."""
    words = np.concatenate([_words(data), np.zeros(LENGTH, np.uint64)])
    same = np.arange(1, len(order))
    for depth in range(0, LENGTH, 8):
        same = same[words[order[same] + depth] == words[order[same - 1] + depth]]
    result = np.zeros(len(order), bool)
    result[same] = True
    return result


def repeated_windows(parts: list[bytes], windows: np.ndarray) -> list[np.ndarray]:
    """For each segment, which of its first ``windows`` places start a string found twice."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes) - sizes
    valid = np.zeros(len(data), bool)
    for begin, count in zip(begins.tolist(), windows.tolist()):
        valid[begin:begin + count] = True
    order = sort_suffixes(data)
    order = order[valid[order]]
    shared = common_prefixes(data, order)
    twice = np.zeros(len(data), bool)
    twice[order[shared | np.append(shared[1:], False)]] = True
    return [twice[b:b + c] for b, c in zip(begins.tolist(), windows.tolist())]


def _ranges(flags: np.ndarray) -> list[int]:
    """Begins and ends of the runs of true flags, in turn."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).tolist()


def _sorted_blocks(texts: DataFrame) -> DataFrame:
    """``anchor, content, ranges``: repeated windows of segments that share their anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def finish(rows: list[tuple]) -> pa.RecordBatch:
            flags = repeated_windows([r[3] for r in rows], np.array([r[2] for r in rows]))
            return pa.RecordBatch.from_pydict({
                "anchor": pa.array([r[0] for r in rows], pa.int64()), "content": pa.array([r[1] for r in rows], pa.int64()),
                "ranges": pa.array([_ranges(f) for f in flags], pa.list_(pa.int32()))})

        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if size > BLOCK_BYTES and row[0] != held[-1][0]:
                    yield finish(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield finish(held)

    return (texts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "anchor long, content long, ranges array<int>"))


def _split_by_window(texts: DataFrame) -> DataFrame:
    """The same as ``_sorted_blocks`` for anchors of any number of segments, one row a window."""
    places = texts.select("anchor", "content", "bytes", F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("at"))
    strings = places.withColumn("string", F.substring("bytes", F.col("at") + 1, F.lit(LENGTH)))
    strings = strings.select("anchor", "content", "at", F.xxhash64("string").alias("h"), F.xxhash64("string", F.lit(1)).alias("g"))
    often = strings.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (strings.join(often, ["h", "g"]).groupBy("anchor", "content")
            .agg(F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("ranges")))


def _segment_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``anchor, content, windows, bytes`` of the wanted segments, read from their documents."""
    lists = wanted.groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "content", "windows", "start")).alias("parts"))
    if wanted.count() <= BROADCAST_IDS:
        lists = F.broadcast(lists)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = text.encode()
                rows += [(p["anchor"], p["content"], p["windows"], data[p["start"]:p["start"] + p["windows"] + LENGTH - 1]) for p in parts]
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                                                 ["anchor", "content", "windows", "bytes"])

    return (texts.join(lists, ["id", "version"]).select("text", "parts")
            .mapInArrow(cut, "anchor long, content long, windows long, bytes binary"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Every byte is removed that lies in a 200-byte string which also starts elsewhere, in the same
    text or another. Texts are judged as given, as UTF-8; null counts as empty. A row repeated as
    a whole loses all of its text if that is long enough. ``with_text`` adds the remaining bytes.
    """
    ship_package()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.hash(text).alias("version"),
                        text.alias("text"), F.col(id_col).cast("long").alias("given"))
    found = _all_segments(texts.select("id", "version", "text"))
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    shared = saved(found.join(anchors, "anchor"), "shared-segments")
    kinds = saved(shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "version", "start", "windows")).alias("one")),
                  "segment-kinds")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    wanted = kinds.join(several, "anchor").select("anchor", "content", "kinds", "one.*")
    parts = saved(_segment_texts(texts, wanted), "segment-texts")
    hot = several.filter(F.col("kinds") > HOT_SEGMENTS).select("anchor")
    ranges = _sorted_blocks(parts.join(hot, "anchor", "left_anti")).union(_split_by_window(parts.join(hot, "anchor")))
    ranges = kinds.filter("n = 1").join(ranges, ["anchor", "content"]).select("anchor", "content", "ranges").union(
        kinds.filter("n > 1").select("anchor", "content", F.array(F.lit(0), F.col("one.windows").cast("int"))))
    # Begins and ends of the bytes to remove, in turn: a run of windows covers 199 bytes more than its length.
    covered = F.transform("ranges", lambda at, i: (F.col("start") + at + F.when(i % 2 == 1, LENGTH - 1).otherwise(0)).cast("int"))
    marks = (shared.join(ranges.filter(F.size("ranges") > 0), ["anchor", "content"])
             .groupBy("id", "version").agg(F.flatten(F.collect_list(covered)).alias("marks")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.column(2).fill_null([])
            at, edges = marked.offsets.to_numpy(), marked.values.to_numpy()
            for first, data, offsets in text_chunks(batch.column(1)):
                rows = len(offsets) - 1
                mine = edges[at[first]:at[first + rows]] + np.repeat(offsets[:-1] + np.arange(rows), np.diff(at[first:first + rows + 1]))
                # One more place per row keeps a text's last end apart from the next one's first begin.
                depth = np.cumsum(np.bincount(mine[::2], minlength=len(data) + rows) - np.bincount(mine[1::2], minlength=len(data) + rows))
                begins, ends = offsets[:-1] + np.arange(rows), offsets[1:] + np.arange(rows)
                gone = depth > 0
                results = []
                for a, b, c, d in zip(begins.tolist(), ends.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    lost = gone[a:b]
                    kept = (data[c:d][~lost] if lost.any() else data[c:d]).tobytes()
                    results.append((d - c, int(lost.sum()), int(lost[:1].sum() + (lost[1:] > lost[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept))
                columns = list(zip(*results))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), *[pa.array(c, pa.int64()) for c in columns[:3]],
                                                  pa.array(columns[3], pa.string()), *([pa.array(columns[4], pa.binary())] if with_text else [])], names)

    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if with_text else [])]
    return (texts.join(marks, ["id", "version"], "left").select("given", "text", "marks")
            .mapInArrow(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")))
