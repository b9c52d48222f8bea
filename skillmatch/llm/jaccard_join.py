"""Exact Jaccard join of texts on five-word shingles, returned as connected groups.

Two sets that reach the threshold share a shingle within a short prefix of any common order.
Here rare shingles come first and the most frequent ones last. A rare shingle of the prefix is
a key by itself. Where frequent shingles reach into the prefix, single ones would bring far too
many texts together, so the prefix is extended and pairs of frequent shingles become keys: with
``g`` more shingles in the prefix, similar texts share at least ``g + 1`` there, so that two of
these fall into the same of ``g`` hash classes. Only pairs within a class are needed.

Texts with a common key are compared with the key's smallest text first. Where few texts of a key
stay in different groups, they are compared with each other. Where many do, the key gets a centre
and each text is described by its difference to it, the shingles that only one of the two holds.
With ``d`` as the size of a text's difference and ``n`` as its number of shingles, its reach is
``180 d - 20 n``, and two texts link exactly when 360 times the shingles common to their differences
makes up the sum of their reaches. So all texts whose reach is at most the opposite of the lowest
one link with the text that has it, and further links need common parts of two differences. A
prefix search finds these like it finds similar texts. Edits that texts have for themselves are
then no candidates, however many copies of a text there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from .components import connected_components
from .storage import Scratch, saved
from .texts import Powers, mixed, shingle_sets, text_chunks

# Similarity in hundredths.
THRESHOLD = 80
# The frequent shingles held by every task, at most (eight bytes each).
FREQUENT_SHINGLES = 500_000
MIN_FREQUENCY = 32
COUNTED_TOGETHER = 4_000_000
# Ids up to which a list of documents is broadcast; longer lists are joined by shuffling.
BROADCAST_IDS = 2_000_000
# Keys with more texts than this have them compared by their differences to a centre.
BUSY_KEY = 64
# Lower edges of the classes of reach, in quarters of the reach of a text without common shingles to spare:
# -4 is the centre's own, and a text of its size that shares nothing with it has 68. Long texts have far more.
REACH_EDGES = np.concatenate([np.arange(-4, 8), 8 * 1.25 ** np.arange(80)]).astype(np.int64)
# Hash classes in which a set's shingles are counted, to rule out pairs without reading texts.
CLASSES = 256


def _text_sets(column: pa.Array) -> Iterator[np.ndarray]:
    powers = Powers()
    for _, data, offsets in text_chunks(column):
        yield from shingle_sets(data, offsets, powers)


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than twice, ascending, and how often they do; sorts ``values`` in place to save memory."""
    values.sort()
    third = values[2:] == values[:-2]
    first = np.flatnonzero(third & np.append(True, values[1:-2] != values[:-3])[:len(third)])
    often = values[first]
    return often, np.searchsorted(values, often, "right") - first


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Hashes of the shingles that most texts hold, ascending.

    Every task reports the shingles it meets repeatedly; the list only sets the order of
    shingles, so one that it misses costs time and never a link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            values = np.concatenate(held)
            held.clear()
            often, counts = repeated(values)
            return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(counts)], ["shingle", "n"])

        for batch in batches:
            for row in _text_sets(batch.column(0)):
                held.append(row)
                size += len(row)
                if size > COUNTED_TOGETHER:
                    yield report()
                    size = 0
        if held:
            yield report()

    counts = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") >= MIN_FREQUENCY).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
    return np.sort(top.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def prefix_length(size: int) -> int:
    """Shingles of which two sets of at least the threshold's similarity must share one."""
    return size - -(-THRESHOLD * size // 100) + 1


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the ascending ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def shingle_keys(row: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys of a set: rare shingles of its prefix, and pairs of frequent ones if it has any."""
    size = len(row)
    if not size:
        return row
    often = _among(row, frequent)
    rare, common, prefix = row[~often], row[often], prefix_length(size)
    if len(rare) >= prefix or size == 1:
        return row if size == 1 else rare[:prefix]
    keys = [rare]
    # Similar sets differ in size by a quarter at most, so their size classes are equal or adjacent.
    for level in sorted({size.bit_length(), (size * 100 // THRESHOLD).bit_length()}):
        classes = max(1, (1 << level) // 16)
        part = common[:prefix + classes - len(rare)]
        group = (part >> np.uint64(7)) % np.uint64(classes)
        order = np.argsort(group, kind="stable")
        part, group = part[order], group[order]
        for gap in range(1, len(part)):
            same = group[gap:] == group[:-gap]
            if not same.any():
                break
            keys.append(mixed(mixed(part[:-gap][same]) + part[gap:][same] + np.uint64(level)))
    return np.concatenate(keys)


def _indexed(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id, n`` (set size), two halves of the set's fingerprint, its class counts and its keys."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                sets = list(_text_sets(part.column(1)))
                keys = [shingle_keys(row, shared.value) for row in sets]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                sums = np.array([[row.sum(dtype=np.uint64), mixed(row).sum(dtype=np.uint64)] for row in sets], np.uint64).view(np.int64)
                counts = [np.minimum(np.bincount((row % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES), 255)
                          .astype(np.uint8).tobytes() for row in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(row) for row in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     pa.array(counts, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))],
                    ["id", "n", "sum_1", "sum_2", "counts", "keys"])

    return texts.mapInArrow(index, "id long, n long, sum_1 long, sum_2 long, counts binary, keys array<long>")


def _plausible(pairs: DataFrame, indexed: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that can reach the threshold by their class counts.

    Sets differ in at least as many shingles as their counts do, and similar sets differ in few.
    """
    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, CLASSES).astype(np.int16) for k in (3, 4))
            apart = np.abs(left - right).sum(1, dtype=np.int64)
            keep = apart * (100 + THRESHOLD) <= (100 - THRESHOLD) * batch.column(2).to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    left, right = (indexed.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("counts").alias(f"counts_{k}")) for k in "ab")
    joined = pairs.join(left, "a").join(right, "b")
    return (joined.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "counts_a", "counts_b")
            .mapInArrow(rule_out, "a long, b long").distinct())


def difference_keys(row: np.ndarray, centre: np.ndarray, frequent: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The size of a set's difference to ``centre``, its keys, and each key's place in the difference.

    Two sets that link only by common parts of their differences share a key. Shingles that the centre
    lacks come first, since most of them are in few sets. How many count depends on the other set's reach,
    so there are keys for each class of it.
    """
    apart = np.setxor1d(row, centre, assume_unique=True)
    late = _among(apart, centre).astype(np.int8) + _among(apart, frequent)
    apart = apart[np.argsort(late, kind="stable")]
    reach = (100 + THRESHOLD) * len(apart) - (100 - THRESHOLD) * len(row)
    edges = REACH_EDGES * ((100 - THRESHOLD) * len(centre)) // 4
    own = int(np.searchsorted(edges, reach, "right")) - 1
    name = centre.sum(dtype=np.uint64, keepdims=True)
    keys, places = [row[:0]], [np.empty(0, np.int32)]
    # Left out: classes so low that the reaches alone show a link, or that their differences are too small for one.
    high, larger = edges[1:], (100 - THRESHOLD) * len(row) * 100 // THRESHOLD + 1
    possible = np.append((reach + high > 0) & (high + 2 * larger >= reach), True)
    for other in np.flatnonzero(possible).tolist():
        common = max(1, -(-(reach + int(edges[other])) // (2 * (100 + THRESHOLD))))
        part = apart[:max(0, len(apart) - common + 1)]
        pair = min(own, other) * len(edges) + max(own, other) + 1
        keys.append(mixed(part + mixed(name + np.uint64(pair))))
        places.append(np.arange(len(part), dtype=np.int32))
    return len(apart), np.concatenate(keys), np.concatenate(places)


def _differences(members: DataFrame, texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id, centre, n, apart, keys, places`` for the rows ``id, centre`` of ``members``.

    ``apart`` is the size of the difference between the text and its centre's.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, middle = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                sizes, found = [], []
                for row, centre, text in zip(_text_sets(part.column(2)), part.column(1).to_pylist(), part.column(3)):
                    if known != centre:
                        known, middle = centre, next(_text_sets(pa.array([text.as_py()], pa.large_string())))
                    sizes.append(len(row))
                    found.append(difference_keys(row, middle, shared.value))
                ends = pa.array(np.concatenate([[0], np.cumsum([len(keys) for _, keys, _ in found])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array([apart for apart, _, _ in found], pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate([keys for _, keys, _ in found]).view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate([places for _, _, places in found])))],
                    ["id", "centre", "n", "apart", "keys", "places"])

    # A repeated id stands for several texts; any one of them can be the centre.
    centres = (texts.join(members.select(F.col("centre").alias("id")).distinct(), "id")
               .groupBy(F.col("id").alias("centre")).agg(F.min("text").alias("centre_text")))
    joined = members.join(texts, "id").join(centres, "centre").select("id", "centre", "text", "centre_text")
    return joined.mapInArrow(describe, "id long, centre long, n long, apart long, keys array<long>, places array<int>")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, right = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                keep = []
                for left, b, row in zip(_text_sets(part.column(2)), part.column(1).to_pylist(), range(part.num_rows)):
                    text = part.column(3)[row]
                    if known != (b, text):
                        known, right = (b, text), next(_text_sets(pa.array([text.as_py()], pa.large_string())))
                    both = len(np.intersect1d(left, right, assume_unique=True))
                    keep.append(100 * both >= THRESHOLD * (len(left) + len(right) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long")


def _best_leads(rows: DataFrame) -> DataFrame:
    """``a, b``: each text with the one that leads most of its keys."""
    return (rows.filter("id <> lead").groupBy("id", "lead").agg(F.count(F.lit(1)).alias("keys"))
            .groupBy("id").agg(F.max_by("lead", F.struct("keys", "lead")).alias("b")).withColumnRenamed("id", "a"))


def _placed(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the ``group`` of each text; one without links is a group by itself."""
    return (rows.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("group", F.coalesce("component", "id")).drop("component"))


def _open_keys(placed: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of keys whose texts are in several groups.

    ``main`` is the key's largest group, and ``texts`` counts the rows of all. Most keys are in one group
    only, so those are left out first, by a written list that Spark can broadcast where it is short.
    """
    several = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("key")
    rows = scratch.saved(placed.join(scratch.saved(several, "open-keys"), "key"), "open-key-rows")
    split = (rows.groupBy("key", "group").agg(F.count(F.lit(1)).alias("rows")).groupBy("key")
             .agg(F.max_by("group", F.struct("rows", "group")).alias("main"), F.sum("rows").alias("texts")))
    return rows.join(split, "key")


def _across(rows: DataFrame, condition: Column) -> DataFrame:
    """``a, b``: texts of a key in different groups, whose sizes allow a link and which meet ``condition``.

    Texts of a key's largest group are met by those of the other groups only. ``condition`` sees the
    columns of the two rows with the endings ``_a`` and ``_b``.
    """
    one, other = (rows.select("key", *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "key"]) for side in "ab")
    return (one.filter("group_a <> main_a").join(other, "key").filter("group_a <> group_b and (id_a < id_b or group_b = main_b)")
            .filter((100 * F.least("n_a", "n_b") >= THRESHOLD * F.greatest("n_a", "n_b")) & condition)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Two rows link when their sets of distinct shingles have a Jaccard similarity of at least 0.8;
    ``component_id`` is the smallest id that links reach. Texts without words have no shingles
    and link with nothing. Rows that repeat an id count as one document, linked by any of its
    texts; rows with a null id are in no group.
    """
    ship_package()
    # What only the first comparison needs goes before the second one.
    scratch, early = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    frequent = frequent_shingles(texts)
    indexed = scratch.saved(_indexed(texts, frequent), "shingle-keys")
    sets = indexed.filter("n > 0 and id is not null").select("id", "n", "sum_1", "sum_2")
    equal = early.saved(sets.groupBy("n", "sum_1", "sum_2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    copies = sets.join(equal.filter("copies > 1"), ["n", "sum_1", "sum_2"]).select(F.col("id").alias("a"), F.col("first").alias("b"))

    entries = indexed.filter("id is not null").select("id", F.explode("keys").alias("key"))
    leads = entries.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead < last")
    shared = early.saved(entries.join(leads.select("key", "lead"), "key")
                   .join(equal.select(F.col("first").alias("id"), "n"), "id"), "shared-keys")

    ids = shared.select("id").distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    compared = scratch.saved(texts.join(ids, "id"), "compared-texts")
    links = scratch.saved(_linked(_plausible(_best_leads(shared), indexed), compared).union(copies), "first-links")
    open_rows = scratch.saved(_open_keys(_placed(shared.select("key", "id", "n"), connected_components(links)), early), "open-texts")
    early.clear()

    # The centre of a busy key is the text of its largest group that has the most busy keys: what it holds, many hold.
    busy = open_rows.filter(F.col("texts") > BUSY_KEY)
    centres = (busy.groupBy("group", "id").agg(F.count(F.lit(1)).alias("keys"))
               .groupBy(F.col("group").alias("main")).agg(F.max_by("id", F.struct("keys", "id")).alias("centre")))
    members = busy.select("id", "main").distinct().join(centres, "main").select("id", "centre")
    apart = scratch.saved(_differences(members, compared, frequent), "differences").filter("n > 0")
    apart = apart.withColumn("reach", (100 + THRESHOLD) * F.col("apart") - (100 - THRESHOLD) * F.col("n"))
    lowest = apart.groupBy("centre").agg(F.min(F.struct("reach", "id")).alias("low"))
    close = apart.join(lowest, "centre").filter(F.col("reach") + F.col("low.reach") <= 0).select(F.col("id").alias("a"), F.col("low.id").alias("b"))
    links = links.union(scratch.saved(close, "centre-links"))

    groups = connected_components(links)
    entries = (_placed(apart, groups).select("id", "group", "n", "apart", "reach", F.explode(F.arrays_zip("keys", "places")).alias("entry"))
               .select("id", "group", "n", "reach", F.col("entry.keys").alias("key"), (F.col("apart") - F.col("entry.places")).alias("left")))
    # From a common shingle on, two differences have at most the rest of the shorter one in common.
    enough = 2 * (100 + THRESHOLD) * F.least("left_a", "left_b") >= F.col("reach_a") + F.col("reach_b")
    few = _open_keys(_placed(open_rows.filter(F.col("texts") <= BUSY_KEY).select("key", "id", "n"), groups), scratch)
    near = _across(few, F.lit(True)).union(_across(scratch.saved(_open_keys(entries, scratch), "open-differences"), enough)).distinct()
    links = links.union(scratch.saved(_linked(_plausible(near, indexed), compared), "more-links"))
    groups = connected_components(links)
    placed = (indexed.select("id", "n").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
    placed = saved(placed, "similar-groups")
    scratch.clear()
    return placed
