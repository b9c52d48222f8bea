"""Token ids in binary shards with constant-time access by document key.

A shard file holds the ids of its documents one after another as raw little-endian unsigned
integers (two bytes each while the vocabulary allows, else four), then an index:

    payload | document ids | null ids | end offsets | key table | header (JSON) | header length | MAGIC

The key table is a minimal perfect hash over the shard's distinct document ids (levels of bit
arrays; a key that is alone in its bit of a level is stored there, the others go on to the next
level). The number of set bits before a key's bit is its slot, which holds a 32-bit fingerprint
of the key and the number of its record. Unknown keys are told by bit or fingerprint and finally
by the record's own id.

Shards follow ascending document ids unless another order is asked for. The manifest has each
shard's lowest and highest id, which tell the shards that can hold a key: in id order one, or
neighbours where rows repeat the key; in another order any number, each asked in constant time.
Files are written through ``pyarrow.fs``, which must know the shared folder's file system.
"""

from __future__ import annotations

import json
import os
import sys
import types
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from ..session import run_folder
from .storage import saved
from .texts import mixed

MAGIC = b"IDSHARD1"
END_ID = 2
# Characters of text per shard, on average.
SHARD_CHARS = 32 << 20
# Pieces whose ids a worker process remembers before it forgets all but the latest ones.
CACHED_PIECES = 1_000_000
# How a tokenizer separates the runs that it encodes by themselves.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin letters, without the one (U+0130) whose lower case ends with a mark, and ASCII marks.
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}"
MARKS = r"!-/:-@\[-`{-~"
PLAIN = f"^[{LETTERS}{MARKS}0-9]+$"
PIECE = f"('(?:s|t|re|ve|m|ll|d)|[0-9]|[{MARKS}]+)"
RUN = f"^(?:{PIECE}|[{LETTERS}]+)$"
READ_IDS = 4 << 20
MANIFEST = "shard int, path string, first_id long, last_id long, documents long, ids long"


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def _ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``lengths`` values from each of ``starts`` on, one range after another."""
    before = np.cumsum(lengths)
    total = int(before[-1]) if len(before) else 0
    return values[np.repeat(starts - before + lengths, lengths) + np.arange(total)]


class Known:
    """Ids of pieces of text: the piece at place ``i`` has ``lengths[i]`` ids from ``starts[i]`` on."""

    def __init__(self, width: int) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, f"<u{width}"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids, self.lengths = np.concatenate([self.ids, ids.astype(self.ids.dtype)]), np.concatenate([self.lengths, lengths])

    def keep(self, pieces: list[str], places: np.ndarray) -> None:
        """Forget all but these ``pieces``, which are at ``places``."""
        self.ids, self.lengths = _ranges(self.ids, self.starts[places], self.lengths[places]), self.lengths[places]
        self.places, self.starts = dict(zip(pieces, range(len(pieces)))), np.cumsum(self.lengths) - self.lengths


class WordEncoder:
    """Encodes texts piece by piece, so that a piece seen before costs a look-up.

    Pieces are words between spaces and line feeds; the tokenizer never joins characters across
    white space, so the ids equal those of the whole text. Where the tokenizer lower-cases and
    separates letters, digits and marks by ``SPLITS``, words of Latin letters and ASCII are cut
    there too, since far fewer runs of letters than words are new. Each of these pieces ends with
    a token that has the end-of-word suffix, so many are encoded as one text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Worker processes outlive tasks, so the pieces live on a module that only this process has.
        kept = sys.modules.setdefault("_encoded_words", types.ModuleType("_encoded_words"))
        self.known: Known = kept.__dict__.setdefault(f"pieces_{zlib.crc32(tokenizer_json.encode()):08x}", Known(self.width))
        rules = json.loads(tokenizer_json)
        self.special = [token["content"] for token in rules["added_tokens"]]
        suffix = rules["model"].get("end_of_word_suffix")
        splits = json.dumps(SPLITS) in json.dumps(rules["pre_tokenizer"]) and '"Lowercase"' in json.dumps(rules["normalizer"])
        self.closing = None
        if suffix and splits:
            self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all words, and the number of pieces per word."""
        if self.closing is None:
            return words, np.ones(len(words), np.int64)
        plain = pc.match_substring_regex(words, PLAIN)
        for token in self.special:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        # A line feed separates pieces: no word holds one.
        cut = pc.replace_substring_regex(pc.utf8_lower(words), PIECE, "\n\\1\n")
        pieces = pc.split_pattern(pc.if_else(plain, cut, words), "\n")
        return pieces.flatten(), np.diff(pieces.offsets.to_numpy())

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        single = pieces
        if self.closing is not None:
            together = pc.match_substring_regex(pa.array(pieces, pa.large_string()), RUN).to_pylist()
            joined, single = list(compress(pieces, together)), [p for p, also in zip(pieces, together) if not also]
            texts = [" ".join(joined[i:i + 1000]) for i in range(0, len(joined), 1000)]
            ids = self._ids(texts)
            flat = np.concatenate([np.zeros(0, np.int64), *ids])
            self.known.add(joined, flat, np.diff(np.flatnonzero(self.closing[flat]), prepend=-1))
        for i in range(0, len(single), 10_000):
            ids = self._ids(single[i:i + 10_000])
            self.known.add(single[i:i + 10_000], np.concatenate(ids), np.array([len(found) for found in ids], np.int64))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.int64) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch, ``end_id`` after each text, and the number of ids per text."""
        spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        split = pc.split_pattern(spaced, " ")
        coded = split.flatten().dictionary_encode()
        pieces, per_word = self._cut(coded.dictionary)
        pieces = pieces.dictionary_encode()
        names = pieces.dictionary.to_pylist()
        new = [name for name in names if name not in self.known.places]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.known.places.__getitem__, names), np.int64, len(names))
        of_piece = places[pieces.indices.to_numpy()]
        # Ids per word, then per text.
        lengths = self.known.lengths[of_piece]
        buffer = _ranges(self.known.ids, self.known.starts[of_piece], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(per_word)])]
        codes = coded.indices.to_numpy()
        per_word = np.diff(ends)[codes]
        bounds = np.concatenate([[0], np.cumsum(per_word)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        ids = np.insert(_ranges(buffer, ends[codes], per_word), bounds[1:], end_id)
        if len(self.known.places) > CACHED_PIECES:
            self.known.keep(names, places)
        return ids, np.diff(bounds) + 1


def build_key_table(keys: np.ndarray) -> dict[str, np.ndarray]:
    """A minimal perfect hash over distinct int64 ``keys``: bits, ranks, level sizes, slots."""
    hashed, left = mixed(keys.astype(np.uint64)), np.arange(len(keys))
    bits, sizes, placed = [], [], []
    while len(left):
        size = (2 * len(left) + 63) // 64 * 64
        at = (mixed(hashed[left] + np.uint64(len(sizes) + 1)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        mine = alone[at]
        order = np.argsort(at[mine])
        placed.append(left[mine][order])
        bits.append(alone)
        sizes.append(size)
        left = left[~mine]
    bits = np.concatenate(bits) if bits else np.zeros(0, bool)
    ones = bits.reshape(-1, 64).sum(1)
    placed = np.concatenate(placed) if placed else np.zeros(0, np.int64)
    return {"bits": np.packbits(bits), "ranks": (np.cumsum(ones) - ones).astype("<u4"), "levels": np.array(sizes, "<i8"),
            "prints": (hashed[placed] >> np.uint64(32)).astype("<u4"), "records": placed.astype("<u4")}


class ShardReader:
    """One shard file: ``ids_of(key)`` in constant time, ``records()`` for all documents."""

    def __init__(self, path: str) -> None:
        files, inner = locate(path)
        self.file = files.open_input_file(inner)
        end = self.file.size()
        tail = self._read(end - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete id shard")
        length = int.from_bytes(tail[:8], "little")
        self.header = json.loads(self._read(end - 16 - length, length))
        self.parts = {name: np.frombuffer(self._read(at, size), kind) for name, kind, at, size in self.header["parts"]}
        self.ends, self.ids = self.parts["ends"], self.parts["ids"]

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _payload(self, first: int, last: int) -> np.ndarray:
        width = self.header["width"]
        return np.frombuffer(self._read(first * width, (last - first) * width), f"<u{width}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The record number of each document id, -1 for unknown ones; of rows repeating an id, the first."""
        hashed, found = mixed(keys.astype(np.int64).astype(np.uint64)), np.full(len(keys), -1)
        left, start, words = np.arange(len(keys)), 0, self.parts["bits"].view(">u8")
        for level, size in enumerate(self.parts["levels"].tolist(), 1):
            at = start + (mixed(hashed[left] + np.uint64(level)) % np.uint64(size)).astype(np.int64)
            word, inside = words[at // 64].astype(np.uint64), (at % 64).astype(np.uint64)
            here = (word >> (np.uint64(63) - inside) & np.uint64(1)).astype(bool)
            before = np.bitwise_count(word >> np.uint64(1) >> (np.uint64(63) - inside))[here]
            slots, mine = self.parts["ranks"][at[here] // 64] + before, left[here]
            records = self.parts["firsts"][self.parts["records"][slots]].astype(np.int64)
            known = (self.parts["prints"][slots] == hashed[mine] >> np.uint64(32)) & (self.ids[records] == keys[mine])
            found[mine[known]] = records[known]
            left, start = left[~here], start + size
        return found

    def ids_of(self, key: int) -> np.ndarray | None:
        """The ids of document ``key``, or None; of rows repeating a key, those of the first."""
        record = int(self.find(np.array([key], np.int64))[0])
        return None if record < 0 else self._payload(int(self.ends[record - 1]) if record else 0, int(self.ends[record]))

    def _stored(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(ids before it in the shard, ids)`` of the records with these ascending numbers, read in blocks."""
        starts, ends = np.concatenate([[0], self.ends[:-1]])[numbers], self.ends[numbers]
        first = 0
        while first < len(numbers):
            base = int(starts[first])
            last = max(first + 1, int(np.searchsorted(ends, base + READ_IDS, "right")))
            block = self._payload(base, int(ends[last - 1]))
            for start, end in zip(starts[first:last].tolist(), ends[first:last].tolist()):
                yield start, block[start - base:end - base]
            first = last

    def records(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(document id, ids before it in the shard, ids)`` of every record.

        Each distinct document id is looked up in the key table. Rows that the table can't tell
        apart, those without an id and later ones of a repeated id, come after, in order.
        """
        known = np.ones(len(self.ids), bool)
        known[self.parts["nulls"]] = False
        keys = np.unique(self.ids[known])
        found = self.find(keys)
        if (found < 0).any():
            raise ValueError(f"the key table lacks {(found < 0).sum()} of {len(keys)} documents")
        order = np.argsort(found)
        for key, (start, ids) in zip(keys[order].tolist(), self._stored(found[order])):
            yield key, start, ids
        others = np.setdiff1d(np.arange(len(self.ids)), found)
        for key, named, (start, ids) in zip(self.ids[others].tolist(), known[others].tolist(), self._stored(others)):
            yield key if named else None, start, ids


def write_token_shards(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                       id_col: str = "doc_id", text_col: str = "text", order: tuple[str, ...] = ()) -> DataFrame:
    """Encode every text of ``docs`` into shards under ``folder``, by the columns ``order`` or else by id.

    Returns the manifest: one row per shard with its path, id range and counts. Null texts are
    empty; null ids are not in the key table, and come first among equals. Rows repeating an id
    all stay.
    A task writes under its own attempt's name and renames the complete file, so that retried
    and duplicate attempts leave one whole shard.
    """
    ship_package()
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    keys = [f"_order{i}" for i in range(len(order))]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       *[F.col(c).alias(key) for c, key in zip(order, keys)])
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    files, inner = locate(folder)
    files.create_dir(inner, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"{folder}/shard-{context.partitionId():06d}.ids"
        target, final = locate(name)
        attempt = f"{final}.{context.taskAttemptId()}.tmp"
        encoder, ids, sizes, out = WordEncoder(tokenizer.value), [], [], None
        for batch in batches:
            for part in (batch.slice(i, 3000) for i in range(0, batch.num_rows, 3000)):
                out = out or target.open_output_stream(attempt)
                tokens, lengths = encoder.encode(part.column(1), end_id)
                out.write(tokens)
                ids.append(part.column(0))
                sizes.append(lengths)
        if out is None:
            return
        keys = pa.concat_arrays(ids)
        known = np.flatnonzero(keys.is_valid().to_numpy(zero_copy_only=False))
        nulls, ends = np.flatnonzero(keys.is_null().to_numpy(zero_copy_only=False)), np.cumsum(np.concatenate(sizes))
        keys = keys.fill_null(0).to_numpy()
        distinct, firsts = np.unique(keys[known], return_index=True)
        at, parts = int(ends[-1]) * encoder.width, []
        for part, values in {"ids": keys.astype("<i8"), "nulls": nulls.astype("<u4"), "ends": ends.astype("<i8"),
                             "firsts": known[firsts].astype("<u4"), **build_key_table(distinct)}.items():
            out.write(np.ascontiguousarray(values))
            parts.append((part, values.dtype.str, at, values.nbytes))
            at += values.nbytes
        header = json.dumps({"width": encoder.width, "parts": parts}).encode()
        out.write(header + len(header).to_bytes(8, "little") + MAGIC)
        out.close()
        target.move(attempt, final)
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([context.partitionId()], pa.int32()), "path": [name],
            "first_id": pa.array([int(distinct[0]) if len(distinct) else None], pa.int64()),
            "last_id": pa.array([int(distinct[-1]) if len(distinct) else None], pa.int64()),
            "documents": [len(keys)], "ids": [int(ends[-1])]})

    ordered = rows.repartitionByRange(1 + chars // SHARD_CHARS, *(keys or ["id"])).sortWithinPartitions(*keys, "id", "text")
    return saved(ordered.select("id", "text").mapInArrow(write, MANIFEST), "token-manifest")


def read_token_shards(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the shards, found by its id: ``id_col, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    ship_package()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(key, base + at, len(ids), zlib.crc32(ids.astype("<u4"))) for key, at, ids in ShardReader(path).records()]
                columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "start", "n_tokens", "ids_crc32"])

    count = max(1, manifest.count())
    return (shards.repartition(count, "path")
            .mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long"))


def encoded_documents(docs: DataFrame, tokenizer_path: str, **columns: str | tuple[str, ...]) -> DataFrame:
    """Write ``docs`` as shards in a new folder under the checkpoint root and read them back."""
    folder = run_folder(docs.sparkSession, "token-shards")
    return read_token_shards(write_token_shards(docs, tokenizer_path, folder, **columns))
