"""Encode texts with a SentencePiece model, keeping for every piece the bytes it came from.

A text is normalised here: at each position the longest entry of the model's character map
is replaced, then white space is marked as the model wants it. For every byte of the text the width
it has afterwards is noted, so that the end of each piece leads back to a byte of the original.
The library encodes the normalised text word by word; a word is cut only where no piece of the
vocabulary could stand across the cut, so the ids are those of the whole text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ..functions.shipping import ship_package
from .texts import text_chunks

SPACE = "▁"  # How pieces write a space.
MARK = SPACE.encode()
# Ways to cut a text into words, finest first; a model takes the first that cuts none of its pieces.
CUTS = (rf"{SPACE}*[^{SPACE}\s]+|{SPACE}+|\s", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)")
# Words whose ids are remembered in one task; then it starts afresh.
REMEMBERED = 400_000


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The entries of a model's compiled character map: byte strings and what replaces them.

    The map holds the size of a trie, the trie as a double array of 32-bit units, and the replacements,
    each ended by a zero byte. A unit has the byte leading to it (bits 0-7), whether an entry ends there
    (bit 8) and where its children are (bits 10 and up, times 256 if bit 9 is set), counted by exclusive
    or with its own place.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], "<u4")
    texts = compiled[4 + size:]
    children = lambda place: place ^ (int(units[place]) >> 10 << (8 if units[place] & 512 else 0))
    found, waiting = {}, [(0, b"")]
    while waiting:
        place, key = waiting.pop()
        base = children(place)
        if units[place] & 256:
            start = int(units[base]) & 0x7FFFFFFF
            found[key] = texts[start:texts.index(b"\0", start)]
        after = np.arange(1, 256) ^ base
        after = after[after < len(units)]
        # A leaf's highest bit keeps it from looking like a child.
        for child in after[(units[after] & 0x800000FF) == (after ^ base)].tolist():
            waiting.append((child, key + bytes([child ^ base])))
    return found


class KnownWords(dict):
    """Words met so far, numbered, and their ids."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def ids_of(self, texts: list[list[str]], library: sentencepiece.SentencePieceProcessor) -> Iterator[np.ndarray]:
        """The ids of texts given as words; ``library`` encodes those not met before."""
        if len(self) > REMEMBERED:
            self._forget()
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        if self.new:
            found = library.encode(self.new, num_threads=1)
            ends = self.starts[-1] + np.cumsum([len(ids) for ids in found])
            self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(found), np.int32))
            self.starts, self.new = np.append(self.starts, ends), []
        for words in numbers:
            starts, sizes = self.starts[words], self.starts[words + 1] - self.starts[words]
            before = np.cumsum(sizes) - sizes
            yield self.ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class PieceEncoder:
    """A SentencePiece model given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        self.model = model

    def __reduce__(self):
        return PieceEncoder, (self.model,)

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _spec(self):
        return sentencepiece_model_pb2.ModelProto.FromString(self.model)

    @cached_property
    def _plain(self) -> sentencepiece.SentencePieceProcessor:
        """The same vocabulary for texts that are normalised already."""
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.model)
        rules = spec.normalizer_spec
        rules.name, rules.precompiled_charsmap = "identity", b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        return sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())

    @cached_property
    def _pieces(self) -> tuple[re.Pattern, np.ndarray]:
        """How to cut words, and the bytes that each piece covers (0: differs from case to case)."""
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if self._spec.trainer_spec.model_type != self._spec.trainer_spec.BPE or self._spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only byte-pair models with white space before words are supported")
        ordinary = [p.piece for p in self._spec.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED, kinds.UNUSED)]
        cut = next(c for c in map(re.compile, CUTS) if all(c.findall(piece) == [piece] for piece in ordinary))
        widths = [0 if p.type == kinds.UNKNOWN else 1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in self._spec.pieces]
        return cut, np.array(widths)

    @cached_property
    def _map(self) -> tuple[dict[bytes, bytes], re.Pattern | None]:
        """The character map with the vocabulary's fixed words, which stay as they are, and what finds its entries' first bytes."""
        fixed = {p.piece.encode(): None for p in self._spec.pieces if p.type == p.USER_DEFINED}
        entries = character_map(self._spec.normalizer_spec.precompiled_charsmap)
        firsts = b"".join(re.escape(bytes([b])) for b in sorted({key[0] for key in [*entries, *fixed]}))
        self._longest = max(map(len, [*entries, *fixed]), default=0)
        return {**entries, **fixed}, re.compile(b"[" + firsts + b"]") if firsts else None

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with the character map applied, and the width that each of its bytes has then."""
        entries, first = self._map
        width = np.ones(len(text), np.int64)
        parts, done, at = [], 0, 0
        while first and (hit := first.search(text, at)):
            start = hit.start()
            fits = (n for n in range(min(self._longest, len(text) - start), 0, -1) if text[start:start + n] in entries)
            size = next(fits, 0)
            if size and (new := entries[text[start:start + size]]) is not None:
                parts += [text[done:start], new]
                done = start + size
                width[start:done] = 0
                width[start] = len(new)
            # Without an entry a whole character is passed, never a part of one.
            at = start + (size or 1 + len(re.match(rb"[\x80-\xbf]*", text[start + 1:start + 4])[0]))
        return b"".join([*parts, text[done:]]), width

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as pieces spell it, and for each of its bytes, and its end, the place in the original."""
        rules = self._spec.normalizer_spec
        mapped, width = self._mapped(text)
        origin = np.repeat(np.arange(len(text)), width)
        data = np.frombuffer(mapped, np.uint8)
        spaces = data == 32
        end = len(text)
        if rules.remove_extra_whitespaces and len(data):
            kept = ~(spaces & np.append(True, spaces[:-1]))
            last = np.append(-1, np.flatnonzero(~spaces))[-1] + 1
            kept[last:] = False
            end = origin[last] if last < len(data) else end
            mapped, origin, spaces = data[kept].tobytes(), origin[kept], spaces[kept]
        if not mapped:
            return b"", np.array([len(text)])
        prefix = b" " if rules.add_dummy_prefix else b""
        if rules.escape_whitespaces:
            origin = np.repeat(origin, np.where(spaces, len(MARK), 1))
            mapped, prefix = mapped.replace(b" ", MARK), prefix and MARK
        mapped, origin = prefix + mapped, np.concatenate([np.full(len(prefix), origin[0]), origin, [end]])
        if rules.remove_extra_whitespaces and rules.escape_whitespaces:
            # Marks that the text held itself go from its end, too.
            while mapped.endswith(MARK):
                mapped, origin = mapped[:-len(MARK)], origin[:-len(MARK)]
        return mapped, origin

    def encode(self, texts: list[bytes], known: KnownWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text and where their pieces start and end in it, as one array of bounds.

        ``known`` keeps the ids of words from call to call.
        """
        cut, widths = self._pieces
        ready = [self.normalised(text) for text in texts]
        words = [cut.findall(text.decode("utf-8", "replace")) for text, _ in ready]
        for (_, origin), parts, ids in zip(ready, words, known.ids_of(words, self._plain)):
            lengths = widths[ids]
            if len(ids) and not lengths.all():
                # What an unknown piece covers, only the library can tell.
                lengths = np.array([len(p.surface.encode()) for part in parts for p in self._plain.encode(part, return_type="proto").pieces])
            yield ids, origin[np.append(0, np.cumsum(lengths))]


def read_model(path: str) -> bytes:
    """The bytes of a model file beside the Spark driver; tasks get them from there."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text's ``ids`` with ``bounds``, the byte where each piece starts and, last, where the text's last one ends.

    Piece i covers the bytes from ``bounds[i]`` to ``bounds[i + 1]`` of the original UTF-8 text. No begin and end
    ids are added. Null texts count as empty and have no ids; repeated rows stay.
    """
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                raw, ends = data.tobytes(), offsets.tolist()
                found = list(shared.value.encode([raw[a:b] for a, b in zip(ends, ends[1:])], known))
                lists = []
                for values in zip(*found):
                    starts = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(starts, np.concatenate(values).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), *lists], [id_col, "ids", "bounds"])

    rows = docs.select(id_col, F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, ids array<int>, bounds array<int>")


def decoded_text(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> Column:
    """A column with the text that the model makes of a list of ids; no ids give an empty text."""
    ship_package()
    shared = encoded.sparkSession.sparkContext.broadcast(PieceEncoder(model))

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        library = shared.value.library
        values, offsets = column.values.to_numpy(), column.offsets.to_pylist()
        return pa.array([library.decode(values[a:b].tolist()) if b > a else "" for a, b in zip(offsets, offsets[1:])], pa.string())

    return decode(F.col(ids_col))
