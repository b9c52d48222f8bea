"""Encoding with SentencePiece models equals the library's on odd texts, and pieces lead back to their bytes."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from skillmatch.llm import piece_encoding

PARTS = [" ", "  ", "▁", "\n", "\t", "a", "the", "é", "é", "ﬁ", "Ａ", "½", "中", " ", "😀", "​", "\r", "1", "12", "_",
         "²", "..", "\x00", "ſ", "ガ", "ｶﾞ", "　"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def with_rules(model: bytes, rule: str | None, **settings: bool) -> bytes:
    """The model with another character map and other treatment of white space."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    if rule:
        rules = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        spec.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    for name, value in settings.items():
        setattr(spec.normalizer_spec, name, value)
    return spec.SerializeToString()


@pytest.mark.parametrize("rule, extra, prefix", [(None, False, True), ("nmt_nfkc", True, True), ("nfkc_cf", True, False), ("nfkc", False, True)])
def test_equals_library(model, rule, extra, prefix):
    encoder = piece_encoding.PieceEncoder(with_rules(model, rule, remove_extra_whitespaces=extra, add_dummy_prefix=prefix,
                                                     escape_whitespaces=True))
    r = random.Random(5)
    texts = ["".join(r.choices(PARTS, k=r.randrange(12))) for _ in range(3000)]
    for text, (ids, bounds) in zip(texts, encoder.encode([t.encode() for t in texts], piece_encoding.KnownWords())):
        found = encoder.library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in found]
        assert len(bounds) == len(ids) + 1 and (np.diff(bounds) >= 0).all()
        # The library gives a character's bytes to the last of its pieces.
        whole = [i for i, p in enumerate(found) if not encoder.library.is_byte(p.id)]
        assert [(bounds[i], bounds[i + 1]) for i in whole] == [(found[i].begin, found[i].end) for i in whole]


def test_tables_with_odd_rows(spark, model):
    texts = [None, "", " ", "one  two", "one  two", "word " * 60_000, "x" * 50_000]
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in enumerate(texts)], "doc_id long, text string, ids int, bounds string")
    encoded = piece_encoding.encode_pieces(docs.repartition(2), model)
    rows = encoded.withColumn("decoded", piece_encoding.decoded_text(encoded, model)).collect()
    library = piece_encoding.PieceEncoder(model).library
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text) and row["decoded"] == text
        assert row["bounds"][-1] == len(text.encode()) and len(row["bounds"]) == len(row["ids"]) + 1
    assert piece_encoding.encode_pieces(docs.limit(0), model).count() == 0


def test_words_are_forgotten_when_too_many(model, monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 3)
    encoder, known = piece_encoding.PieceEncoder(model), piece_encoding.KnownWords()
    for text in ("a b c d e", "b a", "f e d c", "a"):
        assert next(encoder.encode([text.encode()], known))[0].tolist() == encoder.library.encode(text)
