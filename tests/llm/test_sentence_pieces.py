"""SentencePiece encoding and decoding against the library itself."""

from __future__ import annotations

import hashlib

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from dailypanel.llm.sentence_pieces import PieceEncoder, character_map, decode_pieces, default_model, encode_pieces

from .texts import corpus, table

#: Odd white space, ligatures, full-width letters, combining marks and characters without a piece.
ODD = [
    "  two  spaces  ", " ", "", "▁a ▁ b", "ﬁne ＡＢＣ ①② ㍿", "éé á̧", "½ ﷺ x", "a　b  c",
    "\x00 zero\x00", "tab\tline\n\n  x", "日本語🙂‍🙂 ñ", "ｶﾞｷﾞ ﾊﾟ", "가각 각", "­​﻿", "x" * 3000, "a a a a",
]


@pytest.fixture(scope="module")
def mapping_model(tmp_path_factory):
    """The model file with a character map that rewrites many characters and
    with single spaces only."""
    with open(default_model(), "rb") as file:
        model = ModelProto.FromString(file.read())
    rules = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path_factory.mktemp("model") / "mapping.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def check(path: str, texts: list[str]) -> None:
    library, own = SentencePieceProcessor(model_file=path), PieceEncoder(path, remembered=20)
    for text, (ids, starts, ends) in zip(texts, own.encode(texts) if texts else ()):
        assert ids.tolist() == library.encode(text), text
        spans = [(piece.begin, piece.end) for piece in library.encode(text, return_type="proto").pieces]
        assert list(zip(starts.tolist(), ends.tolist())) == spans, text


def test_pieces_and_spans_match_the_library():
    check(default_model(), ODD + [t or "" for _, t in corpus()])


def test_character_maps_are_applied_like_the_library_does(mapping_model):
    check(mapping_model, ODD + [t or "" for _, t in corpus()])


def test_no_character_map_replaces_nothing():
    assert character_map(b"") == {}


def test_documents_are_encoded_and_decoded(spark):
    rows = corpus() + [(400 + k, t) for k, t in enumerate(ODD)]
    library = SentencePieceProcessor(model_file=default_model())
    encoded = encode_pieces(table(spark, rows), default_model())
    got = decode_pieces(encoded, default_model()).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or "")) if t else "") for i, t in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert encode_pieces(table(spark, rows).limit(0), default_model()).collect() == []


def test_digests_are_those_of_the_library(spark, tmp_path):
    from dailypanel.llm.sentence_pieces import piece_digests

    rows = corpus()
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_file=default_model())
    digest = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
    want = []
    for i, text in rows:
        ids = library.encode(text or "")
        want.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids) if ids else "")))
    assert sorted(map(repr, map(tuple, piece_digests(spark, str(tmp_path)).collect()))) == sorted(map(repr, want))
