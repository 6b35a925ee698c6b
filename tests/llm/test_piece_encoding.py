"""Piece encoding against the sentencepiece library's own ids, spans and decoding."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from staryard.llm import piece_encoding
from staryard.llm.piece_encoding import PieceCoder, decode_pieces, encode_pieces, message_fields

PARTS = [" ", "  ", "a", "b", "the", "é", "漢", "\n", "\t", "▁", "𝒳", "ﬁ", "Ａ", "é", "　", "\x00", "<s>", "ing", "가", "각", "​", "½"]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def length_prefixed(data: bytes) -> bytes:
    size, out = len(data), b""
    while size > 127:
        out, size = out + bytes([size & 127 | 128]), size >> 7
    return out + bytes([size]) + data


@pytest.fixture(scope="module", params=[None, "nmt_nfkc", "nfkc_cf"])
def character_map(request) -> bytes:
    """Field 2 of the normalizer's settings: a compiled character map, or nothing."""
    if request.param is None:
        return b""
    settings = dict(message_fields(SentencePieceNormalizer(rule_name=request.param).serialized_normalizer_spec()))
    return bytes([2 << 3 | 2]) + length_prefixed(settings[2])


@pytest.mark.parametrize("prefix, tidy", [(1, 0), (1, 1), (0, 0), (0, 1)])
def test_ids_and_spans_equal_the_library(character_map, prefix, tidy, monkeypatch):
    with open(model_path(), "rb") as file:
        model = file.read() + bytes([3 << 3 | 2]) + length_prefixed(character_map + bytes([3 << 3, prefix, 4 << 3, tidy]))
    library, coder, chooser = SentencePieceProcessor(model_proto=model), PieceCoder(model), random.Random(5)
    for k in range(600):
        monkeypatch.setattr(piece_encoding, "PART", 3 if k % 2 else 1 << 18)  # also in many small parts
        text = "".join(chooser.choices(PARTS, k=chooser.randrange(14)))
        found = list(zip(*(column.tolist() for column in coder.encode(text))))
        assert found == [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces], text
        ids = [chooser.choice([0, 1, 2, 35, 131, 150, 230, 259, 29871, chooser.randrange(32_000)]) for _ in range(k % 8)]
        assert coder.decode(ids) == library.decode(ids), ids


def test_encoded_rows(spark):
    rows = [(1, "  Two  words é漢", 5), (2, None, 5), (3, "", 5), (None, "x", 5), (1, "  Two  words é漢", 5), (4, "long " * 100_000, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = encode_pieces(frame, model_path())
    found = found.withColumn("decoded", decode_pieces(model_path())("ids")).collect()
    library = SentencePieceProcessor(model_file=model_path())
    expected = [(i, library.encode(text or "", add_bos=True, add_eos=True), text or "") for i, text, _ in rows]
    assert sorted([(r.doc_id, r.ids, r.decoded) for r in found], key=str) == sorted(expected, key=str)
    row = next(r for r in found if r.doc_id == 1)
    data = rows[0][1].encode()
    assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends)) == data
    assert encode_pieces(frame.limit(0), model_path()).count() == 0
