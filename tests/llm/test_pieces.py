"""Pieces against the sentencepiece library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from crmlens.llm import pieces

ODD = ["a", "don't", " ", "  ", "   ", "\n", "\t", "\r\n", " ", "　", "é", "é", "12", "!!", "<s>", "</s>", "<0x41>", "日本", "\x1c", "\x00", "word", "▁", "ﬁ", "㍿", "Ａ", "🙂", "​", "z" * 40]


def texts(n):
    rng = random.Random(0)
    return ["", " ", "   ", "​", "a b", *("".join(rng.choices(ODD, k=rng.randint(1, 40))) for _ in range(n))]


def with_rules(name, trims=True):
    """The model with another set of normalisation rules."""
    rules = dict(pieces.fields(sentencepiece.SentencePieceNormalizer(rule_name=name).serialized_model_proto()))[3]
    size, n = len(rules), []
    while size:
        n.append(size & 127 | (128 if size > 127 else 0))
        size >>= 7
    return pieces.piece_model() + bytes([0x1A, *n]) + rules + (bytes([0x1A, 2, 0x20, 1]) if trims else b"")


@pytest.mark.parametrize("rules,trims", [(None, False), ("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)])
def test_ids_equal_the_librarys_own(rules, trims):
    model = with_rules(rules, trims) if rules else pieces.piece_model()
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    offsets, ids, _, _ = encoder.encode(texts(2000))
    for text, a, b in zip(texts(2000), offsets[:-1], offsets[1:], strict=True):
        assert encoder.normalise(text)[0] == library.normalize(text), repr(text)
        assert ids[a:b].tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)


def test_spans_hold_the_bytes_of_their_pieces():
    encoder = pieces.PieceEncoder(pieces.piece_model())
    for text in texts(500):
        data, (_, ids, starts, ends) = text.encode(), encoder.encode([text])
        assert b"".join(data[a:b] for a, b in zip(starts, ends)) == data
        for i, a, b in list(zip(ids.tolist(), starts, ends))[2:-1]:
            if not encoder.own.is_byte(i):
                assert data[a:b].decode().replace(" ", pieces.SPACE) == encoder.own.id_to_piece(i)


def test_replaced_characters_keep_their_source():
    encoder = pieces.PieceEncoder(with_rules("nmt_nfkc"))
    text = "x ㍿  ﬁne"
    _, _, starts, ends = encoder.encode([text])
    spans = [text.encode()[a:b].decode() for a, b in zip(starts, ends)]
    assert "".join(dict.fromkeys(s.strip() for s in spans)).replace(" ", "") in ("x㍿ﬁne", "x㍿ﬁnene") and " ".join(spans).count("㍿") > 1


def test_every_document_is_encoded(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "  two words ", None), (None, "long " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.encoded(docs, pieces.piece_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.piece_model())
    whole = sorted((i or 0, library.decode(library.encode(t or "")), 2 + len(library.encode(t or ""))) for i, t, _ in rows)
    assert sorted((r.doc_id or 0, r.decoded, len(r.ids) // 4) for r in found.collect()) == whole
    assert pieces.encoded(docs.limit(0), pieces.piece_model()).count() == 0


def test_checksums_of_a_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.piece_model())
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.document_pieces(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert found[row.doc_id] == (len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest())
