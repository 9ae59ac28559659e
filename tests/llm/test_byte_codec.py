"""Token ids against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from croplake.llm import byte_codec, queries


def made_texts():
    rng = random.Random(3)
    pieces = ["a", "don't", "WORD", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x1f", "　", "汉字", "é", "🙂", "123", "'s", "<|endoftext|>", "#$%", "\r\n", "."]
    return ["", " ", "\n\n", "x ", " x"] + ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(800)]


def test_parts_change_nothing(monkeypatch):
    """Parts of very few characters give the ids of whole texts."""
    codec = byte_codec.codec(byte_codec.rank_path())
    texts = made_texts()
    whole = [codec.encode(t) for t in texts]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for text, ids in zip(texts, whole):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    monkeypatch.setattr(byte_codec, "PART_CHARS", 3)
    monkeypatch.setattr(byte_codec, "_LONG_SPACE", re.compile(f"[{byte_codec._SPACE}]{{3,}}"))
    for text, ids in zip(texts, whole):
        assert "".join(p for p, _ in byte_codec.text_parts(text)) == text
        assert codec.encode(text) == ids, repr(text)
        assert codec.decode(ids) == text.encode()


def test_very_long_texts():
    codec = byte_codec.codec(byte_codec.rank_path())
    for text in (" " * 3_000_000, "a" + "\n " * 1_000_000 + "b", "word " * 400_000, "汉字" * 500_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_rows_and_columns(spark):
    rows = [(1, None, "kept", b"old"), (2, "", "kept", b"old"), (3, "Some text.", None, None), (3, "Some text.", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids binary")
    coded = byte_codec.encode(docs)
    assert [(r.doc_id, len(r.ids), r.decoded) for r in coded.orderBy("doc_id").collect()] == [(1, 0, "kept"), (2, 0, "kept"), (3, 12, None), (3, 12, None)]
    assert [bytes(r.decoded) for r in byte_codec.decode(coded).orderBy("doc_id").collect()] == [b"", b"", b"Some text.", b"Some text."]
    assert byte_codec.decode(byte_codec.encode(docs.limit(0))).count() == 0


def test_digests(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.encoded_documents(spark, folder).collect()
    assert len(found) == len(texts)
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in found)
