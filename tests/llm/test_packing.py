"""Packing as an exact round trip of token ids."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from talentsieve.llm.packing import default_vocabulary, differencing, encode, fill_windows, pack_documents, tokenizer


def test_ids_equal_those_of_the_tokenizers_file():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = tokenizer(default_vocabulary())
    texts = ["", "It's  a\n\n test 123", "été \x1c\x85　 x", "a" * 5000, "<|endoftext|> said", "".join(map(chr, range(0x2100)))]
    for text in texts:
        assert encoding.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [16, 1024])
def test_pieces_rebuild_every_document(spark, capacity):
    texts = [None, "", "word", "many words " * 900, "word", "ok then " * 40] + [f"line {k}\n" * (k % 37) for k in range(300)]
    rows = [(k, text, "other") for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = pack_documents(frame, default_vocabulary(), capacity).collect()
    encoding, documents, sequences = tokenizer(default_vocabulary()), {}, {}
    for piece in pieces:
        documents.setdefault(piece.doc_id, []).append(piece)
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for doc_id, text, _ in rows:
        parts = sorted(documents[doc_id], key=lambda p: p.start)
        assert [p.start for p in parts] == list(np.cumsum([0] + [p.length for p in parts])[:-1])
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*encoding.encode(text or "", allowed_special="all"), 0]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == list(np.cumsum([0] + [p.length for p in parts])[:-1])
        assert sum(p.length for p in parts) <= capacity


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).count() == 0


def test_differencing_balances_and_windows_stay_nearly_full():
    assert sorted(np.bincount(differencing(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    lengths = np.random.default_rng(2).integers(1, 257, 2000)
    windows = np.bincount(fill_windows(lengths, 1024), lengths)
    assert windows.max() <= 1024 and windows.sum() == lengths.sum()
    assert len(windows) * 1024 < 1.01 * lengths.sum() + 1024
    assert fill_windows(np.array([5]), 1024).tolist() == [0]


def test_long_white_space_has_the_ids_of_the_pattern():
    encoding = tokenizer(default_vocabulary())
    for space in (" " * 150_000, " \n\t\u3000" * 40_000, "\n" * 120_000):
        for text in (f"one{space}two", f"{space}two  three{space}", f"a{space}<|endoftext|>{space}.", space):
            assert encode(encoding, text).tolist() == encoding.encode(text, allowed_special="all")
    ids = encode(encoding, "one" + " " * 2_000_000 + "two")
    assert encoding.decode(ids.tolist()) == "one" + " " * 2_000_000 + "two"
