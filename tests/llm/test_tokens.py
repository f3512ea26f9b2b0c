"""Token operators against the libraries whose vocabularies they read."""

from __future__ import annotations

import base64
import hashlib
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pairmill.llm import byte_bpe, piece_counts, token_files
from pairmill.llm.tables import tokenizer_file
from pairmill.session import fresh_dir

TEXTS = ["", "Hello, world!  It's fine.\n\nBye", "a" * 3000, "ab" * 999, " " * 500 + "x", "<|endoftext|> <s>",
         "É é ß ſ K Σ ΑΣ. ŉ ª ² 12,5", "中文字符" * 50, "🎉🎉 x\x1cy\xa0z", "the The THE the. the, don't 'S"]
ANY_TEXT = st.text(st.sampled_from("abtheING '.,\n ▁é文🎉0<|>s"), max_size=60)


@pytest.fixture(scope="module")
def tiktoken_library():
    lines = map(bytes.split, tokenizer_file("byte_bpe_50k.tiktoken").splitlines())
    ranks = {base64.b64decode(a): int(b) for a, b in lines}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, documents, odd, tiktoken_library):
    ranks = byte_bpe.shared_ranks(spark)
    docs = documents(list(enumerate(TEXTS, 100))).union(odd)
    rows = byte_bpe.encode_documents(docs, ranks).withColumn("data", byte_bpe.decode(F.col("ids"), ranks)).collect()
    texts = [row.text or "" for row in docs.collect()]
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        want = tiktoken_library.encode_ordinary(text)
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert hashlib.sha256(row.data).digest() == hashlib.sha256(text.encode()).digest()


@settings(max_examples=200, deadline=None)
@given(ANY_TEXT)
def test_any_text_joins_to_the_library_encoding(tiktoken_library, text):
    table = byte_bpe._ids(tokenizer_file("byte_bpe_50k.tiktoken"))
    data = text.encode()
    if data:
        joined = [table.ranks[token] for token in table.encoded(data)]
        assert joined == tiktoken_library._encode_single_piece(data)


def test_counts_equal_the_library(spark, documents, odd):
    docs = documents(list(enumerate(TEXTS, 100))).union(odd)
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    rows = piece_counts.count_tokens(docs, piece_counts.shared_model(spark), limit=40).collect()
    for row, text in zip(rows, [row.text or "" for row in docs.collect()], strict=True):
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 40)


@settings(max_examples=200, deadline=None)
@given(ANY_TEXT)
def test_any_text_is_counted_as_the_library_does(text):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert piece_counts._counts(model).count(text) == len(library.encode(text))


def test_token_files_hold_the_library_ids_in_id_order(spark, documents, odd, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 50)
    docs = documents(list(enumerate(TEXTS, 100))).union(odd)
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(docs, path, token_files.shared_tokenizer(spark), end_id=2)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda row: row.start)
    library = tokenizers.Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    want = sorted((row.doc_id if row.doc_id is not None else -1, crc32(np.array(
        [*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for row in docs.collect())
    assert [row.doc_id if row.doc_id is not None else -1 for row in rows] == [doc_id for doc_id, _ in want]
    assert sorted((row.doc_id if row.doc_id is not None else -1, crc32(row.ids)) for row in rows) == want
    assert [row.start for row in rows] == np.cumsum([0, *[row.n_tokens for row in rows]])[:-1].tolist()


@pytest.fixture(scope="module")
def word_library():
    return tokenizers.Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())


def word_ids(text):
    table = token_files._words(tokenizer_file("word_bpe_49k.json"))
    return np.frombuffer(b"".join(map(table.__getitem__, text.encode().split())), "<u4").tolist()


@pytest.mark.parametrize("text", ["PARTİSİ.", "TEDAVİ!", "İstanbul.", "PARTİSİ", "HAREKET PARTİSİ, ΟΔΟΣ. ΟΔΟΣ"])
def test_capitals_with_unusual_small_forms(word_library, text):
    assert word_ids(text) == word_library.encode(text, add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text(st.sampled_from("aezIİıΣσςßẞŉǅéÉK\u0301\u0307\u0323.,!?'-<|>s1文\u200d\u00a0 \n"), max_size=9) | st.sampled_from(
    ["<|endoftext|>", "<s>", "</s>", "[UNK]", "The.", "the!"]), max_size=6))
def test_any_words_have_the_library_ids(word_library, parts):
    for text in (" ".join(parts), "".join(parts)):
        assert word_ids(text) == word_library.encode(text, add_special_tokens=False).ids


def test_empty_table_makes_an_empty_file_set(spark, documents):
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(documents([]), path, token_files.shared_tokenizer(spark), end_id=2)
    assert token_files.read_tokens(spark, path).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 600), max_size=1500), st.data())
def test_any_range_is_read_directly(ids, data):
    levels = token_files.pack(np.array(ids, np.uint32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert token_files.unpack(levels, start, stop).tolist() == ids[start:stop]
