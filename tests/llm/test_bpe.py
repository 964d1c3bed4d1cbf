import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import bpe


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def in_pieces(encoder, text, size):
    pieces = list(encoder.pieces(text, size))
    assert "".join(p for p, _, _ in pieces) == text
    parts = [encoder.piece(p, ids, *cuts) for (p, *cuts), ids in zip(pieces, encoder.encode([p for p, _, _ in pieces]))]
    return encoder.join_all(parts).tolist()


PARTS = st.sampled_from(["a", "ab", "the", "ing", "s", "'", "'ll", "'s", " ", "  ", "\n", "1", "23", ".", "--", "=", "é", "新闻",
                         "，", "🇫🇷", "<|endoftext|>", "<|", "½", "́"])


@given(st.lists(st.tuples(PARTS, st.integers(1, 30)), max_size=12), st.integers(6, 40))
@settings(max_examples=400, deadline=None)
def test_pieces_join_to_the_tokens_of_the_whole(definition, parts, size):
    encoder = bpe._encoder(definition)
    text = "".join(p * n for p, n in parts)
    assert in_pieces(encoder, text, size) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@given(st.text("abeinorst", min_size=1, max_size=300), st.integers(8, 60))
@settings(max_examples=300, deadline=None)
def test_unsplit_runs_join_exactly(definition, text, size):
    encoder = bpe._encoder(definition)
    assert in_pieces(encoder, text, size) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_character_is_split_alike(definition):
    encoder = bpe._encoder(definition)
    assert encoder.fast
    # Each character between letters, numbers, signs and spaces; surrogates are no characters.
    texts = [f"a{c}a 1{c}1 !{c}! {c}" for c in map(chr, range(0x323B0)) if not "\ud800" <= c <= "\udfff"]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert all(ids.tolist() == e.ids for ids, e in zip(encoder.encode(texts), whole))
    assert encoder.decode([256, 50256, 220, 172]) == encoder.tokenizer.decode([256, 50256, 220, 172], skip_special_tokens=False)


def test_table_round_trip(spark, definition):
    tokenizer = bpe.load_tokenizer(spark)
    texts = [None, "", "Short text, here.", "x" * 900, "word " * 300, "新闻" * 400, "<|endoftext|>" * 60, "a1" * 500, " " * 700 + "z",
             "Short text, here."]
    df = spark.createDataFrame([(i % 9, t, "own", i) for i, t in enumerate(texts)], "doc_id long, text string, row string, TOKEN_IDS int")
    out = bpe.add_decoded_text(bpe.add_token_ids(df, tokenizer, size=200), tokenizer)
    assert out.columns == ["doc_id", "text", "row", "token_ids", "decoded"]
    rows = out.collect()
    assert sorted(r.text or "" for r in rows) == sorted(t or "" for t in texts)
    encoder = bpe._encoder(definition)
    for r in rows:
        assert r.token_ids == encoder.tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "") and r.row == "own"
    assert bpe.add_token_ids(df.limit(0), tokenizer).collect() == []
