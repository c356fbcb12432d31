import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import bpe

SOURCE = bpe.read_vocabulary()
PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
PIECES = st.sampled_from(["a", "aa", "the", "ing", " ", "  ", "\n", "'s", "'", "!?", "é", "漢字", "😀", "07", "<|endoftext|>", "\x85", "\x1c"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=60).map("".join), st.sampled_from([2, 5, 16]))
def test_tree_encoding_equals_the_plain_one(text, leaf):
    codec = bpe.Codec(SOURCE, leaf_chars=leaf)
    expected = PLAIN.encode(text, add_special_tokens=False).ids
    assert codec.encode(text) == expected
    assert codec.encode_to_array(text).tolist() == expected
    assert codec.decode(expected) == PLAIN.decode(expected, skip_special_tokens=False) == text


def test_ordinary_texts_are_not_split_to_look_for_long_pieces():
    class Text(str):
        def split(self, *args):
            raise AssertionError("split")

    codec = bpe.Codec(SOURCE, leaf_chars=16)
    assert not codec._has_long_piece(Text("some short words " * 50))
    for start in range(40):
        for piece in ("x" * 16, "\n" * 16):
            assert codec._has_long_piece("ab " * start + "c" * (start % 3) + piece + " d")


def test_long_unbroken_texts():
    codec = bpe.Codec(SOURCE)
    for text in ["a" * 50_000, "x" + " " * 50_000 + "y", "abcé" * 9_000, "漢字" * 9_000]:
        assert codec.encode(text) == PLAIN.encode(text, add_special_tokens=False).ids


def test_long_mixed_white_space():
    text = "a\n" + "\n \n\t\u3000" * 400_000 + " b"
    assert bpe.Codec(SOURCE).encode(text) == PLAIN.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_columns(spark):
    docs = spark.createDataFrame([(1, "one two", "k", 0), (1, None, None, 0), (None, "", "k", 0)], "doc_id long, text string, extra string, token_ids int")
    ids = bpe.encode_texts(docs, SOURCE)
    assert ids.columns == ["doc_id", "extra", "token_ids"]
    rows = ids.select("token_ids", bpe.decode(ids["token_ids"], SOURCE).alias("t"), bpe.id_bytes(ids["token_ids"]).alias("b")).collect()
    assert [r.t for r in rows] == ["one two", "", ""]
    assert rows[0].b == b"".join(i.to_bytes(4, "little") for i in rows[0].token_ids)
    assert bpe.encode_texts(docs.where("false"), SOURCE).count() == 0
