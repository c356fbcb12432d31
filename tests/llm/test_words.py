import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import words

TEXTS = st.lists(st.none() | st.text(alphabet="aAbéß漢 \n\t\x0b\x00.-9", max_size=40), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.sampled_from([(words.SPACES, r"[^\x20\x09-\x0D]+"), (words.NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]))
def test_words_match_their_pattern(texts, kind):
    separators, pattern = kind
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    expected = [re.findall(pattern, fold(t)) for t in texts]
    hashes, first = words.hash_words(pa.array(texts, pa.string()), separators)
    assert np.diff(first).tolist() == [len(w) for w in expected]
    known = {}
    for word, value in zip([w for ws in expected for w in ws], hashes.tolist()):
        assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_words_longer_than_a_block_and_sliced_columns():
    long = "x" * (words.BLOCK_BYTES + 5000)
    column = pa.array(["skipped", f"a {long} b", "a", long])
    hashes, first = words.hash_words(column.slice(1), words.SPACES)
    assert np.diff(first).tolist() == [3, 1, 1]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[4]
