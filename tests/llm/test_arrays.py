import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roomlake.llm.arrays import Words, ngram_hashes, row_sums, iter_text_slices

TEXTS = st.lists(st.text("ab \n\x0b\x00é😀\xa0", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    tokenized = Words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(rb"[^\x20\x09-\x0d]+", text.encode()) for text in texts]
    flattened = [word for words in expected for word in words]
    assert tokenized.values().to_pylist() == flattened
    assert np.diff(tokenized.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(flattened, tokenized.hashes())))
        == len(set(flattened))
        == len(set(tokenized.hashes()))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, size):
    tokenized = Words(pa.array(texts))
    hashes, _ = ngram_hashes(tokenized.hashes(), tokenized.offsets, size)
    word_lists = [text.encode().split() for text in texts]
    ngrams = [
        tuple(w[i : i + size])
        for w in word_lists
        for i in range(max(len(w) - size + 1, 1))
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_slices_do_not_split_texts_and_row_sums_handle_empty_rows():
    slices = iter_text_slices(pa.array(["aa", "b", "toolong", "", "c"]), limit=3)
    assert [(rows.start, rows.stop) for rows in slices] == [(0, 2), (2, 3), (3, 5)]
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
