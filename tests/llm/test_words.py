import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm.words import Words
from tests.llm.corpus import split_words

PIECES = st.sampled_from(
    ["a", "b", "\0", "é", "\xa0", "x" * 7, "x" * 15, " ", "\t", "\n"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES).map("".join))


@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    batched = Words.split(pa.array(["sliced off", *texts], pa.string())[1:])
    per_text = [Words.split(pa.array([text], pa.string())) for text in texts]
    words = batched.values.to_pylist()
    hashes = batched.hashes().tolist()
    assert words == [word for text in texts for word in split_words(text)]
    assert batched.counts.tolist() == [len(split_words(text)) for text in texts]
    assert hashes == [value for part in per_text for value in part.hashes().tolist()]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
