import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelstrata.llm.arrays import find_hash_positions, rolling_hashes
from reelstrata.llm.tasks import pieces
from reelstrata.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words


@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=60)))
@example(
    [
        *EDGE_CASE_TEXTS,
        " ".join("a" * size + suffix for size in range(45) for suffix in "\x00bc"),
    ]
)
@settings(deadline=None)
def test_words_and_hashes_match_reference_split(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert [words.between(i, i + 1) for i in range(len(words))] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(st.lists(st.integers(1, 2), max_size=80), st.integers(1, 13))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 300)), st.lists(st.integers(0, 300), max_size=5))
def test_find_hash_positions_returns_all_matches(values, targets):
    positions = find_hash_positions(
        np.array(values, np.uint64), np.array(targets, np.uint64)
    )
    assert positions.tolist() == [
        i for i, value in enumerate(values) if value in targets
    ]


def test_chunks_cover_all_rows_within_size_limit():
    texts = pa.array(["x" * 700, None, "", "y" * 9000, *["z" * 300] * 20])
    chunks = [texts[row_slice].to_pylist() for row_slice in pieces(texts, 2000)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 2000 for chunk in chunks)
    assert pieces(texts[:0]) == []
