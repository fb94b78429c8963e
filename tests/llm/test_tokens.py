from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from reelstrata.llm import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, plain_ids, generate_text

TEXT_FRAGMENTS = [
    *"aB1 \n\t\r.,!:'é<  　́\x85\x00я",
    "'s",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
    "q" * 21,
]


@cache
def encoder(name):
    return tokens.Encoder(Tokenizer.from_file(tokens.resolve_tokenizer_path(name)))


def encode_to_id_lists(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=400)
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).cuts_texts
    assert encode_to_id_lists(encoder(name), texts) == [
        plain_ids(name, text, 7) for text in texts
    ]


def test_encoding_is_correct_when_segment_cache_overflows(monkeypatch):
    for name, value in {
        "_MOST_SEGMENTS": 200,
        "_SEGMENTS_AT_ONCE": 64,
        "_SLOT_BITS": 8,
    }.items():
        monkeypatch.setattr(tokens, name, value)
    small_cache_encoder = tokens.Encoder(
        Tokenizer.from_file(tokens.resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    texts = [generate_text(seed, 500, 400) for seed in range(5)]
    assert encode_to_id_lists(small_cache_encoder, texts) == [
        plain_ids("byte_bpe_50k.json", text, 7) for text in texts
    ]


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    full_text_encoder = tokens.Encoder(tokenizer)
    assert not full_text_encoder.cuts_texts
    assert encode_to_id_lists(full_text_encoder, ["One, two."]) == [
        [*tokenizer.encode("One, two.").ids, 7]
    ]
