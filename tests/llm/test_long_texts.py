"""Test that processing long texts in blocks preserves results and keeps peak memory close to the input size."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotledger.llm import bpe, language_id, text_features, words
from spotledger.llm.language_id import fit_language_model
from spotledger.llm.text_features import extract_text_features
from spotledger.llm.word_split import WordSplitter
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS, ids_of, encode_with_library

TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def network(spark):
    return fit_language_model(
        documents(
            spark, [generate_text(0, 99, lang) for lang in SYLLABLES], [*SYLLABLES]
        ),
        min_steps=20,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, st.integers(1, 9))
def test_tokens_match_library_for_any_block_size(
    tokenizer, library_tokenizer, texts, block_size
):
    with patch.object(bpe, "ENCODING_BLOCK", block_size):
        assert ids_of(tokenizer, texts) == encode_with_library(library_tokenizer, texts)


def test_blocks_do_not_split_added_tokens():
    data = np.frombuffer(b"ab <c d> ef gh", np.uint8)
    splitter = WordSplitter(np.zeros(256, np.uint8), [b"<c d>"])
    assert list(splitter.blocks(data, 1)) == [(0, 2), (2, 8), (8, 11), (11, 14)]


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, st.integers(1, 9))
def test_quality_features_are_independent_of_block_size(texts, block_size):
    texts = pa.array([text * 3 for text in texts])
    with patch.object(words, "BLOCK_BYTES", block_size), patch.object(
        text_features, "BLOCK_BYTES", block_size
    ):
        blockwise_features = extract_text_features(texts, 64)
    assert all(
        map(np.array_equal, blockwise_features, extract_text_features(texts, 64))
    )


def test_language_probabilities_are_independent_of_block_size(network):
    texts = pa.array(
        [
            generate_text(size, size, lang).encode()
            for lang in SYLLABLES
            for size in (0, 3, 200)
        ]
    )
    with patch.object(language_id, "BLOCK_WINDOWS", 3):
        blockwise_probs = network.probabilities(texts)
    assert blockwise_probs == pytest.approx(network.probabilities(texts), abs=1e-6)


def test_peak_memory_for_32_mb_text_is_under_four_times_input_size(tokenizer, network):
    passage = generate_text(0, 20_000) + "\n"
    texts = pa.array([passage * ((32 << 20) // len(passage))])
    tokenizer.encode(pa.array([b"unpack the tables"]))
    for operation in (
        tokenizer.encode,
        network.probabilities,
        lambda texts: extract_text_features(texts, 1 << 18),
    ):
        tracemalloc.start()
        try:
            operation(texts)
            assert tracemalloc.get_traced_memory()[1] < 4 * texts.nbytes
        finally:
            tracemalloc.stop()
