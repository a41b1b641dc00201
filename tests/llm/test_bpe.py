"""Test the BPE automaton against the ``tokenizers`` library and a reference that applies merges sequentially."""

import json
import os
import random
import sys
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotledger.errors import ConfigurationError
from spotledger.llm.batches import to_binary_array, flatten, to_list_array
from spotledger.llm.bpe import decode_ids, encode_texts, load_tokenizer
from spotledger.llm.bpe_automaton import (
    compile_transition_table,
    compile_label_matcher,
    encode_words,
)
from spotledger.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"'stmdlrev aA1.\n\t\r\x00\x1c\x85\xa0é٣² 　語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def ids_of(tokenizer, texts):
    return to_list_array(
        *tokenizer.encode(pa.array([text.encode() for text in texts], pa.binary()))
    ).to_pylist()


def encode_with_library(library_tokenizer, texts):
    return [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_document_encoding_matches_library_and_round_trips(
    spark, tokenizer, library_tokenizer
):
    texts = (
        [generate_text(1, 300, lang) for lang in SYLLABLES]
        + EDGE_CASE_TEXTS
        + ["it's <|endoftext|>'s  over"] * 2
    )
    texts += [
        generate_text(2, 60_000),
        generate_text(3, 5000).replace(" ", ""),
        "=" * 1001,
        " " * 700 + "x",
    ]
    encoded_df = encode_texts(documents(spark, texts), tokenizer, with_decoded=True)
    encoded_by_id = index_by_id(encoded_df)
    decoded_by_id = index_by_id(decode_ids(encoded_df, tokenizer))
    for doc_id, ids in enumerate(
        encode_with_library(library_tokenizer, [text or "" for text in texts])
    ):
        assert encoded_by_id[doc_id].ids == ids
        assert (
            encoded_by_id[doc_id].decoded
            == decoded_by_id[doc_id].decoded
            == (texts[doc_id] or "")
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_batch_encoding_matches_library_for_arbitrary_texts(
    tokenizer, library_tokenizer, texts
):
    assert ids_of(tokenizer, texts) == encode_with_library(library_tokenizer, texts)


def test_pre_tokenization_matches_library_across_unicode(tokenizer, library_tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode + 1, 97),
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    data, offsets = flatten(pa.array([text.encode()]))
    words = (
        to_binary_array(data, tokenizer.tables.splitter.word_bounds(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )
    assert words == [
        text[start:stop]
        for _, (start, stop) in library_tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [b"\0", b"\1", b"\2"]
    merges = []
    while len(merges) < 25:
        left, right = (
            min(rng.randrange(len(vocab)), rng.randrange(len(vocab))) for _ in "lr"
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    transitions, used_tokens = compile_transition_table(len(vocab), range(3), merges)
    for a, b in product(used_tokens, used_tokens):
        assert transitions.leave(transitions.target[a], b) == (
            reference_bpe_merge(vocab[a] + vocab[b], merges) == [a, b]
        )

    matcher = compile_label_matcher(
        len(vocab), {vocab[token]: token for token in used_tokens}
    )
    words = vocab + [b"".join(rng.choices(vocab, k=size)) for size in [*range(40), 400]]
    token_ids = to_list_array(
        *encode_words(transitions, matcher, *flatten(pa.array(words)))
    )
    assert token_ids.to_pylist() == [
        reference_bpe_merge(word, merges) for word in words
    ]


def test_decoding_matches_library_for_arbitrary_ids(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(0)
    id_lists = [
        rng.choices(range(limit), k=30) for limit in [256, 50_257, 60_000] * 20
    ] + [[], [50_256]]
    df = spark.createDataFrame(
        [*enumerate(id_lists), (-1, None), (-2, [64, None])],
        "doc_id long, ids array<int>",
    )
    expected = {
        doc_id: library_tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(id_lists)
    }
    assert dict(decode_ids(df, tokenizer).collect()) == expected | {-1: "", -2: "a"}


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # Synthetic text with deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF20E282' AS string) AS text")
    assert encode_texts(docs_df, tokenizer, with_decoded=True).first().decoded == "a� �"


def test_handles_empty_input_and_null_text(spark, tokenizer):
    assert encode_texts(documents(spark, []), tokenizer).collect() == []
    assert encode_texts(
        documents(spark, [None]), tokenizer, with_decoded=True
    ).collect() == [(0, [], "")]


def test_job_does_not_unpack_tokenizer_tables_on_driver(spark, tokenizer_dir):
    path = Path(tokenizer_dir, TOKENIZER_FILE)
    text = generate_text(0, 50)
    spark_tokenizer = load_tokenizer(path, spark)
    assert [
        encode_texts(documents(spark, [text]), spark_tokenizer).first().ids
    ] == ids_of(load_tokenizer(path), [text])
    assert "tables" not in vars(spark_tokenizer)


@pytest.mark.parametrize("in_task", [False, True])
def test_rejects_unsupported_vocabularies(spark, library_tokenizer, tmp_path, in_task):
    session = spark if in_task else None
    with pytest.raises(ConfigurationError, match="byte-level"):
        load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), session)
    spec = json.loads(library_tokenizer.to_str())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ConfigurationError, match="made before"):
        load_tokenizer(tmp_path / "reversed.json", session)
