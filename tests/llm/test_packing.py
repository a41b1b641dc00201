"""Tests for sequence packing: token coverage, minimal padding, and grouping of related documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from spotledger.llm.batches import sizes_to_offsets
from spotledger.llm.packing import (
    CorpusStatistics,
    ShardIndex,
    assemble_sequences,
    fill_windows,
    pack_by_retrieval,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TOPICS = [
    "apple banana cherry grape lemon mango peach plum melon orange".split(),
    "violin piano trumpet guitar drum flute organ harp cello banjo".split(),
    "river mountain valley ocean desert forest glacier island canyon lake".split(),
]


def group_pieces(pieces, key_col, position_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert (
            piece[position_col] == len(groups[piece[key_col]])
            and len(piece.ids) == 4 * piece.length > 0
        )
        groups[piece[key_col]] += np.frombuffer(piece.ids, "<u4").tolist()
    return groups


def build_shard_index(docs, vocab_size):
    doc_freq = Counter(term for doc in docs for term in set(doc))
    idf = [
        math.log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        for term in range(vocab_size)
    ]
    statistics = CorpusStatistics(
        np.array(idf, np.float32), np.mean([len(doc) for doc in docs])
    )
    return (
        ShardIndex(
            np.concatenate(docs).astype(np.uint16),
            sizes_to_offsets([len(doc) for doc in docs]),
            statistics,
        ),
        idf,
    )


def test_packs_each_token_once_and_pads_only_last_window_per_shard(
    spark, tokenizer, library_tokenizer
):
    texts = (
        [generate_text(seed, 3 * seed) for seed in range(80)]
        + EDGE_CASE_TEXTS
        + [generate_text(0, 40_000)]
        + [generate_text(1, 30)] * 50
    )
    packed_df = pack_by_retrieval(
        documents(spark, texts), tokenizer, window=256, shard_tokens=20_000
    )
    pieces = packed_df.collect()
    expected = [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert group_pieces(pieces, "doc_id", "start") == dict(enumerate(expected))
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)

    sequences = group_pieces(pieces, "sequence_id", "offset")
    shards = {sequence_id >> 32 for sequence_id in sequences}
    assert max(map(len, sequences.values())) == 256 and len(shards) > 2
    assert sum(len(ids) < 256 for ids in sequences.values()) <= len(shards)
    for row in assemble_sequences(packed_df, window=256, pad_id=7).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == sequences[row.sequence_id] + [
            7
        ] * (256 - row.n_tokens)

    single_partition_df = pack_by_retrieval(
        documents(spark, texts, partitions=1),
        tokenizer,
        window=256,
        shard_tokens=20_000,
    )
    assert sorted(single_partition_df.collect()) == sorted(pieces)


def test_windows_group_documents_by_topic(spark, tokenizer):
    rng = np.random.default_rng(0)
    texts = [
        " " + " ".join(rng.choice(TOPICS[doc_id % 3], 12)) for doc_id in range(240)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in pack_by_retrieval(
        documents(spark, texts), tokenizer, window=64
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert (
        len(topics_by_sequence) > 50
        and sum(len(topics) > 1 for topics in topics_by_sequence.values()) <= 2
    )


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 40, size).tolist() for size in rng.integers(1, 30, 25)]
    (index, idf), avg_doc_length = build_shard_index(docs, 40), np.mean(
        [len(doc) for doc in docs]
    )

    def bm25_score(query, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length)
        return sum(
            idf[term] * doc.count(term) * 2.2 / (doc.count(term) + length_norm)
            for term in set(query)
        )

    for query_id, query in enumerate(docs):
        assert index.scores(query_id) == pytest.approx(
            [bm25_score(query, doc) for doc in docs], rel=1e-5
        )


def test_top_unused_neighbours_fill_window_and_split_document_seeds_next():
    docs = [[1, 2, 3], [7, 8, 9], [1, 5, 6], [1, 2, 4], [5, 6, 0]]
    pieces = list(fill_windows(build_shard_index(docs, 10)[0], [3] * 5, 8))
    assert pieces[:3] == [(0, 0, 3, 0, 0), (3, 0, 3, 0, 3), (2, 0, 2, 0, 6)]
    assert pieces[3:] == [(2, 2, 1, 1, 0), (4, 0, 3, 1, 1), (1, 0, 3, 1, 4)]


def test_pieces_match_reference_greedy_packer(spark, tokenizer, library_tokenizer):
    texts = [
        generate_text(seed, 3 + seed % 40, ("en", "de", "ja")[seed % 3])
        for seed in range(90)
    ] + ["", "?", "?"]
    docs = [
        Counter(library_tokenizer.encode(text, add_special_tokens=False).ids + [0])
        for text in texts
    ]
    doc_freq = Counter(term for doc in docs for term in doc)
    avg_doc_length = np.mean([doc.total() for doc in docs])

    def bm25_score(query, doc):
        idf = {
            t: math.log(1 + (len(docs) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in query & doc
            if t
        }
        return sum(
            idf[t]
            * doc[t]
            * 2.2
            / (doc[t] + 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length))
            for t in idf
        )

    token_doc_ids = []
    unused_ids = list(range(len(docs)))
    next_id = 0
    while unused_ids:
        unused_ids.remove(next_id)
        token_doc_ids += [next_id] * docs[next_id].total()
        seed = docs[token_doc_ids[(len(token_doc_ids) - 1) // 200 * 200]]
        next_id = max(
            unused_ids, key=lambda doc_id: bm25_score(seed, docs[doc_id]), default=None
        )
    pieces = (
        pack_by_retrieval(documents(spark, texts), tokenizer, window=200)
        .sort("sequence_id", "offset")
        .collect()
    )
    assert [
        piece.doc_id for piece in pieces for _ in range(piece.length)
    ] == token_doc_ids


def test_many_empty_documents_are_distributed_across_shards(spark, tokenizer):
    pieces_df = pack_by_retrieval(
        spark.range(200_000).selectExpr("id AS doc_id", "'' AS text"), tokenizer
    )
    shard_sizes = (
        pieces_df.groupBy(pieces_df.sequence_id.bitwiseAND(-1 << 32))
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(shard_sizes) == 200_000 and max(shard_sizes) < 17_000


def test_empty_input(spark, tokenizer):
    assert pack_by_retrieval(documents(spark, []), tokenizer).collect() == []
