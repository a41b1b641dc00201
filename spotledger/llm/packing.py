"""Pack related documents into training sequences using BM25 retrieval.

1. Documents are tokenized once. Tokens also serve as search terms, so the size of the corpus-wide term statistics is
   bounded by the vocabulary.
2. The index is sharded by document. Documents are ordered by a MinHash of their terms, which co-locates those with
   similar vocabulary, then range-partitioned into shards with bounded token and document counts. A skewed MinHash
   value spans several shards.
3. Each shard builds an inverted index. A window starts with a seed document and is filled with its highest-scoring
   unused neighbours. A document that overflows is split and its remainder seeds the next window, so only the last
   window of a shard needs padding.

Tokens are shuffled once, and the result is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotledger.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    split_into_chunks,
    flatten,
    map_slices,
    concat_ranges,
    find_run_offsets,
)
from spotledger.llm.bpe import ENCODING_SLICE_BYTES, Tokenizer, to_tokenizer_input
from spotledger.llm.rows import select_with_id, deduplicate_by_id
from spotledger.operators.frames import total
from spotledger.workspace import stage

# Standard BM25 parameters: term-frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Longer documents are indexed and sharded in chunks, so that no single document exceeds a shard's capacity.
MAX_CHUNK_TOKENS = 1 << 16
# A document's topic key is the concatenation of two 8-bit MinHash values.
NUM_TOPIC_HASHES = 2
# Terms in more than 1 / DENSE_TERM_DIVISOR of a shard's documents use dense posting lists, with one entry per document.
DENSE_TERM_DIVISOR = 16

CHUNKS_SCHEMA = (
    "id long, start long, doc_tokens long, size long, topic long, tokens binary"
)
PIECES_SCHEMA = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics for BM25 scoring."""

    idf: np.ndarray
    mean_size: float


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    window: int = 1024,
    end_id: int = 0,
    shard_tokens: int = 2_000_000,
    shard_docs: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents, each terminated by ``end_id``, into pieces packed into sequences of ``window`` tokens.

    Each piece has its ``start`` in the document, its ``length``, the document's ``doc_tokens``, its ``sequence_id`` and
    ``offset`` in that sequence, and its token ``ids`` as little-endian unsigned 32-bit integers. Every token belongs to
    exactly one piece.

    The query consists of all terms in the seed document. Ties are broken by the smaller id, and a seed with no unused
    neighbour is followed by the unused document with the smallest id. Null or empty text becomes the single token
    ``end_id``, duplicate texts are packed normally, and empty input returns no pieces. Rows are deduplicated by id,
    keeping the text that sorts last.
    """
    vocab_size = max(tokenizer.size, end_id + 1)
    token_dtype = np.min_scalar_type(vocab_size - 1)
    texts = deduplicate_by_id(
        select_with_id(docs, id_col, text=to_tokenizer_input(text_col))
    )
    tokenize = partial(_tokenize, tokenizer, end_id, vocab_size, token_dtype)
    chunks = stage(
        map_slices(texts, tokenize, CHUNKS_SCHEMA, "text", ENCODING_SLICE_BYTES),
        "tokens",
    )

    load_expr = f"sum(greatest(size, {shard_tokens // shard_docs}))"
    topics = (
        total(chunks, ["topic"], tokens="sum(size)", parts="count(*)", load=load_expr)
        .toArrow()
        .sort_by("topic")
    )
    statistics = _compute_corpus_statistics(chunks, topics, vocab_size, token_dtype)
    statistics.idf[end_id] = 0

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, token_dtype, statistics, window)

    pieces = (
        _assign_topic_shards(chunks, topics, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack, PIECES_SCHEMA)
    )
    return pieces.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``n_tokens`` and the token ``ids`` padded to ``window``."""
    sorted_expr = "array_sort(collect_list(struct(offset, ids))).ids"
    concat_expr = (
        f"aggregate({sorted_expr}, X'', (so_far, piece) -> concat(so_far, piece))"
    )
    padded_expr = (
        f"rpad({concat_expr}, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return total(pieces, ["sequence_id"], n_tokens="sum(length)", ids=padded_expr)


class ShardIndex:
    """BM25 inverted index for one shard. Documents are identified by their position in the shard."""

    def __init__(
        self, tokens: np.ndarray, bounds: np.ndarray, statistics: CorpusStatistics
    ) -> None:
        self.size = len(bounds) - 1
        docs, self.terms, term_freqs = _count_terms(tokens, bounds, len(statistics.idf))
        self.doc_bounds = find_run_offsets(docs).tolist()
        length_norm = (
            K1 * (1 - B + B * np.diff(bounds) / statistics.mean_size)
        ).astype(np.float32)
        term_freqs = term_freqs.astype(np.float32)
        weights = (
            statistics.idf.take(self.terms)
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm.take(docs))
        )

        doc_freqs = np.bincount(self.terms)
        self.is_common = doc_freqs * DENSE_TERM_DIVISOR > self.size
        self.common_row, is_dense = np.cumsum(self.is_common) - 1, self.is_common.take(
            self.terms
        )
        self.common_weights = np.zeros((self.is_common.sum(), self.size), np.float32)
        self.common_weights[
            self.common_row.take(self.terms[is_dense]), docs[is_dense]
        ] = weights[is_dense]

        term_order = np.flatnonzero(~is_dense)[
            np.argsort(self.terms[~is_dense], kind="stable")
        ]
        self.posted_docs = docs[term_order]
        self.posted_weights = weights[term_order]
        self.list_sizes = np.where(self.is_common, 0, doc_freqs)
        self.list_starts = sizes_to_offsets(self.list_sizes)

    def scores(self, seed: int) -> np.ndarray:
        """Return the BM25 score of every document, using all terms in the seed document as the query."""
        query = self.terms[self.doc_bounds[seed] : self.doc_bounds[seed + 1]].astype(
            np.intp
        )
        postings = concat_ranges(self.list_starts[query], self.list_sizes[query])
        sparse_scores = np.bincount(
            self.posted_docs[postings], self.posted_weights[postings], self.size
        )
        return sparse_scores + self.common_weights[
            self.common_row[query[self.is_common[query]]]
        ].sum(axis=0)


def fill_windows(
    index: ShardIndex, sizes: list[int], window: int
) -> Iterator[tuple[int, ...]]:
    """Greedily pack a shard into windows, yielding pieces as ``(document, start, length, window index, offset)``."""
    penalty = np.zeros(len(sizes))
    doc = seed = num_packed = 0
    scores = None
    for _ in sizes:
        start = 0
        while start < sizes[doc]:
            window_index, offset = divmod(num_packed, window)
            if offset == 0:
                seed, scores = doc, None
            length = min(sizes[doc] - start, window - offset)
            yield doc, start, length, window_index, offset
            start = start + length
            num_packed = num_packed + length
        if scores is None:
            scores = index.scores(seed) + penalty
        scores[doc] = penalty[doc] = -np.inf
        doc = int(scores.argmax())


def _tokenize(
    tokenizer: Tokenizer,
    end_id: int,
    vocabulary: int,
    stored: np.dtype,
    batch: pa.RecordBatch,
) -> dict:
    tokens, bounds = tokenizer.encode(batch["text"])
    tokens = np.insert(tokens.astype(stored), bounds[1:], end_id)
    doc_tokens = np.diff(bounds) + 1
    doc, start, size = split_into_chunks(doc_tokens, MAX_CHUNK_TOKENS)
    bounds = sizes_to_offsets(size)
    topic = np.zeros(len(size), np.int64)
    for seed in range(NUM_TOPIC_HASHES):
        ranks = np.random.default_rng(seed).permutation(vocabulary).astype(stored)
        topic = topic << 8 | np.minimum.reduceat(ranks[tokens], bounds[:-1]) & 0xFF
    return {
        "id": batch["id"].take(doc),
        "start": start,
        "doc_tokens": doc_tokens[doc],
        "size": size,
        "topic": topic,
        "tokens": to_binary_array(tokens, bounds),
    }


def _read_tokens(
    column: pa.Array | pa.ChunkedArray, stored: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten(column)
    return data.view(stored), bounds // stored.itemsize


def _count_terms(
    tokens: np.ndarray, bounds: np.ndarray, vocabulary: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (document, term) pairs and their counts, sorted by document and then by term."""
    term_bits = vocabulary.bit_length()
    keys = (
        np.arange(len(bounds) - 1, dtype=np.min_scalar_type(len(bounds) << term_bits))
        << term_bits
    )
    keys = np.repeat(keys, np.diff(bounds)) | tokens
    keys.sort()
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return (
        keys >> term_bits,
        (keys & (1 << term_bits) - 1).astype(tokens.dtype),
        np.diff(run_offsets),
    )


def _compute_corpus_statistics(
    parts: DataFrame, topics: pa.Table, vocabulary: int, stored: np.dtype
) -> CorpusStatistics:
    def count_doc_freqs(batch: pa.RecordBatch) -> dict:
        doc_freqs = np.bincount(
            _count_terms(*_read_tokens(batch["tokens"], stored), vocabulary)[1]
        )
        return {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    counts = map_slices(
        parts.select("tokens"),
        count_doc_freqs,
        "term long, holders long",
        "tokens",
        4 << 20,
    )
    counts = total(counts, ["term"], holders="sum(holders)").toArrow()
    doc_freqs = np.bincount(
        counts["term"].to_numpy(), counts["holders"].to_numpy(), vocabulary
    )
    num_chunks = max(topics["parts"].to_numpy().sum(), 1)
    idf = np.log1p((num_chunks - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf.astype(np.float32), topics["tokens"].to_numpy().sum() / num_chunks
    )


def _assign_topic_shards(
    parts: DataFrame, topics: pa.Table, shard_tokens: int
) -> DataFrame:
    """Assign each topic a shard range proportional to its load, then hash each chunk into its topic's range."""
    bounds = sizes_to_offsets(topics["load"].to_numpy())
    bounds = bounds * (-(-bounds[-1] // shard_tokens) / max(bounds[-1], 1))
    topic_ranges = pa.table(
        {"topic": topics["topic"], "origin": bounds[:-1], "extent": np.diff(bounds)}
    )
    # Safe to broadcast: at most 65,536 rows regardless of corpus size.
    joined_df = parts.join(
        F.broadcast(parts.sparkSession.createDataFrame(topic_ranges)), "topic"
    )
    shard_expr = f"floor(origin + extent * pmod(xxhash64(id, start), {1 << 24}) / {1 << 24}) AS shard"
    return joined_df.selectExpr(shard_expr, "id", "start", "doc_tokens", "tokens")


def _pack_shard(
    shard: pa.Table, stored: np.dtype, statistics: CorpusStatistics, window: int
) -> pa.Table:
    shard = shard.sort_by([("id", "ascending"), ("start", "ascending")])
    tokens, bounds = _read_tokens(shard["tokens"], stored)
    pieces = fill_windows(
        ShardIndex(tokens, bounds, statistics), np.diff(bounds).tolist(), window
    )
    doc, start, length, window_index, offset = np.array(sorted(pieces)).T
    return pa.table(
        {
            "id": shard["id"].take(doc),
            "start": shard["start"].to_numpy()[doc] + start,
            "length": length,
            "doc_tokens": shard["doc_tokens"].take(doc),
            "sequence_id": (shard["shard"][0].as_py() << 32) + window_index,
            "offset": offset,
            "ids": to_binary_array(tokens.astype("<u4"), sizes_to_offsets(length)),
        }
    )
