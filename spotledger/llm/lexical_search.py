"""Exact BM25 search over posting lists that are clustered into blocks by document similarity.

1. Documents are indexed within their partitions, in shards of bounded size. The index has one row per shard and term,
   so even a term that occurs in every document produces no oversized value or skewed group.
2. Queries are hashed into groups and joined to the index by term. Each tile (one shard and one query group) therefore
   receives only the posting lists it needs, with corpus-wide term weights.
3. Each tile clusters its posting lists into blocks with summaries, and skips blocks whose score upper bound is too low.
4. Shards are searched in waves of increasing size. The top-k scores from one wave prune most blocks in the next.

Scores are integers, so they don't depend on summation order and ties are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotledger.llm.batches import (
    sizes_to_offsets,
    flatten,
    to_list_array,
    map_slices,
    find_run_offsets,
)
from spotledger.llm.blocked_index import BlockedIndex
from spotledger.llm.rows import select_with_id, deduplicate_by_id, utf8_bytes
from spotledger.llm.words import build_normalization_table, iter_word_blocks
from spotledger.operators.frames import extend, salted_lookup, top_n_per_group, total
from spotledger.workspace import stage, staged

SHARD_BYTES = 8 << 20
# Approximate total number of terms per query group.
GROUP_TERMS = 32_768
# A tile is indexed in parts, each limited to this many documents and document-term pairs.
PART_DOCS, PART_CELLS = 4096, 1 << 24
MAX_BROADCAST_BYTES = 32 << 20
WAVE_GROWTH = 16

POSTINGS_SCHEMA = (
    "shard string, term binary, docs array<int>, counts array<int>, ids array<long>"
)
_QUERY_TERMS_SCHEMA = "query_id long, term binary, repeats long"
_RESULTS_SCHEMA = "query_id long, id long, score long"
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with saturation ``k1`` in tenths and length normalisation ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def dampings(
        self, doc_lengths: list[int], documents: int, corpus_terms: int
    ) -> np.ndarray:
        """Return each document's length-normalised ``k1``, scaled by 1000. Intermediate products may exceed 64 bits."""
        relative_lengths = [
            self.b_percent * length * documents // corpus_terms
            for length in doc_lengths
        ]
        return self.k1_tenths * (100 - self.b_percent + np.array(relative_lengths))

    @staticmethod
    def impacts(counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, scaled by one million."""
        counts = counts.astype(np.int64)
        return (10**9 * counts // (1000 * counts + length_norms)).astype(np.int32)


DEFAULT_SCORING = Bm25()


def index_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build an inverted index that can be persisted and searched repeatedly. No text is shuffled.

    Each row is the posting list for one ``shard`` and ``term``: ``docs`` holds shard-local document indices and
    ``counts`` holds the term frequencies. The empty term's row lists every document in the shard, with their lengths
    and ``ids``.

    A term is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lower-cased. Texts are processed in blocks
    and never truncated. Texts that are null or have no terms are not indexed, and empty input returns no rows.
    Identical texts remain separate documents, but rows are deduplicated by id, keeping the text that sorts last.

    Shards are named by content hash. As a result, task retries are idempotent, indexes of different documents can be
    unioned and searched as one table, and a shard that is appended twice counts only once.
    """
    texts_df = deduplicate_by_id(
        select_with_id(docs, id_col, text=utf8_bytes(text_col))
    )
    return map_slices(
        texts_df, _build_shard_postings, POSTINGS_SCHEMA, "text", SHARD_BYTES
    )


def ranked_search(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    scoring: Bm25 = DEFAULT_SCORING,
    query_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents for each ``query_id``, with their 1-based ``rank``, ``doc_id`` and ``score``.

    A term's IDF weight is ``floor(1000 * ln((N + 1) / (df + 0.5)))``, multiplied by its frequency in the query. Results
    match exhaustive scoring: only positive scores are returned, and ties go to the smaller id. There is no limit on the
    number or length of queries. A query that is null or matches nothing returns no rows, and the result is empty if
    either input is. Queries are deduplicated by id, keeping the text that sorts last.
    """
    if k < 1:
        raise ValueError("Ask for at least one document per query.")
    texts_df = deduplicate_by_id(
        select_with_id(queries, query_id_col, text=utf8_bytes(text_col))
    )
    top_k_df = index.sparkSession.createDataFrame(
        [], f"{_RESULTS_SCHEMA}, place int"
    ).limit(0)
    with staged(
        map_slices(texts_df, _extract_query_terms, _QUERY_TERMS_SCHEMA, "text"),
        "query-terms",
    ) as query_terms_df:
        num_query_terms, estimated_bytes = query_terms_df.selectExpr(
            "count(*)", "coalesce(sum(length(term) + 64), 0)"
        ).first()
        query_terms_df = extend(
            query_terms_df,
            group=f"pmod(xxhash64(query_id), {num_query_terms // GROUP_TERMS + 1})",
        )
        join_terms = partial(
            _join_by_term, is_small=estimated_bytes <= MAX_BROADCAST_BYTES
        )
        with staged(
            join_terms(index, query_terms_df.select("term").distinct()), "posting-lists"
        ) as staged_postings_df:
            postings_df = _deduplicate_shards(staged_postings_df)
            corpus_aggs = (
                "count(*)",
                "sum(size(docs))",
                "sum(aggregate(counts, 0L, (sum, count) -> sum + count))",
            )
            num_shards, num_docs, corpus_terms = (
                postings_df.filter("term = X''").selectExpr(*corpus_aggs).first()
            )
            idf_expr = f"floor(1000 * ln({2 * (num_docs or 0) + 2}D / (2 * sum(size(docs)) + 1)))"
            search = partial(_search_tile, scoring, num_docs, corpus_terms, k)
            with staged(
                total(postings_df, ["term"], weight=idf_expr), "term-weights"
            ) as weights_df:
                for wave_filter in _build_shard_wave_filters(num_shards):
                    tiles_df = join_terms(
                        postings_df.filter(wave_filter),
                        _group_queries_by_term(query_terms_df, top_k_df, k).join(
                            weights_df, "term"
                        ),
                    )
                    candidates_df = _map_tiles(tiles_df, search).union(
                        top_k_df.drop("place")
                    )
                    top_k_df = stage(
                        top_n_per_group(
                            candidates_df, ["query_id"], ["score DESC", "id"], k
                        ),
                        "best-documents",
                    )
    return top_k_df.selectExpr("query_id", "place AS rank", "id AS doc_id", "score")


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of term ids, text indices and term frequencies, sorted by term id.

    Term 0 is the empty term, whose frequency is the total number of terms in the text.
    """
    vocab_chunks = [pa.array([b""], pa.large_binary())]
    keys = []
    counts = []
    lengths = np.zeros(len(texts), np.int64)
    term_offset = 1
    for block in iter_word_blocks(texts, _NORMALIZATION_TABLE):
        pairs = np.sort(block.number.astype(np.int64) + term_offset << 32 | block.text)
        run_offsets = find_run_offsets(pairs)
        vocab_chunks.append(block.spellings)
        keys.append(pairs[run_offsets[:-1]])
        counts.append(np.diff(run_offsets))
        lengths += np.bincount(block.text, minlength=len(texts))
        term_offset += len(block.spellings)
    terms = pa.concat_arrays(vocab_chunks).dictionary_encode()
    keys = np.concatenate([np.flatnonzero(lengths), *keys])
    counts = np.concatenate([lengths[lengths > 0], *counts])
    keys = (
        terms.indices.to_numpy().astype(np.int64)[keys >> 32] << 32 | keys & 0xFFFFFFFF
    )
    order = keys.argsort(kind="stable")
    run_offsets = find_run_offsets(keys[order])
    keys = keys[order[run_offsets[:-1]]]
    return (
        terms.dictionary.cast(pa.binary()),
        keys >> 32,
        keys & 0xFFFFFFFF,
        np.diff(sizes_to_offsets(counts[order])[run_offsets]),
    )


def _build_shard_postings(batch: pa.RecordBatch) -> dict:
    shard_hash = xxhash.xxh3_128()
    for content in (batch["id"].to_numpy(), *flatten(batch["text"])):
        shard_hash.update(content)
    vocab, term_ids, text_idx, counts = count_terms(batch["text"])
    offsets = find_run_offsets(term_ids)
    indexed_rows = text_idx[term_ids == 0]
    return {
        "shard": pa.repeat(shard_hash.hexdigest(), len(offsets) - 1),
        "term": vocab.take(term_ids[offsets[:-1]]),
        "docs": to_list_array(
            indexed_rows.searchsorted(np.arange(len(batch))).astype(np.int32)[text_idx],
            offsets,
        ),
        "counts": to_list_array(counts.astype(np.int32), offsets),
        "ids": to_list_array(
            batch["id"].take(indexed_rows), offsets.clip(0, len(indexed_rows))
        ),
    }


def _extract_query_terms(batch: pa.RecordBatch) -> dict:
    vocab, term_ids, text_idx, counts = count_terms(batch["text"])
    return {
        "query_id": batch["id"].take(text_idx),
        "term": vocab.take(term_ids),
        "repeats": counts,
    }


def _deduplicate_shards(lists: DataFrame) -> DataFrame:
    """Drop duplicate shards, if any. Checking for duplicates only needs each shard's empty-term row."""
    num_shard_rows, num_shards = (
        lists.filter("term = X''")
        .selectExpr("count(*)", "count(DISTINCT shard)")
        .first()
    )
    return (
        lists
        if num_shard_rows == num_shards
        else stage(lists.dropDuplicates(["shard", "term"]), "distinct-lists")
    )


def _join_by_term(lists: DataFrame, terms: DataFrame, is_small: bool) -> DataFrame:
    """Inner join on ``term``, using a broadcast or salted join to avoid skew on frequent terms."""
    if is_small:
        return lists.join(F.broadcast(terms), "term")
    joined_df = salted_lookup(
        stage(lists, "lists"),
        extend(terms, found="true"),
        ["term"],
        "pmod(xxhash64(shard), 1024)",
    )
    return joined_df.filter("found").drop("found")


def _build_shard_wave_filters(num_shards: int) -> list[str]:
    """Return SQL predicates that split the shards by hash into waves of exponentially increasing size."""
    num_waves = (
        math.ceil(math.log(max(num_shards, 2), WAVE_GROWTH)) if num_shards else 0
    )
    bucket_expr = f"pmod(xxhash64(shard), {WAVE_GROWTH ** (num_waves - 1)})"
    boundaries = [0, *(WAVE_GROWTH**n for n in range(num_waves))]
    return [
        f"{bucket_expr} BETWEEN {start} AND {stop - 1}"
        for start, stop in pairwise(boundaries)
    ]


def _group_queries_by_term(
    query_terms_df: DataFrame, best: DataFrame, k: int
) -> DataFrame:
    """Collect the queries for each group and term, with the minimum score (``floor``) needed to enter their top k."""
    min_scores_df = best.filter(f"place = {k:d}").selectExpr(
        "query_id", "score AS floor"
    )
    query_struct = "struct(query_id, repeats, coalesce(floor, 1) AS floor)"
    return total(
        query_terms_df.join(min_scores_df, "query_id", "left"),
        ["group", "term"],
        askers=f"collect_list({query_struct})",
    )


def _map_tiles(tiles_df: DataFrame, search: partial) -> DataFrame:
    """Apply ``search`` to each tile.

    Tiles are small but compute-heavy, so an explicit partition count stops Spark from coalescing partitions by size.
    """

    def apply_search(tile: pa.Table) -> pa.Table:
        return search(tile)

    num_partitions = int(tiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles_df.repartition(num_partitions, "shard", "group")
        .groupBy("shard", "group")
        .applyInArrow(apply_search, _RESULTS_SCHEMA)
    )


def _search_tile(
    scoring: Bm25, documents: int, corpus_terms: int, k: int, tile: pa.Table
) -> pa.Table:
    shard_row = tile.filter(pc.equal(tile["term"], b""))
    ids = _values(shard_row["ids"])[1]
    length_norms = scoring.dampings(
        shard_row["counts"][0].as_py(), documents, corpus_terms
    )
    postings = tile.filter((pc.field("term") != b"") & (pc.field("weight") > 0))
    postings = postings.sort_by([("weight", "descending"), ("term", "ascending")])
    results = (
        list(_search_parts(postings, ids.to_numpy(), length_norms, k))
        if len(postings)
        else []
    )
    columns = np.concatenate([np.zeros((3, 0), np.int64), *results], axis=1)
    return pa.table(list(columns), ["query_id", "id", "score"])


def _search_parts(
    lists: pa.Table, ids: np.ndarray, length_norms: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the query id and the top-k document ids and scores for each query in each part of a tile."""
    weights, (terms, docs) = lists["weight"].to_numpy(), _values(lists["docs"])
    docs = docs.to_numpy()
    queries = _unpack_queries(lists)
    posting_impacts = Bm25.impacts(
        _values(lists["counts"])[1].to_numpy(), length_norms[docs]
    )
    num_parts = min(
        math.ceil(len(ids) * max(1 / PART_DOCS, len(lists) / PART_CELLS)), len(ids)
    )
    for start, stop in pairwise(
        len(ids) * part // num_parts for part in range(num_parts + 1)
    ):
        in_part = (docs >= start) & (docs < stop) & (posting_impacts > 0)
        if not in_part.any():
            continue
        has_postings = np.bincount(terms[in_part], minlength=len(lists)) > 0
        columns, impacts = np.cumsum(has_postings) - 1, np.zeros(
            (stop - start, has_postings.sum()), np.int32
        )
        impacts[docs[in_part] - start, columns[terms[in_part]]] = posting_impacts[
            in_part
        ]
        workload = [
            columns[query_terms[has_postings[query_terms]]]
            for _, query_terms, _, _ in queries
        ]
        index = BlockedIndex(impacts, weights[has_postings], workload)
        for (query_id, query_terms, query_weights, min_score), query_columns in zip(
            queries, workload
        ):
            if len(query_columns):
                scored_docs, scores = index.search(
                    query_columns,
                    query_weights[has_postings[query_terms]],
                    k,
                    min_score,
                )
                hit_ids = ids[start + scored_docs[scores >= min_score]]
                scores = scores[scores >= min_score]
                order = np.lexsort((hit_ids, -scores))[:k]
                yield np.stack(
                    [np.full(len(order), query_id), hit_ids[order], scores[order]]
                )


def _unpack_queries(lists: pa.Table) -> list[tuple[int, np.ndarray, np.ndarray, int]]:
    """Return each query's id, sorted posting list indices, weights (IDF times query frequency) and minimum score."""
    terms, query_structs = _values(lists["askers"])
    order = query_structs.field("query_id").to_numpy().argsort(kind="stable")
    query_ids, term_freqs, min_scores = (
        query_structs.field(name).to_numpy()[order]
        for name in ("query_id", "repeats", "floor")
    )
    terms, query_weights = (
        terms[order],
        lists["weight"].to_numpy()[terms[order]] * term_freqs,
    )
    return [
        (
            query_ids[start],
            terms[start:stop],
            query_weights[start:stop],
            min_scores[start],
        )
        for start, stop in pairwise(find_run_offsets(query_ids))
    ]


def _values(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column and return each element's parent row index along with the elements."""
    lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()
