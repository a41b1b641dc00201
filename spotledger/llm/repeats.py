"""Exact substring deduplication of a corpus, using sharded run-length indexes.

A *window* is a substring of ``min_bytes`` bytes at some offset in a document. A corpus is too large for a single index,
so windows are partitioned such that identical windows always end up in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams, so identical windows have the same anchor.
   Adjacent windows usually share an anchor, so only one small record is shuffled per *segment* (stretch) of them.
2. Segments with the same anchor get the same partition key, ``home``: the position of the first of them. Consecutive
   segments with the same key are merged into one *passage*, which co-locates near duplicates. Segments with a unique
   anchor are skipped.
3. Each shard builds an index, streams matching statistics, and marks all but the first occurrence of each window.

Duplicates are indexed like any other passage and add very few runs. Only high-frequency (``crowded``) anchors get
special handling, to prevent shard skew: their byte-identical segments are full duplicates, so only the first is kept
and repartitioned by anchors computed from longer n-grams, and finally from the whole window.

Hashes are used only for partitioning. Duplicates are always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotledger.llm.anchors import (
    BUCKETED_SEGMENTS_SCHEMA,
    SEGMENTS_SCHEMA,
    bucket_segments,
    find_stretches,
    find_candidate_segments,
)
from spotledger.llm.batches import (
    sizes_to_offsets,
    split_into_chunks,
    flatten,
    map_slices,
    concat_ranges,
    find_run_offsets,
    sliced_udf,
)
from spotledger.llm.rows import select_with_id, utf8_bytes
from spotledger.llm.run_length_index import later_occurrences
from spotledger.operators.frames import extend, total
from spotledger.workspace import release_shuffles, stage

# Long documents are split into overlapping chunks of this many windows.
PIECE_WINDOWS = 1 << 14
# Anchors with more segments than this are flagged ``crowded``. With the chunk size, this bounds the data per ``home`` key.
CROWD = 48
# Anchor buckets must be small enough to fit in memory and numerous enough to balance the load across tasks.
STRETCHES_PER_BUCKET = 400_000
BUCKETS_PER_TASK = 4
# Sample count at which an anchor is hot, and the cap on hot anchors. The sampling rate is lowered to stay within the cap.
HOT_SIGHTINGS, MAX_HOT_ANCHORS = 8, 1 << 20
# At most one in this many chunks is sampled.
SAMPLED_ONE_IN = 128
# Target size of a shard of ``home`` groups that are indexed together, chosen to keep the index in the CPU cache.
SHARD_BYTES = 1 << 17
# Passages are indexed as overlapping lanes of this many windows, which are scanned in lockstep.
LANE_WINDOWS = 412

# A chunk is the ``content`` of document ``id`` starting at ``offset``. It represents all the windows it contains.
CHUNK_KEYS = ["id", "offset"]
REMOVAL_SCHEMA = "spans array<struct<start: long, stop: long>>, kept binary"
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document, overlaps included.
    Returns each document's UTF-8 length ``n_bytes``, the maximal removed ``spans``, and the remaining bytes ``kept``.
    With ``whole_characters``, spans shrink to character boundaries so that the remaining bytes are valid text.

    Null is treated as empty. Texts shorter than ``min_bytes`` are kept even if duplicated; for longer identical texts,
    all but the first are removed entirely. Matches never cross document boundaries. Empty input returns no rows.
    A row that appears twice is not matched against itself. If different texts share an id, the spans marked for that
    id are removed from each of them.
    """
    texts = select_with_id(docs, id_col, content=utf8_bytes(text_col))
    marked = texts.join(
        mark_repeats(texts, min_bytes=min_bytes, id_col="id", text_col="content"),
        "id",
        "left",
    )
    deduplicated = marked.withColumn(
        "cut", remove_marked_spans("content", F.col("marks"), whole_characters)
    )
    return deduplicated.selectExpr(
        f"id AS `{id_col}`", "bigint(length(content)) AS n_bytes", "cut.*"
    )


def mark_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the duplicate byte ranges (``marks``) per affected document, to join on id. Step 1 of ``remove_repeats``."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    runs = find_repeated_windows(
        select_with_id(docs, id_col, content=utf8_bytes(text_col)), min_bytes
    ).repartition("id")
    marks = total(
        runs,
        ["id"],
        marks=f"sort_array(collect_list(array(offset, offset + windows + {min_bytes - 1})))",
    )
    # Use a shuffle hash join so that the texts are streamed rather than sorted.
    return marks.withColumnRenamed("id", id_col).hint("shuffle_hash")


def remove_marked_spans(
    text: str | Column, marks: Column, whole_characters: bool = False
) -> Column:
    """Return the merged ``spans`` covered by ``marks`` and the remaining bytes ``kept``. Step 2 of ``remove_repeats``."""
    return sliced_udf(partial(_remove_spans_batch, whole_characters), REMOVAL_SCHEMA)(
        utf8_bytes(text), marks
    )


def find_repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Find runs of windows in ``content`` that also occur earlier, as an ``id``, a start ``offset`` and a ``windows`` count.

    ``by_index`` is true for runs found by the index, and false for duplicates of an earlier ``crowded`` segment.
    """
    offsets_expr = (
        f"explode(sequence(0, length(content) - {length}, {PIECE_WINDOWS})) AS offset"
    )
    chunks = texts.filter(f"length(content) >= {length}").selectExpr(
        "id", "content", offsets_expr
    )
    chunks = extend(
        chunks, content=f"substring(content, offset + 1, {PIECE_WINDOWS + length - 1})"
    )

    passage_dfs, duplicate_dfs = [], []
    for ngram_size in sorted({-(-length // 3), length - length // 6, length}):
        if not (
            num_windows := chunks.agg(F.sum(F.length("content") - length + 1)).first()[
                0
            ]
        ):
            break
        routes = stage(
            _route_candidate_passages(chunks, num_windows, length, ngram_size), "routes"
        )
        release_shuffles(texts.sparkSession)
        passages = stage(_extract_passages(chunks, routes, length), "passages")
        release_shuffles(texts.sparkSession)
        passage_dfs.append(passages.filter(f"NOT crowded OR {ngram_size} = {length}"))
        chunks = passages.filter("crowded")
        duplicates = routes.filter("crowded").join(chunks, CHUNK_KEYS, "left_anti")
        duplicate_dfs.append(
            duplicates.selectExpr(*CHUNK_KEYS, "windows", "false AS by_index")
        )
    if not passage_dfs:
        return texts.sparkSession.createDataFrame(
            [], "id long, offset int, windows int, by_index boolean"
        )

    shards = reduce(DataFrame.unionByName, passage_dfs).select(
        "home", *CHUNK_KEYS, "content"
    )
    shards = shards.repartition("home").sortWithinPartitions("home")
    matches = shards.mapInArrow(
        partial(_mark_shards, length), "id long, offset long, windows long"
    )
    return reduce(
        DataFrame.unionByName, duplicate_dfs, extend(matches, by_index="true")
    )


def _route_candidate_passages(
    chunks: DataFrame, windows: int, length: int, ngram_size: int
) -> DataFrame:
    """Return the position, ``windows`` count, ``home`` key and ``crowded`` flag of passages that may contain duplicates."""
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimated_segments = 2 * windows // (length - ngram_size + 2)
    num_buckets = max(
        estimated_segments // STRETCHES_PER_BUCKET, BUCKETS_PER_TASK * num_partitions
    )
    chunks = chunks.select(*CHUNK_KEYS, "content")
    segment_fn = partial(find_stretches, length, ngram_size)
    hot_anchors = _find_hot_anchors(chunks, segment_fn, estimated_segments)

    def find_candidates(bucket: pa.Table) -> pa.Table:
        return find_candidate_segments(bucket, CROWD)

    bucketed = map_slices(
        chunks,
        lambda batch: bucket_segments(segment_fn(batch), num_buckets, hot_anchors),
        BUCKETED_SEGMENTS_SCHEMA,
        "content",
    )
    segments = (
        bucketed.groupBy("bucket")
        .applyInArrow(find_candidates, SEGMENTS_SCHEMA)
        .repartition(*CHUNK_KEYS)
        .distinct()
    )
    # Gaps and islands: adjacent segments with the same ``home`` are preceded by the same number of windows outside it.
    island_expr = "skip + windows - sum(windows) OVER (PARTITION BY id, offset, home ORDER BY skip ROWS UNBOUNDED PRECEDING)"
    segments = extend(segments, passage=f"IF(crowded, skip, {island_expr})")
    passages = total(
        segments,
        [*CHUNK_KEYS, "home", "crowded", "passage"],
        skip="min(skip)",
        windows="int(sum(windows))",
    )
    return passages.selectExpr(
        "id", "offset + skip AS offset", "skip", "windows", "home", "crowded"
    )


def _find_hot_anchors(
    chunks: DataFrame,
    segment_fn: Callable[[pa.RecordBatch], np.ndarray],
    stretches: int,
) -> np.ndarray:
    """Return the sorted anchors that would skew their bucket. Which ones the sample detects does not affect results."""
    sample_modulus = max(SAMPLED_ONE_IN, stretches // (HOT_SIGHTINGS * MAX_HOT_ANCHORS))
    if stretches < sample_modulus * HOT_SIGHTINGS:
        return np.empty(0, np.uint64)
    sample = chunks.filter(f"pmod(xxhash64(id, offset), {sample_modulus}) = 0")
    anchors = map_slices(
        sample,
        lambda batch: {"anchor": segment_fn(batch)["anchor"].view(np.int64)},
        "anchor long",
        "content",
    )
    hot_anchors = total(anchors, ["anchor"], sightings="count(*)").filter(
        f"sightings >= {HOT_SIGHTINGS}"
    )
    top_anchors = (
        hot_anchors.orderBy(F.desc("sightings"), "anchor")
        .limit(MAX_HOT_ANCHORS)
        .toArrow()
    )
    return np.sort(top_anchors["anchor"].to_numpy().view(np.uint64))


def _extract_passages(chunks: DataFrame, routes: DataFrame, length: int) -> DataFrame:
    """Extract the passages from their chunks. Deduplicate identical ``crowded`` passages, keeping the first."""
    chunk_routes = extend(routes, offset="offset - skip").hint("shuffle_hash")
    passages = chunks.select(*CHUNK_KEYS, "content").join(chunk_routes, CHUNK_KEYS)
    # A route can only be out of bounds when it is joined to a different text with the same id.
    passages = passages.filter(f"skip + windows + {length - 1} <= length(content)")
    content_expr = f"substring(content, skip + 1, windows + {length - 1}) AS content"
    passages = passages.selectExpr(
        "home", "crowded", content_expr, "struct(id, offset + skip AS offset) AS place"
    )
    first_occurrences = total(
        passages.filter("crowded"), ["home", "crowded", "content"], place="min(place)"
    )
    return (
        passages.filter("NOT crowded")
        .unionByName(first_occurrences)
        .select("home", "crowded", "place.*", "content")
    )


def _mark_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _regroup_into_shards(batches):
        shard = _sort_and_deduplicate_passages(shard)
        data, bounds = flatten(shard["content"])
        passage_idx, starts, window_counts = split_into_chunks(
            np.diff(bounds) - length + 1, LANE_WINDOWS
        )
        sizes = window_counts + length - 1
        lane_idx, lane_offsets = later_occurrences(
            data[concat_ranges(bounds[passage_idx] + starts, sizes)],
            sizes_to_offsets(sizes),
            length,
        )
        passage_idx, starts = passage_idx[lane_idx], starts[lane_idx] + lane_offsets
        run_offsets = find_run_offsets(
            bounds[passage_idx] + passage_idx + starts - np.arange(len(starts))
        )
        passage_idx, starts = passage_idx[run_offsets[:-1]], starts[run_offsets[:-1]]
        ids, offsets = (shard[key].to_numpy()[passage_idx] for key in CHUNK_KEYS)
        yield pa.record_batch(
            {"id": ids, "offset": offsets + starts, "windows": np.diff(run_offsets)}
        )


def _sort_and_deduplicate_passages(passages: pa.Table) -> pa.Table:
    """Sort passages and keep one per id and offset, so that a duplicated input row is not matched against itself."""
    passages = passages.sort_by(
        [(key, "ascending") for key in (*CHUNK_KEYS, "content")]
    )
    ids, offsets = (passages[key].to_numpy() for key in CHUNK_KEYS)
    return passages.filter(
        np.r_[(ids[1:] != ids[:-1]) | (offsets[1:] != offsets[:-1]), True]
    )


def _regroup_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup passages sorted by ``home`` into shards of about ``SHARD_BYTES``, never splitting a key across shards."""
    shard = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*(shard.to_batches() if shard else []), batch])
        group_offsets = find_run_offsets(table["home"].to_numpy())
        shard_offsets = group_offsets[
            find_run_offsets(
                flatten(table["content"])[1][group_offsets[:-1]] // SHARD_BYTES
            )
        ]
        *complete_shards, shard = (
            table[start:stop] for start, stop in pairwise(shard_offsets)
        )
        yield from complete_shards
    if shard:
        yield shard


def _remove_spans_batch(
    whole_characters: bool, texts: pa.Array, marks: pa.Array
) -> pa.Array:
    results = []
    for text, text_marks in zip(texts.to_pylist(), marks.to_pylist()):
        spans = _merged(
            [
                [start, min(stop, len(text))]
                for start, stop in text_marks or []
                if start < len(text)
            ]
        )
        if whole_characters:
            spans = [
                span
                for span in map(partial(_align_to_char_boundaries, text), spans)
                if span[0] < span[1]
            ]
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        results.append(
            (
                spans,
                b"".join(
                    text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                ),
            )
        )
    return pa.array(results, _REMOVAL_ARROW_TYPE)


def _merged(marks: list[list[int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, stop in marks:
        span_start, span_stop = (
            spans.pop() if spans and start <= spans[-1][1] else (start, stop)
        )
        spans.append((span_start, max(span_stop, stop)))
    return spans


def _align_to_char_boundaries(text: bytes, span: tuple[int, int]) -> tuple[int, int]:
    start, stop = span
    while start < stop and text[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop
