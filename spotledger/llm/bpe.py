"""Byte-level BPE encoding and decoding for DataFrames, using a tokenization automaton.

The merges are compiled once into lookup tables whose size depends only on the vocabulary. Each task splits its texts
into words and encodes the distinct words in bulk. No shuffle is required.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.errors import ConfigurationError
from spotledger.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten,
    to_list_array,
    map_slices,
)
from spotledger.llm.bpe_automaton import (
    TransitionTable,
    LabelMatcher,
    compile_transition_table,
    compile_label_matcher,
    encode_words,
)
from spotledger.llm.rows import select_with_id, utf8_bytes
from spotledger.llm.word_split import WordSplitter, build_char_class_table

# Each distinct word is encoded once per slice, so larger slices are faster but use more memory.
ENCODING_SLICE_BYTES = 3 << 20
# If a long text pushes a slice over this size, the slice is encoded in blocks of this size.
ENCODING_BLOCK = 4 << 20


@dataclass(frozen=True)
class TokenTables:
    """Lookup tables for encoding. ``spellings`` maps token ids to bytes; ``added`` holds ids that bypass the merges."""

    splitter: WordSplitter
    arcs: TransitionTable
    labels: LabelMatcher
    spellings: pa.Array
    added: np.ndarray


@dataclass(frozen=True, repr=False)
class Tokenizer:
    """A compiled tokenizer with a vocabulary of ``size`` token ids.

    The lookup tables compress well, so they are stored and serialized as a pickle (``outline``) plus compressed
    out-of-band ``buffers`` with their original sizes. They are decompressed lazily, only for encoding or decoding.
    """

    size: int
    outline: bytes
    buffers: list[tuple[bytes, int]]

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "tables"}

    @cached_property
    def tables(self) -> TokenTables:
        """The lookup tables, decompressed and deserialized on first access."""
        buffers = [pa.decompress(*buffer, "zstd") for buffer in self.buffers]
        return TokenTables(**pickle.loads(self.outline, buffers=buffers))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts. Return the concatenated token ids and the offsets that delimit each text."""
        data, offsets = flatten(texts)
        blocks = self.tables.splitter.blocks(data, ENCODING_BLOCK)
        ids, id_offsets = zip(
            *(self._encode_block(data[a:b], offsets.clip(a, b) - a) for a, b in blocks)
        )
        return np.concatenate(ids), sum(id_offsets)

    def _encode_block(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tables = self.tables
        word_offsets = tables.splitter.word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        tokens = to_list_array(
            *encode_words(tables.arcs, tables.labels, *flatten(words.dictionary))
        )
        added_idx = pc.index_in(words.dictionary, tables.spellings.take(tables.added))
        if added_idx.null_count < len(added_idx):
            tokens = pc.coalesce(
                to_list_array(tables.added, np.arange(len(tables.added) + 1)).take(
                    added_idx
                ),
                tokens,
            )
        tokens = tokens.take(words.indices)
        id_offsets = tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return tokens.values.to_numpy(), id_offsets.astype(np.int64)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text by concatenating the tokens' bytes."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (tokens >= 0) & (tokens < self.size)
        data, offsets = flatten(
            self.tables.spellings.take(pa.array(tokens, mask=~in_vocab))
        )
        texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each document into token ``ids``, optionally adding the round-trip ``decoded`` text in the same pass.

    Null or empty text produces no ids. Texts and words are never truncated. A string that matches an added token is
    encoded as that token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = to_list_array(*tokenizer.encode(batch["text"]))
        return {"id": batch["id"], "ids": ids} | (
            {"decoded": tokenizer.decode(ids)} if with_decoded else {}
        )

    texts_df = select_with_id(docs, id_col, text=to_tokenizer_input(text_col))
    schema = "id long, ids array<int>" + (", decoded string" if with_decoded else "")
    return map_slices(
        texts_df, encode_batch, schema, "text", ENCODING_SLICE_BYTES
    ).withColumnRenamed("id", id_col)


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, *, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and partial characters become U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"id": batch["id"], "decoded": tokenizer.decode(batch["ids"])}

    ids_df = select_with_id(df, id_col, ids=F.col(ids_col).cast("array<int>"))
    return map_slices(
        ids_df, decode_batch, "id long, decoded string", "ids"
    ).withColumnRenamed("id", id_col)


def to_tokenizer_input(text_col: str) -> Column:
    """Convert a text column to the valid UTF-8 bytes that ``Tokenizer.encode`` expects."""
    return utf8_bytes(F.make_valid_utf8(text_col))


def load_tokenizer(path: str | Path, spark: SparkSession | None = None) -> Tokenizer:
    """Compile a byte-level BPE file in the JSON format of the tokenizers library. Executors don't need the file.

    Compilation uses far more memory than its result, and Python doesn't release all of it. If ``spark`` is given,
    compilation runs in a task so that the driver only holds the compressed tables.
    """
    spec_json = Path(path).read_bytes()

    def compile_in_task(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"outcome": [pickle.dumps(_try_compile(spec_json))]})

    if spark:
        result_df = spark.range(1, numPartitions=1).mapInArrow(
            compile_in_task, "outcome binary"
        )
        result = pickle.loads(result_df.collect()[0].outcome)
    else:
        result = _try_compile(spec_json)
    if isinstance(result, str):
        raise ConfigurationError(result)
    return Tokenizer(*result)


def _try_compile(spec_json: bytes) -> tuple | str:
    """Return the ``Tokenizer`` constructor arguments, or an error message if compilation fails."""
    try:
        tables = _compile_token_tables(spec_json)
        buffers = []
    except ValueError as error:
        return str(error)
    pickled = cloudpickle.dumps(
        vars(tables), buffer_callback=lambda buf: buffers.append(buf.raw())
    )
    return (
        len(tables.spellings),
        pickled,
        [(pa.compress(buf, "zstd", asbytes=True), len(buf)) for buf in buffers],
    )


def _compile_token_tables(spec_json: bytes) -> TokenTables:
    spec = json.loads(spec_json)
    _validate_byte_level_spec(spec)
    vocab = spec["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    added = {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    token_bytes = {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in vocab.items()
        if idx not in added
    } | added
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]

    alphabet = [vocab[char] for char in char_to_byte]
    defined_ids = set(alphabet)
    for left, right, merged in merges:
        if merged in defined_ids or not {left, right} <= defined_ids:
            raise ValueError(
                "Each merge must make a new token from tokens that were made before it."
            )
        defined_ids.add(merged)

    vocab_size = max(token_bytes) + 1
    transitions, used_ids = compile_transition_table(vocab_size, alphabet, merges)
    return TokenTables(
        WordSplitter(build_char_class_table(), added.values()),
        transitions,
        compile_label_matcher(vocab_size, {token_bytes[idx]: idx for idx in used_ids}),
        pa.array([token_bytes.get(idx, b"") for idx in range(vocab_size)]),
        np.array(list(added), np.int32),
    )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tok = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tok.get("add_prefix_space"),
        not pre_tok.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in spec["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        pre_tok.get("type") != "ByteLevel"
        or any(unsupported)
        or not _byte_alphabet().keys() <= set(model["vocab"])
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, affixes or dropout is supported."
        )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes keep their code point; the rest are numbered from 256."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte): byte
        for byte in range(256)
    }
