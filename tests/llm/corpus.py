"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "en": "the and ing th er wh ould sh ly ght".split(),
    "de": "sch ung ein ich keit ü ß pf zu ge".split(),
    "el": "και το ος αν η μα λο γι πρ ές".split(),
    "ja": "の に は を た が で て 日本 語".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456 !!",
    "nul\x00byte",
    "😀 " * 60,
    "a" * 3000,
    "İSTANBUL ǅ ﬁ  end",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id content score size shard slot fingerprint component_id offset segment kept vector position".split()


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def apply_random_edits(text, seed, num_edits=1):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_df(spark, columns, partitions=3):
    """Build a DataFrame from ``columns``, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    num_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array(["clash"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(extra_columns | columns)).repartition(
        partitions
    )


def documents(spark, texts, langs=None, partitions=3):
    """Build a documents DataFrame from a list of texts (IDs start at 0) or a dict of ID to text."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    columns = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.array(
            [f"src{doc_id % 3}" if doc_id % 5 else None for doc_id in texts],
            pa.string(),
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts.values()], pa.int64()
        ),
    }
    return make_df(spark, columns, partitions)


def embeddings(spark, vectors, element_type=pa.float32()):
    values = [None if vector is None else list(vector) for vector in vectors]
    ids = pa.array(range(len(values)), pa.int64())
    return make_df(
        spark, {"vec_id": ids, "embedding": pa.array(values, pa.list_(element_type))}
    )


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
