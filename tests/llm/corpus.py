"""Helpers for building small test corpora. All text here is synthetic."""

import random

import pyarrow.parquet as pq

from tests.helpers import make_dataframe

# Column names used by the operators, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    _bytes anchor bits bytes bytes_before checksum component_id content count declared digest first
    group host items kept n_shingles node own point range rejected repeats row score size sketch
    spans token_ids vector weight word""".split()

EDGE_CASE_TEXTS = [None, "", " ", "\n\t \r", "a", "Ünï cödé 😀 漢字", "\x00\x00 \x00"]
EDGE_CASE_TEXTS += ["x" * 5000, "ab " * 3000]


def random_text(seed, num_words):
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=length)) for length in lengths
    )


def replace_random_words(text, num_replacements, seed):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"z{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark, texts, num_partitions=3):
    """Build a documents DataFrame from texts or (id, text) pairs, adding conflicting columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id LONG, text STRING", rows).repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_table_rows(source_dir, table_name, *columns):
    table = pq.read_table(f"{source_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def reference_components(ids, edges):
    """Map each ID to the minimum ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
