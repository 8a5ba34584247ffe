"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba re mi to lu an es or ith un ka pel dro vé ñu".split()
COMMON_WORDS = "the a of and to is in was".split()
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score predicted spans redacted shard slot epoch n_tokens row bin rank total ticket tokens leaf
    path size node elements digest fingerprint seed label ids component_id word n
""".split()


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences of up to 12 words."""
    tokens = words(rng, count)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows. Fields after text are optional."""
    return spark.createDataFrame(document_table(rows))


def document_table(rows: Iterable[tuple]) -> pa.Table:
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def write_corpus(
    output_dir: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write documents and ``(doc_id, quality, toxic)`` labels as Parquet; return the directory."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    label_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(document_table(rows), output_dir / "documents.parquet")
    pq.write_table(label_table, output_dir / "labels.parquet")
    return str(output_dir)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a column with a dotted name and an unhashable map."""
    columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        columns | {"a.b": F.lit(1), "tags": F.create_map(F.lit(1), F.lit(2))}
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similar_pairs(sets: dict[int, set], percent: int) -> list[tuple[int, int]]:
    return [
        (id_a, id_b)
        for id_a, set_a in sets.items()
        for id_b, set_b in sets.items()
        if id_a < id_b
        and set_a
        and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` rows for near-duplicate detection tests.

    The rows include exact duplicates, edited copies near any similarity threshold, chains of
    cumulative edits and texts assembled from shared passages.
    """
    rng = random.Random(seed)
    passages = [words(rng, rng.randint(8, 60)) for _ in range(6)]
    texts = [sum(rng.sample(passages, rng.randint(1, 4)), []) for _ in range(60)]
    for _ in range(14):
        text = words(rng, rng.choice([3, 6, 30, 90, 250])) + rng.choice(
            [[], passages[0]]
        )
        accumulate_edits = rng.random() < 0.5
        for _ in range(rng.choice([1, 2, 6, 25])):
            edited = list(text)
            for _ in range(rng.randint(0, 4)):
                index = rng.randrange(len(edited))
                edited[index : index + rng.randint(0, 2)] = words(
                    rng, rng.randint(1, 3)
                )
            texts.append(edited)
            text = edited if accumulate_edits else text
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), map(" ".join, texts)))
