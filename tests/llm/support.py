"""Synthetic text and small DataFrame helpers for testing the training-data operators."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.operators.literals import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu ra ri ru".split(),
    "bb": "sch ber gen lich ung heit ver zer ach eck orf ist".split(),
    "cc": "по за ни ко ст ра ли то ве ду мы жи".split(),
}


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_literal_table(spark, rows, StructType.fromDDL(schema))


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def prose(seed: int, num_words: int = 120, language: str = "aa") -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def reference_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the lowest ID in its connected component."""
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += adjacency[node]
    return components


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Force large-table code paths on a few hundred rows: broadcasts disabled, salted keys, many blocks and small batches.
LARGE_SCALE_CONF = {
    "spark.tillwatch.broadcastBytes": 0,
    "spark.tillwatch.saltedKeyRows": 12,
    "spark.tillwatch.llm.treeSets": 9,
    "spark.tillwatch.llm.listBlockVectors": 100,
    "spark.tillwatch.llm.searchBlockComponents": 3000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}
