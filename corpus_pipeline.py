"""Five-stage pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the last preserves the
input schema, so stages can be skipped or run independently. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillwatch.llm.bpe.coding import encode_texts
from tillwatch.llm.bpe.vocabulary import Vocabulary
from tillwatch.llm.common.rows import read_table
from tillwatch.llm.jaccard.join import drop_near_duplicates
from tillwatch.llm.language import fit_dictionaries, identify_languages
from tillwatch.llm.mixing import mix_sources, temperature_weights
from tillwatch.llm.quality.classifier import fit_quality_model, score_quality
from tillwatch.llm.queries import MIXING_TEMPERATURE, TOKENIZER_FILE
from tillwatch.session import generate_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and keep rows that score at least 0.5.

    The score depends only on the text. Null text is treated as an empty string.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(_pack_rows(docs, "text"), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text is confidently identified as one of the languages labelled in ``docs``.

    Rows whose text is null or has no letters are dropped. Retained rows are unchanged, so their ``lang`` may be
    null or incorrect.
    """
    return (
        identify_languages(_pack_rows(docs, "text"), fit_dictionaries(docs))
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster.

    Blank and null texts never count as duplicates. Rows with a null ID are dropped, and only one row is kept per ID.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle rows so that each source's share is proportional to the square root of its row count.

    Replicated rows keep their ``doc_id``. A null source is treated as a separate source.
    """
    packed_df = _pack_rows(docs, "doc_id", "text", "source")
    return mix_sources(packed_df, temperature_weights(MIXING_TEMPERATURE)).select(
        "row.*"
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ``ids``, a token count and a checksum. Null text produces no tokens."""
    return encode_texts(docs, Vocabulary.load(TOKENIZER_FILE)).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = generate_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{scratch_dir}/{name}.parquet")
    return docs


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and pack all columns into a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select(*input_cols, struct("*").alias("row"))
