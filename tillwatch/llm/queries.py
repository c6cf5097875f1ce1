"""Training-data queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    nullif,
    sha2,
    size,
)

from tillwatch.llm.bpe.coding import decode_ids, encode_texts
from tillwatch.llm.bpe.vocabulary import Vocabulary
from tillwatch.llm.common.rows import read_table
from tillwatch.llm.jaccard.join import jaccard_groups
from tillwatch.llm.language import fit_dictionaries, identify_languages
from tillwatch.llm.licences.scan import scan_licences
from tillwatch.llm.mixing import mix_sources, temperature_weights
from tillwatch.llm.pages.extraction import extract_main_text
from tillwatch.llm.quality.classifier import fit_quality_model, score_quality
from tillwatch.llm.vectors.near_duplicates import group_similar_embeddings
from tillwatch.llm.vectors.neighbours import find_nearest_neighbours

TOKENIZER_FILE = "byte_bpe_50k.json"
MIXING_TEMPERATURE = 2.0


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, duplicate group and keep flag at a cosine similarity of at least 0.95."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at its original size, weighting each source by the square root of its size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"),
        temperature_weights(MIXING_TEMPERATURE),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and links at a five-word shingle Jaccard similarity of at least 0.8."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "by_consensus")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of one of three folds (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "log_odds"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of four folds (``held_out``) when fitting the dictionaries."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_dictionaries(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence, its Dice coefficient and an SPDX expression of all licences found."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    spdx_expr = nullif(
        array_join(array_sort("licences.licence"), " AND "), lit("")
    ).alias("all_licences")
    return scanned.select(
        "doc_id", "licence", "dice", size("licences").alias("n_licences"), spdx_expr
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    decoded = decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold
