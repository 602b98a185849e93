"""The corpus operators applied to a dataset folder, ``f(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import alignment, exact_dedup, fingerprints, mixing, packing, passages, pieces, simhash_dedup
from salesmart.llm import personal_data as pii
from salesmart.llm import quality as quality_model
from salesmart.llm import toxicity as toxicity_model
from salesmart.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens that each hold the
    sources in the corpus's proportions."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the corpus's size takes when
    sources weigh 5, 2, 1 in turn and repeat at most three times."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labelled ones."""
    return toxicity_model.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it finds an edited version and
    the next document."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected quality grade and whether it is kept."""
    return quality_model.quality_grades(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in each document."""
    return pii.find_personal_data(read_table(spark, data_dir, "documents"))


def passage_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat an earlier one."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in
    each document, and how well the corpus supports the pairs that end together."""
    return alignment.link_support(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE)
    encoded = pieces.encode_documents(read_table(spark, data_dir, "documents"), path)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    digests = F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)
