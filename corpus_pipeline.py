"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables folder) and returns what the next one works on. All but
the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import bpe, jaccard, language, mixing, secrets
from shoptide.llm.tables import documents, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labels teach; a text without letters goes.

    `lang` becomes the predicted language.
    """
    prototypes = language.language_prototypes(docs)
    # As a generated column, the prediction runs once and not again for the filter.
    found = F.array(language.predicted_language(F.col("text"), prototypes))
    marked = docs.select(F.struct("*").alias("row"), F.explode(found).alias("found"))
    kept = marked.where(F.col("found.lang") != language.UNKNOWN)
    return kept.select(*[F.col("found.lang" if c == "lang" else f"row.{c}") for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest doc_id."""
    return jaccard.without_near_duplicates(docs)


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with its secrets replaced; `n_chars` follows the text."""
    masked = docs.withColumn("text", secrets.masked_text(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those it doesn't take go."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and the token ids of every document in the mix."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return docs.select("doc_id", "source", bpe.token_ids(F.col("text"), ranks, spark).alias("token_ids"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", secrets_masked),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`, each written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
