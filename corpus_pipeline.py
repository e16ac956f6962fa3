"""From raw documents to token files: five stages, each a table that the next one reads.

Documents of poor quality go first, then near duplicates and passages of test items; the rest
is mixed by source and written as token ids. ``run`` applies all stages to ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jaccard, jobs, mixing, quality, token_files
from tessera.llm.columns import free_name, own_columns
from tessera.sources.tables import read_table
from tessera.workspace import materialize, run_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that a classifier, trained on the labelled ones among them, calls good."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "quality score")
    return quality.score_quality(docs, model, into=score).where(F.col(f"`{score}`") >= jobs.GOOD).select(*own_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles are 80% alike."""
    return jaccard.keep_first(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts ten-word passages of test items, and drops documents that are mostly made of them."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the weight of its source asks for."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token files and lists their documents with the place and number of their ids."""
    path = run_dir(spark, "corpus-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, tokenizer, end_id=2)
    return token_files.describe_token_files(spark, path)


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("test passages", drop_test_passages),
    ("source mix", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to what the one before it kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_dir(spark, name.replace(" ", "-")))
    return docs
