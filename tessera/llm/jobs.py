"""The corpus jobs: each applies one operator of this package to a whole table.

Every job takes ``(spark, data_dir)`` and returns one row per document or page with digests
of what the operator produced, small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import centroids, decontamination, jaccard, lattice, main_text, mixing, quality, repeats, simhash, token_alignment, token_files, token_ids
from tessera.sources.tables import read_table
from tessera.workspace import run_dir


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain ten-word windows of test items, and of which items."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.find_overlaps(docs.select("doc_id", "text"), items)
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.item_ids"), 256).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated"))


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files and describes each document as read back from them."""
    path = run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.describe_token_files(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the fifty-word passages of earlier documents."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how close they are."""
    return simhash.compare_edits(read_table(spark, data_dir, "documents"))


#: Score from which a document counts as good.
GOOD = 0.7


def fold(doc_id: str, folds: int) -> Column:
    """Part of a fixed split by document id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labelled ones is kept out of the training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.train(docs, labels, usable=F.coalesce(fold("doc_id", 4) != 2, F.lit(False)))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    scored = lattice.score_texts(docs, fold("doc_id", 10) != 0, tokenizer)
    return scored.withColumn("held_out", F.coalesce(fold("doc_id", 10) == 0, F.lit(False)))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85% alike."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, percent=85)


def token_id_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as digests."""
    docs, tokenizer = read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = token_ids.encode_corpus(docs, tokenizer)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), token_ids.ids_sha256("ids").alias("ids_sha256"),
                          F.sha2(token_ids.decode_ids(encoded, F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components among forty, and how tight the clusters are."""
    vectors, clusters = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), k=40, rounds=5, dimensions=64, seed=2)
    total = clusters.agg(centroids.as_long(F.sum(F.col("inertia").cast("decimal(38,0)"))).alias("inertia"))
    described = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return (vectors.join(F.broadcast(described.crossJoin(total)), "cluster")  # forty rows
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    tokenizers = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_corpus(read_table(spark, data_dir, "documents"), *tokenizers)
