"""The jobs of this package over the tables of one folder, with production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.llm import archives, decontaminate, infill, main_text, manifest, mixing, ngram_join, packing, secrets, sharding, toxicity, vector_join
from audience.session import job_folder
from audience.sources.tables import read_table


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and link components among all embeddings with a cosine of at least 0.9."""
    return vector_join.similar_vectors(read_table(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shards are nearly equal in bytes."""
    return sharding.assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, each document a repository and its source the owner."""
    return secrets.find_secrets(read_table(spark, folder, "documents")).drop("live", "text_hash")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written into web archives in a new shared folder and read back."""
    archive = job_folder(spark, "archives")
    archives.write_archives(read_table(spark, folder, "pages"), archive)
    return archives.read_archives(spark, archive)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items."""
    return decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into token sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_file())


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of documents whose five-word n-grams overlap by 0.8 or more."""
    return ngram_join.similar_texts(read_table(spark, folder, "documents"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of
    the text rebuilt from it."""
    made = infill.infill_documents(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a Merkle tree over all, checked on texts some of which have changed."""
    docs = read_table(spark, folder, "documents")
    capitals = string.ascii_uppercase
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(
        "doc_id", "source",
        manifest.record_digest(*head, F.col("text")).alias("leaf"),
        manifest.record_digest(*head, changed).alias("found_leaf"),
    )
    proofs = manifest.merkle_proofs(rows, "doc_id", "source", "leaf")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(F.col("found_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
