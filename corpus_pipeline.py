"""From raw documents to packed training sequences, one written table after another.

Each stage works on all that the stage before it kept. ``run`` writes every result as
Parquet into a new folder under the session's checkpoint folder and reads it again, so a
stage starts from stored data and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.llm.decontaminate import find_contamination
from audience.llm.ngram_join import similar_texts
from audience.llm.packing import pack_documents
from audience.llm.queries import vocabulary_file
from audience.llm.secrets import find_secrets, mask_secrets
from audience.llm.toxicity import remove_toxic
from audience.session import job_folder
from audience.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model learned from the labelled ones doesn't reject."""
    return remove_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the least id.

    Rows that repeat both id and text are one document. Rows that share an id only stay or
    go together, and rows without an id stay.
    """
    others = similar_texts(docs).where("not kept").select("doc_id")
    # the join has brought equal ids together, so their rows are compared without a shuffle
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 1 in 20 words are benchmark passages.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    own = F.xxhash64("doc_id", "text")
    found = find_contamination(docs.select(own.alias("row_key"), "text"), read_table(spark, folder, "benchmark"), key="row_key")
    return docs.withColumn("row_key", own).join(found.where("contaminated"), "row_key", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live credentials replaced by a mark."""
    return mask_secrets(docs, find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; the last one's result."""
    written = job_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
