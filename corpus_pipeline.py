"""From raw documents to token ids: a pipeline of five cleaning and encoding stages.

Each stage takes the session, the documents its predecessor kept and the folder of
input tables, and returns a DataFrame. ``run`` stores every stage's result in the
cluster's shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import decontamination, lines, quality, similar, wordbpe
from epiframe.llm.common import read_table
from epiframe.session import new_output_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a classifier learnt from the labelled ones accepts."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).dropDuplicates()
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = quality.fit(quality.document_features(labelled).join(labels, "doc_id"))
    return quality.keep_good(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take long lines that many documents share out of all but one of them."""
    kept = lines.drop_shared_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of similar ones."""
    again = similar.similar_documents(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(again, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    leaks = decontamination.find_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return wordbpe.encode(docs, wordbpe.read_vocabulary()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        out = new_output_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
