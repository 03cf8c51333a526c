"""Cleans a table of documents for language-model training, stage by stage.

Each stage takes what the one before it kept. Toxic documents, near-duplicates and documents
that hold benchmark items are dropped; repeated lines are cut out of the documents; what is
left is encoded as token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silicast.llm import bpe, decontamination, line_dedup, near_duplicates, toxicity
from silicast.llm.common import documents, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity model, trained on the labelled ones among them, lets pass."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(toxicity.labelled_sample(docs, labels))
    return toxicity.score(docs, model, score="_score").where(F.col("_score") < toxicity.TOXIC_SCORE).drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one. Those that had nothing else go."""
    cut = line_dedup.without_repeated_lines(docs).where("removed_lines = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(written(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    return bpe.encode_and_decode(docs, bpe.tokenizer_file(bpe.WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each to what the one before has written."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
