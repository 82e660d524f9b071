"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept, and is written as Parquet
before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.byte_cnn import THRESHOLD, fit_quality, score_quality
from landfall.llm.curriculum import RAMPS, in_training_order, place
from landfall.llm.near_duplicates import near_duplicates
from landfall.llm.packing import pack, read_vocabulary
from landfall.llm.suffix_dedup import find_repeats, without_repeats
from landfall.session import checkpoint_root
from landfall.sources.tables import read_table


OWN = ("doc_id", "text", "source")  # the columns that stages work with
SHINGLE = 5  # words in a row that near-duplicates are compared by


def aside(docs: DataFrame) -> DataFrame:
    """Put the columns that no stage needs into one, where their names can't clash with a stage's own."""
    return docs.select(*OWN, F.struct(*(c for c in docs.columns if c not in OWN)).alias("_others"))


def restored(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The given columns again, some of them with new values."""
    old = {c: F.col(c) if c in OWN else F.col("_others").getField(c) for c in columns}
    return docs.select(*(value.alias(c) for c, value in (old | changed).items()))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from the stored labels of the documents given."""
    network = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(aside(docs), network, keep=[*OWN, "_others"])
    return restored(scored.where(F.col("score") >= THRESHOLD), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = near_duplicates(docs, SHINGLE).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds. A character cut in two goes whole; n_chars follows the text."""
    cut = without_repeats(find_repeats(aside(docs)), keep=["doc_id", "source", "_others"], decoded=True)
    return restored(cut.withColumnRenamed("kept", "text"), docs.columns, n_chars=F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight; documents stand in training order, as often as they are taken."""
    return restored(in_training_order(place(aside(docs), RAMPS)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences for training."""
    return pack(docs, read_vocabulary(), keep=["doc_id"])


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents. Results between stages go to a new folder below the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
