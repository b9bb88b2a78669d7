"""From raw documents to encoded training text, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import without_benchmark
from paddock.llm.line_dedup import drop_repeated_lines
from paddock.llm.near_documents import near_documents
from paddock.llm.piece_lattice import encode
from paddock.llm.queries import held_out, piece_file
from paddock.llm.toxicity import ToxicityModel
from paddock.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, learned from the labelled ones, doesn't call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(5, 0))
    toxic = ToxicityModel.fit(docs, labels).score(docs).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many of them share; their lengths are counted anew."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    copies = near_documents(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as piece ids."""
    return encode(docs, piece_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is written before the next one starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
