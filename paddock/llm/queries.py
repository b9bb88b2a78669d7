"""Each operator over its whole table: functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.credentials import find_credentials
from paddock.llm.decontamination import benchmark_matches
from paddock.llm.hidden_markov import score_texts
from paddock.llm.line_dedup import drop_repeated_lines
from paddock.llm import piece_lattice
from paddock.llm.near_documents import near_documents
from paddock.llm.near_vectors import near_vectors
from paddock.llm.page_text import main_text
from paddock.llm.ranked_search import ranked_documents
from paddock.llm.repeated_spans import drop_repeated_spans
from paddock.llm.reply_trees import conversations, formatted, read_turns, threads, unescape
from paddock.llm.spelling_variants import spelling_variants, word_counts
from paddock.llm.toxicity import ToxicityModel


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_documents(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, how many of them go as repeated, and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles, with the item."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), shingle_words=5, containment=0.8)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one."""
    return drop_repeated_spans(_table(spark, folder, "documents"), min_sentences=2, min_words=20)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training: a fixed share of the ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = ToxicityModel.fit(docs, labels.where(~held_out(5, 0)))
    return model.score(docs).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def piece_file() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, with its three most likely segmentations."""
    return piece_lattice.encode(_table(spark, folder, "documents"), piece_file(), count=3)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` as training conversations and digest what is read back from them."""
    told = conversations(threads(turns)).select(F.col("tree_id").alias("conv_id"), "segments", formatted(F.col("segments")).alias("whole"))
    told = told.withColumn("turns", read_turns(F.col("whole"))).withColumn(
        "loss", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("whole").cast("long").alias("formatted_chars"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return near_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the others, next to plain word frequencies."""
    return score_texts(_table(spark, folder, "documents"), held_out(7, 2))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length."""
    return main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def ranked_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), wanted=10)


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of every word that stands at least three times in all documents, with made-up typing slips."""
    counts = word_counts(_table(spark, folder, "documents"), slip=97)
    return spelling_variants(counts.where((F.length("word") >= 5) & (F.col("n") >= 3)))


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; each document is a repository of its own, owned by its source."""
    return find_credentials(_table(spark, folder, "documents"), repository="doc_id", owner="source")
