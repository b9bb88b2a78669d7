"""Score texts for toxicity with a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import written

MAX_LABELLED = 10_000
MAX_TERMS = 5_000
STEM = range(3, 13)
SURE = 25.0
FEATURES = ("weight", "density", "length")

# Digits and signs that stand for letters.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Zero-width characters and the soft hyphen.
HIDDEN = "​‌‍⁠﻿­"


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        character = chr(code)
        plain = unicodedata.normalize("NFKC", character).lower()
        plain = SIGNS.get(plain) or LOOKALIKES.get(plain) or plain
        folded = self[code] = "" if character in HIDDEN else plain if plain.isalpha() or unicodedata.combining(character) else " "
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Words in lower case with a space before each; look-alike letters and digits are read as the letters they stand for."""
    tokens = (text or "").translate(_FOLDING).split()
    return " " + " ".join(tokens) if tokens else ""


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem, in how many toxic and other documents a word begins with it."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({word[:n] for word in set(fold(text).split()) for n in STEM if n <= len(word)})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([counts[1][s] for s in stems], pa.int64()), pa.array([counts[0][s] for s in stems], pa.int64())],
            ["stem", "toxic", "other"],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with weights, and the logistic curve that turns their sum into a score."""

    terms: dict[str, float]
    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (), max_labelled: int = MAX_LABELLED) -> ToxicityModel:
        """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, from ``max_labelled`` labels at most.

        Labels other than 0 and 1 and labels without an id or a document are
        ignored. A term is a word beginning that toxic documents hold far more
        often than chance allows. A longer beginning that is ordinary is an
        exception to it, and so are the phrases in ``exceptions``. Without
        labels of both kinds, every text gets the same score.
        """
        chosen = (
            labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
        size = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
        if len(size) < 2:
            return cls({}, 30.0 if 1 in size else -30.0, (0.0,) * len(FEATURES))
        share = size[1] / (size[0] + size[1])
        stems = sample.select("text", "toxic").mapInArrow(_counted, "stem string, toxic long, other long")
        stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).withColumn("n", F.expr("toxic + other"))
        part = lambda n, p: F.when(n > 0, n * F.log(n / (F.col("n") * p))).otherwise(0.0)
        stems = written(
            stems.where("n > 4").withColumn("surprise", 2 * (part(F.col("toxic"), share) + part(F.col("other"), 1 - share)))
            .withColumn("weight", F.log((F.col("toxic") + 0.5) / (size[1] + 1)) - F.log((F.col("other") + 0.5) / (size[0] + 1))),
            "stems",
        )
        strong = stems.where((F.col("surprise") >= SURE) & (F.col("weight") > 1)).orderBy(F.desc("surprise"), "stem").limit(MAX_TERMS)
        found = {row.stem: row for row in strong.collect()}
        # A beginning that says no more than one of its continuations gives way to it.
        vague = {stem[:-1] for stem, row in found.items() if stem[:-1] in found and row.toxic >= 0.9 * found[stem[:-1]].toxic}
        terms = {stem: row.weight for stem, row in found.items() if stem not in vague}
        shorter = F.exists(F.sequence(F.lit(STEM[0]), F.length("stem")), lambda n: F.substring("stem", F.lit(1), n).isin(*terms)) if terms else F.lit(False)
        plain = stems.where((F.col("weight") < 0.5) & shorter).orderBy(F.desc("other"), "stem").limit(MAX_TERMS)
        terms |= {row.stem: 0.0 for row in plain.select("stem").collect()} | {fold(phrase)[1:]: 0.0 for phrase in exceptions if fold(phrase)}
        rows = cls(terms, 0.0, ()).measure(sample.select("doc_id", "text", "toxic"), "toxic int")
        fitted = LogisticRegression(labelCol="toxic", regParam=0.001).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
        return cls(terms, fitted.intercept, tuple(float(c) for c in fitted.coefficients))

    def measure(self, docs: DataFrame, more: str = "") -> DataFrame:
        """Per document, what the lexicon finds in its text; ``more`` declares a further column to carry along."""
        terms, extra = self.terms, [more.split()[0]] if more else []

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ahocorasick.Automaton()
            for term, weight in terms.items():
                finder.add_word(f" {term}", weight)
            finder.make_automaton()
            for batch in batches:
                weights, sizes = [], []
                for text in batch.column("text"):
                    folded = fold(text.as_py())
                    weights.append(float(sum(weight for _, weight in finder.iter_long(folded))) if terms and folded else 0.0)
                    sizes.append(folded.count(" "))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(batch.column, extra), pa.array(weights), pa.array(sizes, pa.int64())],
                                                 ["doc_id", *extra, "found", "n_words"])

        found = docs.select("doc_id", "text", *extra).mapInArrow(run, f"doc_id long, {more + ', ' if more else ''}found double, n_words long")
        return found.select(
            "doc_id", *extra, F.log1p("found").alias("weight"), F.log1p(100 * F.col("found") / F.greatest("n_words", F.lit(1))).alias("density"),
            F.log1p("n_words").alias("length"),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score, predicted`` for every row of ``docs(doc_id, text)``; null and empty texts score as texts without a hit."""
        line: Column = F.lit(self.intercept)
        for name, coefficient in zip(FEATURES, self.coefficients, strict=True):
            line = line + F.col(name) * coefficient
        return (
            self.measure(docs).select("doc_id", (1 / (1 + F.exp(-line))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        )
