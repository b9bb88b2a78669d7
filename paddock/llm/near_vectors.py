"""Near-duplicate vectors through learned binary codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.session import written

SAMPLE = 20_000
ROUNDS = 20
FOUND = 0.997


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one, with a key by which equal vectors meet; none where a vector can't be compared."""
    for batch in batches:
        units, keys = [], []
        for vector in batch.column("embedding").to_pylist():
            values = np.array(vector or [0.0], float)
            size = np.linalg.norm(values)
            fine = np.isfinite(size) and size > 0
            units.append(values / size if fine else None)
            keys.append(xxhash.xxh3_128_digest((values + 0.0).tobytes()) if fine else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.list_(pa.float64())), pa.array(keys, pa.binary())], ["vec_id", "label", "unit", "vec_key"]
        )


def rotations(sample: np.ndarray, count: int, seed: int = 3) -> list[np.ndarray]:
    """Iterative quantisation: turn the main axes until the signs of the coordinates lose least.

    Each start gives another balanced rotation.
    """
    axes = np.linalg.eigh(np.cov(sample.T) + 1e-9 * np.eye(sample.shape[1]))[1]
    turned, random, found = sample @ axes, np.random.default_rng(seed), []
    for _ in range(count):
        rotation = np.linalg.qr(random.normal(size=axes.shape))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return found


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id, label, embedding``. Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable, its own included) and ``kept``. Vectors that are
    null, empty or zero or hold null or non-finite values, and vectors without
    a label, link with nothing; neither do vectors of different length.

    Rotations learned on at most ``SAMPLE`` vectors turn each vector into bits.
    The bits are cut into keys, one Hamming table each, and vectors that agree
    in any key are compared in full. Keys get longer with the number of
    vectors, so tables stay thin, and there are as many tables as it takes to
    find a pair at the threshold with probability ``FOUND``; closer pairs are
    found more surely. Equal vectors are compared once, as a class.
    """
    units = written(
        vectors.select("vec_id", "label", "embedding").mapInArrow(_usable, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, unit array<double>, vec_key binary"),
        "unit-vectors",
    )
    fine = units.where("vec_id is not null and label is not null and vec_key is not null")
    classes = written(fine.groupBy("label", "vec_key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")
    each = written(fine.join(classes.select("label", "vec_key", F.col("first_id").alias("vec_id"), "copies"), ["label", "vec_key", "vec_id"]).drop("vec_key"), "distinct-vectors")
    many = each.count()
    sizes = each.groupBy(F.size("unit").alias("size")).count().collect()
    found = None
    for size in (row.size for row in sizes):
        own = each.where(F.size("unit") == size)
        sample = np.array([row.unit for row in own.orderBy(F.xxhash64("vec_id")).select("unit").limit(SAMPLE).collect()])
        bits = min(size, max(8, math.ceil(math.log2(many + 1))))
        agree = (1 - math.acos(cosine) / math.pi) ** bits
        tables = math.ceil(math.log(1 - FOUND) / math.log(1 - agree))
        turns = np.hstack(rotations(sample, math.ceil(tables / (size // bits)))) if len(sample) > 1 else np.eye(size)
        keys = own.mapInArrow(_keys(turns, size, bits, tables), "a long, label string, place long, code long")
        found = keys if found is None else found.union(keys)
    if found is None:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = written(found, "vector-keys")
    pairs = found.join(found.withColumnRenamed("a", "b"), ["label", "place", "code"]).where("a < b").select("a", "b").distinct()
    side = lambda c: each.select(F.col("vec_id").alias(c), F.col("unit").alias(f"{c}_unit"), F.col("copies").alias(f"{c}_copies"))
    dot = F.aggregate(F.zip_with("a_unit", "b_unit", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = written(pairs.join(side("a"), "a").join(side("b"), "b").where(dot >= cosine).select("a", "b", "a_copies", "b_copies"), "vector-links")
    others = links.select(F.col("a").alias("first_id"), F.col("b_copies").alias("n")).union(links.select("b", "a_copies")).groupBy("first_id").agg(F.sum("n").alias("others"))
    groups = components(links).withColumnRenamed("node", "first_id")
    known = classes.join(others, "first_id", "left").join(groups, "first_id", "left")
    return (
        units.join(known, ["label", "vec_key"], "left")
        .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "first_id", "vec_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _keys(turns: np.ndarray, size: int, bits: int, tables: int):
    per_rotation = size // bits
    columns = [np.arange(bits) + bits * (t % per_rotation) + size * (t // per_rotation) for t in range(tables)]
    columns = [c for c in columns if c[-1] < turns.shape[1]]
    powers = 1 << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.array(batch.column("unit").to_pylist()).reshape(-1, size) @ turns > 0
            labels = batch.column("label").cast(pa.string())
            for table, own in enumerate(columns):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), labels, pa.array(np.full(len(signs), table)), pa.array(signs[:, own] @ powers)], ["a", "label", "place", "code"]
                )

    return run
