"""Extract the main text of web pages with boosted trees over the blocks of the page."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from paddock.llm import page_layouts
from paddock.llm.page_nodes import TOKEN, Block, features, read

LAYOUTS = 4_000
TREES = 20
DEPTH = 5


def _examples(seeds: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in seeds:
        for seed in part["id"]:
            html = page_layouts.page(seed)
            blocks, _ = read(html)
            marked = ["data-main" in t["attributes"] for t in TOKEN.finditer(html) if t["tag"] and not t["close"] and t["tag"] != "a"]
            main = [False, *marked]
            for n in range(len(blocks) - 1, 0, -1):
                main[blocks[n].parent] |= main[n]
            yield pd.DataFrame({"row": features(blocks).tolist(), "main": [float(m) for m in main]})


def train(spark: SparkSession, layouts: int = LAYOUTS) -> list[np.ndarray]:
    """Learn which blocks hold main text; each tree is a table of feature, threshold, left and right child, and value."""
    rows = spark.range(0, layouts, 1, 4).mapInPandas(_examples, "row array<double>, main double")
    rows = rows.select(array_to_vector("row").alias("features"), "main").cache()
    model = GBTClassifier(labelCol="main", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows)
    rows.unpersist()
    return _tables(model)


def _tables(model: GBTClassificationModel) -> list[np.ndarray]:
    tables = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        table: list[list[float]] = []

        def add(node, table=table, weight=weight) -> int:
            at = len(table)
            table.append([-1, 0, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                table[at][:4] = split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild())
            return at

        add(tree._call_java("rootNode"))
        tables.append(np.array(table))
    return tables


def chances(trees: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """For each row of features, the chance that the block holds main text."""
    total, each = np.zeros(len(rows)), np.arange(len(rows))
    for table in trees:
        at = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            left = rows[each, table[at, 0].astype(np.int64)] <= table[at, 1]
            at = np.where(left, table[at, 2], table[at, 3]).astype(np.int64)
        total += table[at, 4]
    return 1 / (1 + np.exp(-2 * total))


def decode(blocks: list[Block], chance: np.ndarray) -> list[bool]:
    """The likeliest choice of blocks in which no chosen block stands in one that isn't chosen."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    gain, none = np.log(chance).tolist(), np.log1p(-chance).tolist()
    for n in range(len(blocks) - 1, 0, -1):
        above = blocks[n].parent
        gain[above] += max(gain[n], none[n])
        none[above] += none[n]
    chosen = [True] * len(blocks)
    for n in range(1, len(blocks)):
        chosen[n] = chosen[blocks[n].parent] and gain[n] > none[n]
    return chosen


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out. Character references are decoded; white space,
    also between blocks, becomes one space. A null or empty page, and one
    without main text, gives an empty text. Markup may be broken: open tags
    end with the block around them.

    Pages carry no labels, so the trees learn from layouts made up by rule,
    whose main text is known, and from how blocks are shaped and named rather
    than from words.
    """
    trees = train(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [read(html or "") for html in part.column("html").to_pylist()]
                rows = [features(blocks) for blocks, _ in found]
                ends = np.cumsum([len(r) for r in rows])[:-1]
                texts = []
                for (blocks, pieces), chance in zip(found, np.split(chances(trees, np.vstack(rows)), ends), strict=True):
                    chosen = decode(blocks, chance)
                    texts.append(" ".join("".join(text if chosen[n] and n else " " for n, text in pieces).split()))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
