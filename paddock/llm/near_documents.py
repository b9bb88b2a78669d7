"""Near-duplicate documents by an inverted join over MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.words import WordHashes, minimal_shingles, multipliers, shingles, words
from paddock.session import written

COORDINATES = 64
MATCHES = 36
CROWD = 50
BLOCK = 200


def _signed(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, factors = WordHashes(), multipliers(COORDINATES)
        marks = np.random.default_rng(11).integers(0, 2**63, COORDINATES, dtype=np.uint64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                counts, keys, posts = [], [], []
                for text in part.column("body"):
                    members = np.unique(shingles(hashes.of(words(text.as_py())), shingle_words))
                    counts.append(len(members))
                    keys.append(xxhash.xxh3_128_digest(members.tobytes()))
                    posts.append((minimal_shingles(members, factors) ^ marks).view(np.int64) if len(members) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(posts, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "posts"],
                )

    return run


def _members(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("body"), strict=True):
                members = np.unique(shingles(hashes.of(words(text.as_py())), shingle_words)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(members), doc.as_py())), pa.array(members)], ["a", "shingle"])

    return run


def _similar(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        members = lambda text: np.unique(shingles(hashes.of(words(text)), shingle_words))
        last, left = None, None
        for batch in batches:
            keep = []
            for a, one, two in zip(batch.column("a"), batch.column("a_body"), batch.column("b_body"), strict=True):
                if a != last:
                    last, left = a, members(one.as_py())
                right = members(two.as_py())
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that reach all that ``near`` reaches, at most one per row."""
    links, left = [], np.ones(len(near), bool)
    for start in range(len(near)):
        open_rows, left[start] = [start] if left[start] else [], False
        while open_rows:
            row = open_rows.pop()
            found = np.flatnonzero(near[row] & left)
            left[found] = False
            links.extend((row, other) for other in found)
            open_rows.extend(found)
    return links


def _linked_in_block(shingle_words: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        hashes = WordHashes()
        sets = [np.unique(shingles(hashes.of(words(text.as_py())), shingle_words)) for text in block.column("body")]
        sizes = np.array([len(members) for members in sets])
        _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = holders[shingle] > 1
        row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(holders > 1) - 1)[shingle[shared]]
        both, width = np.zeros((len(sets), len(sets))), 20_000
        for start in range(0, int((holders > 1).sum()), width):
            here = (column >= start) & (column < start + width)
            grid = np.zeros((len(sets), width), np.float32)
            grid[row[here], column[here] - start] = 1
            both += grid @ grid.T
        links = _spanning(100 * both >= percent * (sizes[:, None] + sizes - both))
        ids = block.column("doc_id").to_numpy()
        a, b = np.array(links, int).reshape(-1, 2).T
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return run


def near_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (the document stands for its group). Null, empty and blank texts
    have an empty set and are linked with nothing. Texts with fewer words than
    a shingle are compared as one run. Rows with the same text need no links:
    they share a class. A row without an id gets no component and is kept.

    Every document is posted under each coordinate of its MinHash signature.
    Two similar documents agree in most coordinates, so a document with too
    few shared postings drops out, and of the others only the rarest postings
    are joined: with ``s`` shared ones, any partner with ``MATCHES``
    agreements holds one of the rarest ``s - MATCHES + 1``. The frequent
    postings are skipped and counted from the signatures of the pair. Pairs
    that reach ``MATCHES`` are confirmed on their full sets.

    Within a posting, documents first meet one leader; what that unites is not
    compared again, so a group of thousands of near copies costs thousands of
    comparisons. Then all documents that share a posting and are still apart
    are compared, unless too few of their shingles occur in any other of them
    for a link. Where more than ``CROWD`` share a posting, they are dealt into
    blocks; a task compares the full sets of two blocks and returns only links
    that join what it found, so no pairs are written out. The others are
    paired; the closest pair of every two groups is confirmed first, and the
    rest only where the groups stay apart, so no link between groups is lost.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    sets = written(
        texts.mapInArrow(_signed(shingle_words), "doc_id long, n_shingles long, set_key binary, posts array<long>"),
        "signatures",
    )
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    signed = sets.join(classes.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"])
    posted = signed.select("doc_id", F.explode("posts").alias("post"))
    sizes = posted.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    rare = written(
        posted.join(sizes, "post").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("n", "post"))).alias("shared"))
        .where(F.size("shared") >= MATCHES)
        .withColumn("agreeing", F.expr("aggregate(shared, 0L, (sum, s) -> sum + s.n)"))
        .select("doc_id", "agreeing", F.explode(F.expr(f"slice(shared, 1, size(shared) - {MATCHES - 1})")).alias("s"))
        .select("doc_id", "agreeing", "s.post"),
        "postings",
    )
    ids = rare.select("doc_id").distinct()
    compared = written(signed.join(ids, "doc_id").select("doc_id", "n_shingles", "posts"), "compared-signatures")
    bodies = written(texts.join(ids, "doc_id"), "compared-texts")

    def likely(pairs: DataFrame) -> DataFrame:
        side = lambda c: compared.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"{c}_n"), F.col("posts").alias(f"{c}_posts"))
        return (
            pairs.join(side("a"), "a").join(side("b"), "b")
            .where(f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")
            .withColumn("matches", F.size(F.array_intersect("a_posts", "b_posts"))).where(F.col("matches") >= MATCHES)
            .drop("a_n", "b_n", "a_posts", "b_posts")
        )

    def confirmed(pairs: DataFrame) -> DataFrame:
        body = lambda c: bodies.select(F.col("doc_id").alias(c), F.col("body").alias(f"{c}_body"))
        return written(
            pairs.select("a", "b").join(body("b"), "b").join(body("a"), "a").select("a", "b", "a_body", "b_body")
            .mapInArrow(_similar(shingle_words, percent), "a long, b long"),
            "links",
        )

    leader = F.max(F.struct("agreeing", F.col("doc_id").alias("a")))
    stars = rare.join(rare.groupBy("post").agg(leader.alias("l")), "post").where("doc_id <> l.a").select("l.a", F.col("doc_id").alias("b"))
    links = confirmed(likely(stars.distinct()))
    groups = written(components(links), "groups")

    named = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_g"))
    placed = rare.select("post", F.col("doc_id").alias("a")).join(named("a"), "a", "left").withColumn("a_g", F.coalesce("a_g", "a"))
    apart = placed.groupBy("post").agg(F.min("a_g").alias("low"), F.max("a_g").alias("high")).where("low <> high").select("post")
    placed = written(placed.join(apart, "post"), "postings-apart")
    members = written(
        bodies.join(placed.select(F.col("a").alias("doc_id")).distinct(), "doc_id").mapInArrow(_members(shingle_words), "a long, shingle long"),
        "shingles-apart",
    )
    common = members.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    overlap = members.join(common, "shingle").groupBy("a").agg(F.count("*").alias("a_common"))
    one = written(
        placed.join(overlap, "a").join(compared.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("a_n")), "a")
        .where(f"100 * a_common >= {percent} * a_n"),
        "postings-open",
    )
    large = one.groupBy("post").agg(F.count("*").alias("n"), F.min("a").alias("first")).where(F.col("n") > CROWD)
    crowds = written(components(one.join(large, "post").select("first", "a").distinct().toDF("a", "b")), "crowds")
    blocks = crowds.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.col("other")
    dealt = (
        crowds.join(blocks, "component")
        .select("component", F.col("node").alias("doc_id"), "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where("own <> other or blocks = 1")
        .select("component", "doc_id", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
    )
    links = links.union(written(
        dealt.join(bodies, "doc_id").groupBy("component", "low", "high").applyInArrow(_linked_in_block(shingle_words, percent), "a long, b long"),
        "links",
    ))
    one = one.join(large, "post", "left_anti")
    two = one.select("post", *(F.col(c).alias(c.replace("a", "b", 1)) for c in one.columns if c != "post"))
    needed = f"{percent} * (a_n + b_n) <= {100 + percent} * least(a_common, b_common)"
    left = written(likely(one.join(two, "post").where("a_g < b_g").where(needed).select("a", "b", "a_g", "b_g").distinct()), "pairs-apart")
    closest = left.groupBy("a_g", "b_g").agg(F.max(F.struct("matches", "a", "b")).alias("p")).select("p.a", "p.b")
    links = links.union(confirmed(closest))
    groups = written(components(links), "groups")
    left = (
        left.select("a", "b").join(named("a"), "a", "left").join(named("b"), "b", "left")
        .where("coalesce(a_g, a) <> coalesce(b_g, b)")
    )
    groups = written(components(links.union(confirmed(left))), "groups")
    return (
        sets.join(classes, "set_key", "left").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
