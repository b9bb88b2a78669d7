"""Find credentials in texts and tell owner-specific ones from widely copied examples."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import written

KINDS = ("assign", "access", "hex", "bare")
_ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_BARE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Parts that give a made-up value away.
_PLACEHOLDERS = ("example", "sample", "changeme", "placeholder", "xxxx", "12345678", "abcdefgh")
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("looks_live", pa.bool_())])
_SCANNED = "row long, doc_id long, repository string, owner string, n_assign long, n_access long, n_hex long, base_sha256 string, " \
           "found array<struct<start int, kind int, end int, value long, looks_live boolean>>"


def looks_live(value: str) -> bool:
    """Whether a value is long, mixed and irregular enough for a generated credential."""
    if len(value) < 16 or not any(c.isdigit() for c in value) or not any(c.isalpha() for c in value):
        return False
    if any(part in value.lower() for part in _PLACEHOLDERS):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= 3.0


def spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind, end, value`` of every candidate, in text order; ``kind`` is a position in ``KINDS``.

    A bare candidate has no mark of its own but its looks, and stands outside all others.
    """
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), kind, m.end(), m[0]) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    found.sort()
    bare, at, reached = [], 0, 0
    for m in _BARE.finditer(text):
        while at < len(found) and found[at][0] < m.end():
            reached = max(reached, found[at][2])
            at += 1
        if reached <= m.start() and looks_live(m[0]):
            bare.append((m.start(), 3, m.end(), m[0]))
    return sorted(found + bare)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, lists = ([], [], []), [], []
        for text in batch.column("text"):
            found = spans(text.as_py() or "")
            for kind, column in enumerate(counts):
                column.append(sum(s[1] == kind for s in found))
            base = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in found if kind < 3)
            digests.append(hashlib.sha256(base.encode()).hexdigest())
            lists.append([(s, k, e, xxhash.xxh3_64_intdigest(v) - 2**63, k == 3 or looks_live(v)) for s, k, e, v in found])
        new = [pa.array(c, pa.int64()) for c in counts] + [pa.array(digests, pa.string()), pa.array(lists, pa.list_(_SPAN))]
        names = [c.split()[0] for c in _SCANNED.split(", ")[:9]]
        yield pa.RecordBatch.from_arrays(batch.columns[:4] + new, names)


def _with_ownership(found: DataFrame) -> DataFrame:
    """Add to each candidate how many ``owners`` and ``repositories`` hold its value.

    Values behind more than a thousandth of all candidates, so under a
    thousand of them, are joined by broadcast: none can crowd one task.
    """
    held = written(
        found.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("n").alias("n")),
        "credential-owners",
    )
    many = F.col("n") * 1000 > (held.agg(F.sum("n")).first()[0] or 0)
    frequent = F.broadcast(held.where(many).drop("n"))
    return found.join(frequent, "value").unionByName(found.join(frequent, "value", "left_anti").join(held.where(~many).drop("n"), "value"))


def find_credentials(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = 3, example_repositories: int = 5
) -> DataFrame:
    """Find credentials in whole texts and judge them by who else has the same value.

    ``docs`` has ``doc_id, text`` and the columns named by ``repository`` and
    ``owner``. Values assigned to a name like ``password`` or ``token``, access
    keys (``AKIA...``) and runs of 32 or more hex digits always count. Any other
    long irregular string is a bare candidate. The hashed values of all
    candidates are counted over the whole corpus: a value that at least
    ``example_owners`` owners hold in at least ``example_repositories``
    repositories is a widely copied example, any other is specific to its
    owners. Bare candidates count only if specific.

    Returns one row per document: ``doc_id``; ``n_assign, n_access, n_hex``;
    ``base_sha256``, a digest of these spans; ``spans``, all spans as
    ``kind:start:end`` in text order (code points, end exclusive);
    ``n_live``, those that are specific and look generated; ``n_copied``,
    widely copied examples. Null and empty texts have no spans. Documents without an
    owner or repository share an unnamed one. Repeated rows are scanned each,
    and count once as a repository.
    """
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        named(repository).alias("repository"), named(owner).alias("owner"), F.col("text").alias("text"),
    )
    scanned = written(rows.mapInArrow(_scan, _SCANNED), "credentials")
    document = ["row", "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]
    judged = _with_ownership(scanned.select(*document, "owner", "repository", F.inline("found")))
    copied = (F.col("owners") >= example_owners) & (F.col("repositories") >= example_repositories)
    told = judged.withColumn("copied", copied).where("kind < 3 or not copied").groupBy(document).agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("told"),
        F.count_if(F.col("looks_live") & ~F.col("copied")).alias("n_live"), F.count_if("copied").alias("n_copied"),
    )
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    listed = F.array_join(F.transform("told", lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
    columns = [*document[1:], "spans", "n_live", "n_copied"]
    # Documents left without a span: nothing found, or only bare candidates that are copied examples.
    empty = scanned.join(told.select("row"), "row", "left_anti")
    return told.withColumn("spans", listed).select(columns).unionByName(
        empty.select(*document[1:], F.lit("").alias("spans"), F.lit(0).cast("long").alias("n_live"), F.lit(0).cast("long").alias("n_copied")))
