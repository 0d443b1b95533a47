"""Exact duplicates, found batch by batch against an immutable snapshot.

Texts are equal when nothing but white space tells them apart. Each batch is
grouped by the SHA-256 of its texts. A static filter over the digests of the
stored groups then screens the batch: most new digests are surely absent and
never meet the stored ones. The rest are joined to the stored groups of their
digest, and one text of each side is compared byte by byte. Neither a false
alarm of the filter nor two texts of one digest in different batches can
therefore join groups that differ.

Of equal texts the row with the longest original text stays, then the one with
the smallest id. Defined results: NULL counts as empty, and empty texts are
equal; of fully repeated rows one stays; a NULL id loses against any other; an
empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formdigest.llm import fuse_filter
from formdigest.llm.words import packed, squeezed
from formdigest.session import work_dir

FILTER_KEYS = 100_000
FILTER_SCHEMA = "part int, seed int, segment int, slots binary"


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest."""
    joined = np.frombuffer(b"".join(digests.to_pylist()), np.uint8)
    return np.ascontiguousarray(joined.reshape(-1, 32)[:, :8]).view(np.uint64).ravel()


def _part(parts: int) -> Column:
    return F.pmod(F.hash("digest"), F.lit(parts)).alias("part")


def digest_of(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def build_filters(groups: DataFrame, parts: int) -> DataFrame:
    """One filter per part of the stored digests."""

    def build(part: pa.Table) -> pa.Table:
        seed, segment, slots = fuse_filter.build(_keys(part["digest"]))
        row = {"part": part["part"][0].as_py(), "seed": seed, "segment": segment, "slots": slots}
        kinds = pa.schema([("part", pa.int32()), ("seed", pa.int32()), ("segment", pa.int32()), ("slots", pa.binary())])
        return pa.Table.from_pylist([row], kinds)

    return groups.select("digest", _part(parts)).groupBy("part").applyInArrow(build, FILTER_SCHEMA)


def screen(digests: DataFrame, filters: DataFrame, parts: int) -> DataFrame:
    """The digests that the filters cannot rule out."""

    def perhaps(new: pa.Table, stored: pa.Table) -> pa.Table:
        if not new.num_rows or not stored.num_rows:
            return new.select(["digest"]).slice(0, 0)
        seed, segment, slots = (stored[name][0].as_py() for name in ("seed", "segment", "slots"))
        return new.select(["digest"]).filter(pa.array(fuse_filter.contains(_keys(new["digest"]), seed, segment, slots)))

    new = digests.select("digest", _part(parts)).groupBy("part")
    return new.cogroup(filters.groupBy("part")).applyInArrow(perhaps, "digest binary")


def _confirmed(stored: DataFrame, suspects: DataFrame, texts: DataFrame) -> DataFrame:
    """(digest, first) for every suspect group: the first batch of the stored group with the same text, or NULL.

    ``texts`` has (digest, id, body) of all documents; one text per group is compared.
    """
    new = suspects.select("digest", "best.id", F.lit(None).cast("int").alias("first"), F.lit(True).alias("new"))
    old = stored.join(suspects.select("digest"), "digest", "left_semi").select("digest", "best.id", F.col("batches")[0].alias("first"), F.lit(False).alias("new"))
    asked = new.unionByName(old).withColumnsRenamed({"digest": "of_digest", "id": "of_id"})
    bodies = texts.join(asked, (F.col("digest") == F.col("of_digest")) & F.col("id").eqNullSafe(F.col("of_id")))
    return bodies.groupBy("digest", "body").agg(F.min("first").alias("first"), F.max("new").alias("new")).where("new").select("digest", "first")


def add_batch(stored: DataFrame, batch: DataFrame, texts: DataFrame) -> DataFrame:
    """The stored groups with a grouped batch added: (digest, batches, best, group_size), one row per text.

    ``batches`` lists the batches that hold the text, the first one first.
    """
    parts = stored.count() // FILTER_KEYS + 1
    suspects = screen(batch, build_filters(stored, parts), parts).withColumn("suspect", F.lit(True)).checkpoint()
    marked = batch.join(suspects, "digest", "left").checkpoint()
    suspected = marked.where("suspect").drop("suspect")
    judged = suspected.join(_confirmed(stored, suspected, texts), "digest").checkpoint()
    known = judged.where("first IS NOT NULL").select("digest", "first", *[F.col(c).alias(f"new_{c}") for c in ("batches", "best", "group_size")])
    merged = stored.withColumn("first", F.col("batches")[0]).join(known, ["digest", "first"], "left").select(
        "digest",
        F.concat("batches", F.coalesce("new_batches", F.array().cast("array<int>"))).alias("batches"),
        F.least("best", F.coalesce("new_best", "best")).alias("best"),
        (F.col("group_size") + F.coalesce("new_group_size", F.lit(0))).alias("group_size"),
    )
    return merged.unionByName(marked.where("suspect IS NULL").drop("suspect")).unionByName(judged.where("first IS NULL").drop("first"))


def decide(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = 2) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and the digest of its text in hex.

    The table is taken in ``batches`` parts, each screened against the groups
    of those before it.
    """
    work_dir(documents.sparkSession)
    rows = documents.select(
        F.col(doc_id).alias("id"),
        digest_of(squeezed(F.col(text))).alias("digest"),
        (-F.length(F.coalesce(F.col(text), F.lit("")))).alias("shortness"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("row"), F.lit(batches)).cast("int")).checkpoint()
    texts = documents.select(F.col(doc_id).alias("id"), squeezed(F.col(text)).alias("body")).withColumn("digest", digest_of(F.col("body")))
    best = F.min(F.struct("shortness", F.col("id").isNull().alias("no_id"), "id", "row")).alias("best")
    stored = None
    for i in range(batches):
        batch = rows.where(F.col("batch") == i).groupBy("digest").agg(F.array(F.lit(i)).alias("batches"), best, F.count("*").alias("group_size")).checkpoint()
        stored = batch if stored is None else add_batch(stored, batch, texts).checkpoint()
    return rows.join(stored.withColumn("batch", F.explode("batches")).drop("batches"), ["digest", "batch"]).select(
        F.col("id").alias(doc_id),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with their own columns.

    Copies leave by id, so no text is moved to tell them apart. Only where
    rows repeat an id are the texts themselves looked at again.
    """
    decided = decide(documents, doc_id, text).select(F.col(doc_id).alias("id"), "kept", "text_sha256").checkpoint()
    fates = decided.groupBy("id").agg(F.count("*").alias("rows"), F.max("kept").alias("stays"))
    leaving, repeated = fates.where("rows = 1 AND NOT stays").select("id"), fates.where("rows > 1").select("id").checkpoint()
    rest = documents.join(leaving, documents[doc_id].eqNullSafe(leaving["id"]), "left_anti")
    if repeated.isEmpty():
        return rest
    unclear = documents.join(repeated, documents[doc_id].eqNullSafe(repeated["id"]), "left_semi")
    body = F.coalesce(F.col(text), F.lit(""))
    unclear = packed(unclear, id=F.col(doc_id), digest=F.sha2(squeezed(body), 256), size=F.length(body))
    stays = decided.where("kept").select(F.col("id").alias("stay_id"), "text_sha256")
    longest = F.row_number().over(Window.partitionBy("id", "digest").orderBy(F.desc("size")))
    chosen = unclear.join(stays, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    rest = rest.join(repeated, rest[doc_id].eqNullSafe(repeated["id"]), "left_anti")
    return rest.unionByName(chosen.withColumn("place", longest).where("place = 1").select("doc.*"))
