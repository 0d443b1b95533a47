"""Near-duplicate documents by probability-weighted minhashing.

A document is its five-word shingles, weighted by how often they occur. Every
shingle is a Poisson process whose rate is its weight; each arrival falls into
one register of the signature, and the first arrival keeps it. Two documents
agree in a register with the probability Jaccard similarity of their weighted
shingles (Ertl's ProbMinHash). A shingle stops as soon as its next arrival is
later than every register's first, so a signature costs little more than one
draw per shingle.

Registers are cut into bands, and texts that share a band value are compared.
Where many share one, they are compared with one of them first; those that this
does not connect meet again through their rarest shingles, which finds every
similar pair among them. Two texts are similar if they have at least ``SIMILAR``
of their shingles in common, each counted as often as it occurs (the Jaccard
similarity of multisets). That is compared exactly. It never exceeds the
probability Jaccard, so the signatures meet every similar pair at least as often
as its similarity promises. Classes are the connected components of the similar
pairs.

Defined results: equal word sequences share a class. Texts of one to four words
are one shingle. NULL, empty and blank texts are equal word sequences too and
form one class. The class id is the smallest document id in the class; repeated
ids are treated as separate rows. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formdigest.llm.components import components, tasks_for
from formdigest.llm.words import packed, words_of
from formdigest.session import work_dir

SHINGLE = 5
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
SIMILAR = 0.8
FEW = 12
BROADCAST_ROWS = 20_000
# Keeps rounding from dropping a pair that is exactly similar enough.
SLACK = 1e-6
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every shingle of texts given as one array of word hashes."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    place = np.arange(len(words))
    rolled = np.zeros(len(words), np.uint64)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    for k in range(SHINGLE):
        inside = place + k < ends
        rolled = rolled * STEP + np.where(inside, padded[k : k + len(words)], np.uint64(k))
    whole = place + SHINGLE <= ends
    first = place == ends - np.repeat(counts, counts)
    used = whole | (first & (np.repeat(counts, counts) < SHINGLE))
    return owner[used], _mix(rolled[used])


def signatures(owner: np.ndarray, hashes: np.ndarray, documents: int) -> np.ndarray:
    """The winning shingle of every register, one row per document."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])) if len(owner) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    weight = np.diff(np.append(starts, len(owner))).astype(np.float64)
    owner, hashes = owner[starts], hashes[starts]
    first = np.full(documents * REGISTERS, np.inf)
    winner = np.zeros(documents * REGISTERS, np.uint64)
    time, draw = np.zeros(len(owner)), hashes.copy()
    while len(owner):
        draw = draw + STEP
        random = _mix(draw)
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        register = owner * REGISTERS + (_mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = time == first[register]
        winner[register[won]] = hashes[won]
        going = time < first.reshape(documents, REGISTERS).max(axis=1)[owner]
        owner, hashes, weight, time, draw = owner[going], hashes[going], weight[going], time[going], draw[going]
    return winner.reshape(documents, REGISTERS)


def _flat(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return words.flatten().to_numpy().view(np.uint64), words.value_lengths().to_numpy()


def _slices(batch: pa.RecordBatch, words: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about so many words."""
    filled = np.cumsum(batch["words"].value_lengths().to_numpy()) // words
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _band_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in _slices(whole)):
        owner, hashes = shingles(*_flat(batch["words"]))
        winners = signatures(owner, hashes, batch.num_rows).reshape(batch.num_rows, BANDS, BAND_ROWS)
        values = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), winners.shape[:2])
        for i in range(BAND_ROWS):
            values = _mix(values * STEP + winners[:, :, i])
        offsets = pa.array(np.arange(batch.num_rows + 1) * BANDS, pa.int32())
        bands = pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64).ravel()))
        yield pa.record_batch([batch["id"], batch["digest"], bands], ["id", "digest", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as a set in which the second and later occurrences of a shingle are elements of their own."""
    for batch in (part for whole in batches for part in _slices(whole)):
        owner, hashes = shingles(*_flat(batch["words"]))
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        place = np.arange(len(owner))
        new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
        again = (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)
        elements = np.where(again > 0, _mix(hashes + again * STEP), hashes)
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(elements.view(np.int64)))
        yield pa.record_batch([batch["node"], sets], ["node", "shingles"])


def _texts(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    words = words_of(F.col(text))
    df = documents.select(F.col(doc_id).alias("id"), words.alias("spelled"))
    return df.select(
        "id", F.unhex(F.sha2(F.array_join("spelled", " "), 256)).alias("digest"), F.transform("spelled", lambda w: F.xxhash64(w)).alias("words")
    )


def _compare(pairs: DataFrame, sets: DataFrame, tasks: int) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of at least ``SIMILAR``.

    Only the sets of texts in the pairs are shuffled. Their ids are broadcast
    when they are few, as they are in all but the first rounds.
    """
    pairs = pairs.distinct().checkpoint().coalesce(tasks)
    used = pairs.select(F.explode(F.array("node", "root")).alias("node")).distinct()
    sets = sets.join(F.broadcast(used) if pairs.count() <= BROADCAST_ROWS else used, "node", "left_semi")
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in ("node", "root"))
    shared = F.size(F.array_intersect("of_node", "of_root"))
    alike = shared * (1 + SIMILAR) >= SIMILAR * (F.size("of_node") + F.size("of_root"))
    return pairs.join(a, "node").join(b, "root").where(alike).select("node", "root")


def _rarest(sets: DataFrame, crowded: DataFrame) -> DataFrame:
    """(shingle, node, rest, size, shared): the rarest shingles of the crowded texts.

    ``rest`` counts a text's shingles from this one on, from rare to common.
    Similar texts have at least ``SIMILAR`` of either text in common, so the
    rarest shingle that they share has at least that many from it on. Shingles
    of one text only lead to no other text and are left out. ``shared`` is how
    many texts have a shingle of this text, on average.
    """
    texts = sets.join(crowded, "node", "left_semi").select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = texts.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    of_text = Window.partitionBy("node")
    ranked = texts.join(often, "shingle").select(
        "shingle", "node", "size", F.row_number().over(of_text.orderBy(F.desc("often"), "shingle")).alias("rest"),
        (F.sum("often").over(of_text) / F.col("size")).alias("shared"),
    )
    return ranked.where(F.col("rest") >= SIMILAR * F.col("size") - SLACK)


def _join_crowded(lists: DataFrame, sets: DataFrame, stars: DataFrame) -> DataFrame:
    """``stars`` with the links between all similar texts that share one of their rarest shingles.

    Texts that are connected already are not compared. Where few texts of a
    shingle are outside its largest component, they are compared with all its
    texts. Elsewhere the text with the most widely shared wording is compared
    with all others first, because edited copies resemble their original more
    than each other. It then has no comparison left and leaves; all others stay.
    """
    few = FEW
    while True:
        parts = lists.join(stars.withColumnRenamed("root", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
        sizes = parts.groupBy("shingle", "part").agg(F.count("*").alias("texts"), F.max(F.struct("shared", "node")).alias("best"))
        sizes = sizes.groupBy("shingle").agg(
            F.max(F.struct("texts", "part")).alias("largest"), F.sum("texts").alias("texts"), F.max("best")["node"].alias("centre")
        )
        sizes = sizes.select("shingle", "centre", F.col("largest.part").alias("main"), (F.col("texts") - F.col("largest.texts")).alias("outside"))
        parts = parts.join(sizes.where("outside > 0"), "shingle").checkpoint()
        rows = parts.count()
        if not rows:
            return stars
        tasks = tasks_for(rows)
        parts = parts.coalesce(tasks)
        asking = F.when(F.col("outside") <= few, F.col("part") != F.col("main")).otherwise(F.col("node") == F.col("centre"))
        asking = parts.where(asking).select("shingle", *[F.col(c).alias(f"a_{c}") for c in ("node", "part", "rest", "size")])
        needed = SIMILAR / (1 + SIMILAR) * (F.col("size") + F.col("a_size")) - SLACK
        pairs = parts.join(asking, "shingle").where((F.col("part") != F.col("a_part")) & (F.least("rest", "a_rest") >= needed))
        pairs = pairs.select(F.greatest("node", "a_node").alias("node"), F.least("node", "a_node").alias("root"))
        stars = components(stars.unionByName(_compare(pairs, sets, tasks)))
        lists = parts.where((F.col("outside") > few) & (F.col("node") != F.col("centre"))).select(*lists.columns)
        few *= 4


def connected(bands: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, root) for every text that is connected to a smaller one by similar texts.

    ``bands`` has (band, node). All members of a small band value are compared,
    and those of a large one with one centre. Texts of large band values that
    are not all connected by then meet again through their rarest shingles.
    """
    tasks = tasks_for(bands.count())
    # Band values draw one of two centres, so a text meets few in all its bands.
    centre = F.min(F.struct(F.xxhash64(F.pmod("band", F.lit(2)), "node").alias("draw"), "node"))["node"]
    shared = bands.groupBy("band").agg(centre.alias("root"), F.count("*").alias("members")).where("members > 1")
    dealt = bands.join(shared, "band")
    few = dealt.where(F.col("members") <= FEW).select("band", "node")
    other = few.select("band", F.col("node").alias("root"))
    pairs = few.join(other, "band").where("node > root").select("node", "root")
    many = dealt.where(F.col("members") > FEW).select("band", "node", "root").checkpoint().coalesce(tasks)
    to_centre = many.where("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    stars = components(_compare(pairs.unionByName(to_centre), sets, tasks))
    parts = many.select("band", "node").join(stars, "node", "left").withColumn("part", F.coalesce("root", "node"))
    mixed = parts.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    crowded = parts.join(mixed, "band", "left_semi").select("node").distinct().checkpoint()
    return stars if crowded.isEmpty() else _join_crowded(_rarest(sets, crowded).checkpoint(), sets, stars)


def classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the ``class_id`` that near duplicates share."""
    work_dir(documents.sparkSession)
    kinds = dict(documents.select(F.col(doc_id).alias("id")).dtypes)["id"]
    signed = _texts(documents, doc_id, text).mapInArrow(_band_values, f"id {kinds}, digest binary, bands array<bigint>")
    signed = signed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    same = signed.groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("least_id")).checkpoint()
    bands = signed.join(same, signed["row"] == same["node"]).select(F.explode("bands").alias("band"), "node")
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    bands = bands.join(shared, "band").checkpoint()
    wanted = same.join(bands.select("node").distinct(), "node").join(signed.select(F.col("row").alias("node"), "id"), "node")
    texts = _texts(documents, doc_id, text)
    chosen = texts.join(wanted.select("digest", "id", "node"), (texts["digest"] == wanted["digest"]) & texts["id"].eqNullSafe(wanted["id"]))
    sets = chosen.select("node", "words").mapInArrow(_shingle_sets, "node bigint, shingles array<bigint>")
    sets = sets.groupBy("node").agg(F.first("shingles").alias("shingles")).checkpoint()
    stars = connected(bands, sets)
    rooted = same.join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("class_id"))
    named = rooted.join(named, "root").select("digest", "class_id")
    return signed.select("id", "digest").join(named, "digest").select(F.col("id").alias(doc_id), "class_id")


def keep_one(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every class, with its own columns: the one whose id names the class."""
    leaving = classes(documents, doc_id, text).where(~F.col(doc_id).eqNullSafe(F.col("class_id"))).select(F.col(doc_id).alias("id"))
    rest = documents.join(leaving, documents[doc_id].eqNullSafe(leaving["id"]), "left_anti")
    again = documents.groupBy(doc_id).count().where("count > 1").select(F.col(doc_id).alias("id")).checkpoint()
    if again.isEmpty():
        return rest
    repeated = packed(rest.join(again, rest[doc_id].eqNullSafe(again["id"]), "left_semi"), id=F.col(doc_id), size=F.length(text))
    first = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("size")))
    once = repeated.withColumn("place", first).where("place = 1").select("doc.*")
    return rest.join(again, rest[doc_id].eqNullSafe(again["id"]), "left_anti").unionByName(once)
