"""Cross-entropy difference of documents between a target and a background model.

Both models are interpolated word-pair models over one vocabulary, with the same
smoothing and with counts scaled to the same corpus size, so only the texts
differ. A document's score is the mean over its words of the loss under the
target model minus the loss under the background model: the lower, the more it
reads like the target (Moore and Lewis, 2010). A document is always scored by
the counts of all others, so it cannot vouch for itself.

Words and pairs are counted over the whole corpus, so the models grow with it and
are never gathered in one place. Documents are taken in blocks. Each block lists
its different words and pairs once, dealt over slices of the corpus-wide count by
their hash, and gets the sums back in the same order. There are as many slices as
the corpus needs for ``SLICE_KEYS`` keys each. Within a slice a key has 32 bits,
so at any corpus size about one unseen pair in a thousand is taken for a seen one.

Defined results: NULL and blank texts have no words and a NULL score. Repeated
documents are counted and scored like any other. Without target documents the
target model gives every word the same chance. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formdigest.llm.blocks import Numbering, flat, slices
from formdigest.llm.words import words_of
from formdigest.session import fresh_location

PRIOR = 20.0
MODELS = ("everywhere", "target")
BLOCK_WORDS = 1_000_000
BATCH_WORDS = 250_000
SLICE_KEYS = 4_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
NUMBERED = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("words", pa.list_(pa.int32())), ("vocabulary", pa.list_(pa.int64()))])


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as word numbers, and after each block one row with the hashes that the numbers stand for."""
    first = TaskContext.get().partitionId() << 24
    words, filled, place, kind = Numbering(), 0, 0, None

    def closing() -> pa.RecordBatch:
        row = {"id": None, "block": first, "place": None, "words": None, "vocabulary": words.listed()}
        return pa.RecordBatch.from_pylist([row], pa.schema([kind, *NUMBERED]))

    for batch in (part for whole in batches for part in slices(whole, "words", BATCH_WORDS)):
        kind = batch.schema.field("id")
        hashes, counts = flat(batch["words"])
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        numbers = pa.ListArray.from_arrays(offsets, pa.array(words.number(hashes).astype(np.int32)))
        places = pa.array(np.arange(place, place + len(counts), dtype=np.int32))
        columns = [batch["id"], pa.array(np.full(len(counts), first)), places, numbers, pa.nulls(len(counts), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, schema=pa.schema([kind, *NUMBERED]))
        place, filled = place + len(counts), filled + len(hashes)
        if filled >= BLOCK_WORDS:
            yield closing()
            words, filled, place, first = Numbering(), 0, 0, first + 1
    if place:
        yield closing()


def _column(rows: pa.Table, name: str) -> np.ndarray:
    """A column's values but NULL; a group that one side of a join lacks has no columns at all."""
    return rows[name].drop_null().to_numpy() if name in rows.column_names else np.empty(0, np.int64)


class _Counted:
    """A block's words and pairs. A text's first word is paired with number 0, a word after another with that plus 1."""

    def __init__(self, rows: pa.Table):
        documents = rows.filter(pa.compute.is_valid(rows["place"]))
        listed = rows.filter(pa.compute.is_null(rows["place"]))["vocabulary"].combine_chunks()
        self.hashes = listed.flatten().to_numpy().view(np.uint64)
        self.documents, self.places = documents, documents["place"].to_numpy()
        self.words, self.counts = flat(documents["words"].combine_chunks())
        self.words = self.words.astype(np.int64)
        self.owner = np.repeat(np.arange(len(self.counts)), self.counts)
        self.before = np.append(0, self.words[:-1] + 1)
        self.before[(np.cumsum(self.counts) - self.counts)[self.counts > 0]] = 0
        self.pairs, self.pair = np.unique(self.before << 32 | self.words, return_inverse=True)

    def dealt(self, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words, then all pairs, by slice and key: their numbers, 32-bit keys, and where each slice ends."""
        before = np.append(np.uint64(0), self.hashes)[self.pairs >> 32]
        mixed = (before * STEP ^ self.hashes[self.pairs & 0xFFFFFFFF]) * STEP
        hashes = np.concatenate([self.hashes, mixed ^ (mixed >> np.uint64(29))])
        slice_of, keys = (hashes >> np.uint64(32)) % np.uint64(slices), hashes & np.uint64(0xFFFFFFFF)
        order = np.argsort(slice_of << np.uint64(32) | keys, kind="stable")
        return order, keys[order].astype(np.int64), np.cumsum(np.bincount(slice_of.astype(np.int64), minlength=slices))

    def totals(self, weight: np.ndarray | None = None) -> np.ndarray:
        singles = np.bincount(self.words, weight, minlength=len(self.hashes))
        return np.concatenate([singles, np.bincount(self.pair, weight, minlength=len(self.pairs))]).astype(np.int64)

    def marked(self, places: np.ndarray) -> np.ndarray:
        return np.isin(self.places, places)


def _packed(values: np.ndarray) -> bytes:
    """Small numbers up to 32 bits, compressed."""
    return pa.compress(values.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(rows: pa.Table, name: str) -> list[np.ndarray]:
    pairs = zip(rows[name], rows["size"].to_pylist(), strict=True)
    return [np.frombuffer(pa.decompress(part.as_buffer(), 4 * size, codec="zstd", asbytes=True), np.uint32) for part, size in pairs]


def _count(rows: pa.Table, targets: pa.Table, slices: int) -> pa.Table:
    """A block's keys, slice by slice, with their occurrences in all documents and in targets."""
    block = _Counted(rows)
    target = block.totals(block.marked(_column(targets, "marked"))[block.owner].astype(float))
    order, keys, ends = block.dealt(slices)
    parts = list(zip([0, *ends], ends))
    columns = [[_packed(np.diff(keys[i:j], prepend=0)) for i, j in parts]]
    columns += [[_packed(counts[order[i:j]]) for i, j in parts] for counts in (block.totals(), target)]
    listed = [np.arange(slices, dtype=np.int32), np.full(slices, rows["block"][0].as_py()), np.diff(ends, prepend=0).astype(np.int32)]
    return pa.table([*listed, *columns], ["slice", "block", "size", "keys", *MODELS])


def _add_up(rows: pa.Table) -> pa.Table:
    """Corpus-wide counts of one slice, in the order in which each block listed its keys."""
    ends = np.cumsum(rows["size"].to_numpy())
    _, at = np.unique(np.concatenate([np.cumsum(steps, dtype=np.uint32) for steps in _unpacked(rows, "keys")]), return_inverse=True)
    out = [rows["slice"], rows["block"], rows["size"]]
    for name in MODELS:
        total = np.bincount(at, np.concatenate(_unpacked(rows, name)))[at]
        out.append([_packed(total[i:j]) for i, j in zip([0, *ends], ends)])
    return pa.table(out, ["slice", "of_block", "size", *MODELS])


def _own(owner: np.ndarray, types: np.ndarray) -> np.ndarray:
    """How often each word's type occurs in its own document."""
    _, at, times = np.unique(owner << 32 | types, return_inverse=True, return_counts=True)
    return times[at]


def losses(block: _Counted, known: np.ndarray, sizes: dict[str, float], is_target: np.ndarray) -> np.ndarray:
    """Each document's mean loss per word, in nats, under the target and the background model."""
    own_pair, own_word = _own(block.owner, block.pair), _own(block.owner, block.words)
    # How often the word before occurs: its own counts, moved along by one.
    starts, previous = block.before == 0, np.maximum(block.before - 1, 0)
    own_before = np.where(starts, 1, np.append(1, own_word[:-1]))
    means = []
    for name, mine in (("target", is_target), ("everywhere", np.ones(len(is_target), bool))):
        counts, mine = known[name], mine[block.owner]
        scale = sizes["target_words"] / sizes["everywhere_words"] if name == "everywhere" and sizes["target_words"] else 1.0
        pair = np.maximum(counts[len(block.hashes) + block.pair] - own_pair * mine, 0) * scale
        word = np.maximum(counts[block.words] - own_word * mine, 0) * scale
        context = np.where(starts, sizes[f"{name}_documents"], counts[previous])
        context = np.maximum(context - own_before * mine, 0) * scale
        size = np.maximum(sizes[f"{name}_words"] - block.counts[block.owner] * mine, 0) * scale
        chance = (pair + PRIOR * (word + 1) / (size + sizes["vocabulary"])) / (context + PRIOR)
        mean = np.full(len(block.counts), np.nan)
        mean[block.counts > 0] = (np.bincount(block.owner, -np.log(chance), minlength=len(mean)) / np.maximum(block.counts, 1))[block.counts > 0]
        means.append(mean)
    return np.array(means)


def score(documents: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, both losses in nats per word, and ``score``, their difference.

    ``targets`` lists the ids of the documents that the target model learns from.
    """
    spark, place = documents.sparkSession, fresh_location(documents.sparkSession, "numbered-words")
    hashed = F.transform(words_of(F.lower(F.col(text))), lambda w: F.xxhash64(w))
    rows = documents.select(F.col(doc_id).alias("id"), hashed.alias("words"))
    kind = dict(rows.dtypes)["id"]
    rows.mapInArrow(_number, f"id {kind}, block bigint, place int, words array<int>, vocabulary array<bigint>").write.parquet(place)
    stored = spark.read.parquet(place)
    chosen = targets.select(F.col(doc_id).alias("id")).distinct()
    marks = stored.where("place IS NOT NULL").select("id", "block", "place", F.size("words").alias("n")).join(chosen, "id", "left_semi").checkpoint()
    everywhere = stored.where("place IS NOT NULL").agg(F.count("*").alias("documents"), F.sum(F.size("words")).alias("words")).first()
    target = marks.agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
    vocabulary = stored.select(F.explode("vocabulary").alias("word")).distinct().count()
    sizes = {f"{name}_{unit}": row[unit] or 0 for name, row in (("everywhere", everywhere), ("target", target)) for unit in ("documents", "words")}
    sizes["vocabulary"] = vocabulary + 1

    marks = marks.select(F.col("block").alias("of_block"), F.col("place").alias("marked"))
    slices = sizes["everywhere_words"] // SLICE_KEYS + 1
    counted = stored.groupBy("block").cogroup(marks.groupBy("of_block")).applyInArrow(
        lambda rows, targets: _count(rows, targets, slices), "slice int, block bigint, size int, keys binary, everywhere binary, target binary"
    )
    totals = counted.groupBy("slice").applyInArrow(_add_up, "slice int, of_block bigint, size int, everywhere binary, target binary")
    answers = totals.unionByName(marks, allowMissingColumns=True)

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, counts = _Counted(rows), answers.filter(pa.compute.is_valid(answers["slice"])).sort_by("slice")
        order, _, _ = block.dealt(slices)
        known = {name: np.empty(len(order)) for name in MODELS}
        for name, table in known.items():
            table[order] = np.concatenate(_unpacked(counts, name))
        means = losses(block, known, sizes, block.marked(_column(answers, "marked")))
        columns = [pa.array(c, from_pandas=True) for c in (*means, means[0] - means[1])]
        return pa.table([block.documents["id"], pa.array(block.counts, pa.int64()), *columns], ["id", "n_words", "target_loss", "background_loss", "score"])

    result = f"id {kind}, n_words bigint, target_loss double, background_loss double, score double"
    return stored.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(scored, result).withColumnRenamed("id", doc_id)
