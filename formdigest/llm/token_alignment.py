"""Alignment of two tokenizers: which tokens of one cover the text of which tokens of the other.

Both vocabularies spell the same bytes, so the tokens of a text lie over it as
two rows of ranges. Every token points to the farthest-right token that
overlaps it. Following pointers leads to a token at whose end both rows break;
doubling all pointers at once reaches it in logarithmically many steps, however
long a chain is, and tokens with the same last token form a group. Every token
of one side in a group is linked to every token of the other side.

How well two token ids correspond is the number of documents that link them.
These counts are taken over the whole corpus and grow with it, so they are
never gathered in one place: documents are aligned in blocks, each block lists
its different id pairs once, and gets their corpus-wide counts back by a join.

Defined results: a text that is NULL or empty, or that a tokenizer does not
give back byte for byte, has no tokens. Repeated documents count like any
other. Very long texts are aligned whole. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formdigest.llm.blocks import Numbering
from formdigest.session import fresh_location

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 500_000
BLOCK_CHARS = 8_000_000
COLUMNS = "id {kind}, block string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<int>, times array<int>"
ALIGNED = COLUMNS + ", pairs array<bigint>, documents array<int>"


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either side, the last ``a`` token of its group.

    The ends are rising byte positions; both sides end at the same one.
    """
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    ends_here = b_ends[over_a] == a_ends
    farthest = np.concatenate([np.where(ends_here, np.arange(len(a_ends)), len(a_ends) + over_a), over_b])
    while True:
        beyond = farthest[farthest]
        if np.array_equal(beyond, farthest):
            return farthest[: len(a_ends)], farthest[len(a_ends) :]
        farthest = beyond


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's different ids, with their number of occurrences there."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _links(groups: int, a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, id pair, times) of every linked pair of different ids of a group."""
    (ga, a, a_times), (gb, b, b_times) = _counted(a_group, a), _counted(b_group, b)
    partners = np.bincount(gb, minlength=groups)
    each = np.repeat(np.arange(len(a)), partners[ga])
    firsts = np.cumsum(partners) - partners
    inner = np.arange(len(each)) - np.repeat(np.cumsum(partners[ga]) - partners[ga], partners[ga])
    other = firsts[ga[each]] + inner
    return ga[each], a[each] << 32 | b[other], a_times[each] * b_times[other]


class _Vocabularies:
    """Both tokenizers of one Python worker, with the bytes of every token."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes))
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.width, self.written = size, [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides, or none where a side does not give the text back."""
        spaced = (" " + text).encode("utf-8", "surrogatepass")
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text)
        same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == spaced
        return (a, b) if text and same else ([], [])

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Groups and links of some texts at once; a text's end always ends a group."""
        both = [self.encode(text or "") for text in texts]
        n_a, n_b = (np.array([len(ids[side]) for ids in both]) for side in (0, 1))
        a, b = (np.array([i for ids in both for i in ids[side]], np.int64) for side in (0, 1))
        a_last, b_last = last_tokens(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        lasts, a_group = np.unique(a_last, return_inverse=True)
        b_group = np.searchsorted(lasts, b_last)
        text_of = np.repeat(np.arange(len(texts)), n_a)[lasts]
        group, pairs, times = _links(len(lasts), a_group, a, b_group, b)
        in_a, in_b = np.bincount(a_group, minlength=len(lasts)), np.bincount(b_group, minlength=len(lasts))
        n_groups = np.bincount(text_of, minlength=len(texts))
        n_links = np.bincount(text_of, in_a * in_b, minlength=len(texts)).astype(np.int64)
        # Write every group's first side, then its second, in the order of the text.
        order = np.empty(len(a) + len(b), np.int64)
        a_closes, b_closes = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = a + a_closes * self.width
        order[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = b + b_closes * 2 * self.width
        parts, ends = list(map(self.written.__getitem__, order.tolist())), np.cumsum(n_a + n_b).tolist()
        written = ["".join(parts[i:j])[:-1] for i, j in zip([0, *ends], ends)]
        return {"counts": [n_a, n_b, n_groups, n_links], "groups": written, "text": text_of[group], "pairs": pairs, "times": times}


class _Block(Numbering):
    """The different id pairs of a block of documents, numbered as they come."""

    def __init__(self):
        super().__init__()
        self.name, self.chars, self.documents = uuid.uuid4().hex, 0, np.empty(0, np.int64)

    def add(self, texts: int, text: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Each text's links as numbers of this block, with how often they occur in it."""
        keys, at = np.unique(text << 32 | self.number(pairs), return_inverse=True)
        links, occur = keys & 0xFFFFFFFF, np.bincount(at, times, minlength=len(keys))
        seen = np.bincount(links, minlength=len(self.keys))
        seen[: len(self.documents)] += self.documents
        self.documents = seen
        offsets = pa.array(np.searchsorted(keys >> 32, np.arange(texts + 1)), pa.int32())
        return tuple(pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (links, occur))

    def closing_row(self, schema: pa.Schema) -> pa.RecordBatch:
        """The row that closes the block: its pairs by number, and how many of its documents hold each."""
        row = dict.fromkeys(schema.names) | {"block": self.name, "pairs": self.listed(), "documents": self.documents}
        return pa.RecordBatch.from_pylist([row], schema)


def align(documents: DataFrame, rank_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token groups, plus one row per block that lists its id pairs.

    ``rank_file`` holds a byte-level vocabulary, base64 tokens with their
    ranks; ``piece_file`` a sentence-piece model. A leading space is part of
    the text, because the second vocabulary always writes one. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``. :func:`weigh` takes the result, with more columns if
    the caller adds them.
    """
    lines = [line.split() for line in Path(rank_file).read_bytes().splitlines() if line.strip()]
    known = documents.sparkSession.sparkContext.broadcast(
        ({base64.b64decode(token): int(rank) for token, rank in lines}, Path(piece_file).read_bytes())
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, block, schema = _Vocabularies(*known.value), _Block(), None
        for batch in batches:
            schema = schema or pa.schema([
                ("id", batch.schema.field("id").type), ("block", pa.string()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
                ("groups", pa.string()), *[(n, pa.list_(pa.int32())) for n in ("links", "times")],
                ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32())),
            ])
            first = 0
            while first < batch.num_rows:
                texts, size = [], 0
                while first + len(texts) < batch.num_rows and size < CHUNK_CHARS:
                    texts.append(batch["text"][first + len(texts)].as_py())
                    size += len(texts[-1] or "")
                found = tokenizers.align(texts)
                links = block.add(len(texts), found["text"], found["pairs"], found["times"])
                columns = [
                    batch["id"].slice(first, len(texts)), pa.array([block.name] * len(texts)), *map(pa.array, found["counts"]),
                    pa.array(found["groups"], pa.string()), *links, *[pa.nulls(len(texts), schema.field(n).type) for n in ("pairs", "documents")],
                ]
                yield pa.record_batch(columns, schema=schema)
                first += len(texts)
                block.chars += size
                if block.chars >= BLOCK_CHARS:
                    yield block.closing_row(schema)
                    block = _Block()
        if block.chars:
            yield block.closing_row(schema)

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(aligned, ALIGNED.format(kind=dict(rows.dtypes)["id"])).withColumnRenamed("id", doc_id)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, total, best): documents that link the two ids, and whether no other pair of its first id has more.

    The window holds one first id with its partners, so it is bounded by the
    second vocabulary.
    """
    listed = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    totals = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("total"))
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    return totals.withColumn("best", F.col("total") == F.max("total").over(of_first))


def weigh(aligned: DataFrame) -> DataFrame:
    """Adds to every document the links that are their first id's best, and the sum of its links' counts.

    Columns: those of ``aligned`` but the groups and links, then ``n_best`` and
    ``count_sum``. The alignment is stored once, so that no text is encoded twice.
    """
    spark = aligned.sparkSession
    place = fresh_location(spark, "aligned")
    aligned.drop("groups").write.parquet(place)
    stored = spark.read.parquet(place)
    blocks = stored.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("number", "pair"))
    weights = blocks.join(pair_counts(stored), "pair").select(F.col("block").alias("of_block"), "number", "total", "best")
    documents = stored.where("pairs IS NULL").drop("pairs", "documents")
    kept = [c for c in documents.columns if c not in ("block", "links", "times")]

    def summed(rows: pa.Table, known: pa.Table) -> pa.Table:
        total, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        numbers = known["number"].to_numpy()
        total[numbers], best[numbers] = known["total"].to_numpy(), known["best"].to_numpy()
        links = rows["links"].combine_chunks()
        each, times = links.flatten().to_numpy(), rows["times"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(links.value_lengths().to_numpy())
        out = rows.select(kept)
        for name, weight in (("n_best", best), ("count_sum", total)):
            running = np.append(0, np.cumsum(weight[each] * times))
            out = out.append_column(name, pa.array(np.diff(running[ends], prepend=0)))
        return out

    schema = ", ".join([*[f"`{n}` {t}" for n, t in documents.select(kept).dtypes], "n_best bigint, count_sum bigint"])
    return documents.groupBy("block").cogroup(weights.groupBy("of_block")).applyInArrow(summed, schema)
