"""Byte-level BPE encoding and decoding with a published rank file.

Texts are first cut into pieces: contractions, runs of letters, digits or
other characters with one leading space, and white space. No regular
expression is run. Every code point gets a class, a small automaton over the
classes says where pieces begin, and an associative scan runs it over millions
of characters at once: the transition of a block of characters is a function
from state to state, and such functions compose in any grouping. The pieces
are then merged pair by pair in rank order, through a cache that lives as long
as the Python worker.

Texts are encoded, and decoded again if asked, a few at a time, and their tokens
leave the worker before the next ones are read. Its memory therefore depends on
the longest text, not on how many there are.

Defined results: NULL and empty texts have no tokens and decode to no bytes;
repeated texts encode alike; texts of any length are encoded whole. An empty
table gives no rows. A caller's other columns stay together in one column, so
no name can clash.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Character classes. A blank that another character follows is the last of
# its run: a space then opens the next piece, any other blank stands alone.
LETTER, DIGIT, OTHER, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2, BREAK = range(9)
# States: inside a run of one class, after an opening space, inside a
# contraction with one or two letters to go, and after a finished piece.
IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_BLANKS, OPENED, ONE_LEFT, TWO_LEFT, CLOSED = range(8)
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0                　"
)
TEXT_BREAK = "\ud800"  # cannot occur in a valid text
BLOCK = 64
CHUNK_CHARS = 250_000
CACHE_PIECES = 100_000
SHORT_PIECE = 32  # longer pieces are rare and not cached
NO_RANK = 1 << 31


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For every (state, class): the next state, and whether a piece begins at the character."""
    step = np.empty((8, 9), np.uint8)
    step[:] = (IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_BLANKS, OPENED, CLOSED, ONE_LEFT, TWO_LEFT, CLOSED)
    begins = np.ones((8, 9), bool)
    for state, kind in ((IN_LETTERS, LETTER), (IN_DIGITS, DIGIT), (IN_OTHERS, OTHER), (IN_BLANKS, BLANK)):
        begins[state, kind] = begins[OPENED, kind] = False
    begins[OPENED, BLANK] = True
    for state in (IN_OTHERS, OPENED):  # an apostrophe inside a run, or after a space, is no contraction
        step[state, [QUOTE_1, QUOTE_2]], begins[state, [QUOTE_1, QUOTE_2]] = IN_OTHERS, False
    step[TWO_LEFT, LETTER], step[ONE_LEFT, LETTER] = ONE_LEFT, CLOSED
    begins[[TWO_LEFT, ONE_LEFT], LETTER] = False
    return step, begins


def _character_classes() -> np.ndarray:
    """The class of every code point by its Unicode general category.

    An encoding of single bytes whose pattern matches one category passes on
    just the characters of that category. So the table follows the Unicode
    version of the library that other users of the rank file run.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([i]): i for i in range(256)}
    for category, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT)):
        members = tiktoken.Encoding(category, pat_str=category, mergeable_ranks=single, special_tokens={})
        found = bytes(members.encode_ordinary(everything)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[[ord(c) for c in WHITE_SPACE]] = BLANK
    table[ord(TEXT_BREAK)] = BREAK
    return table


def _classify(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    kinds = table[codes]
    following = np.append(kinds[1:], np.uint8(BREAK))
    last = (kinds == BLANK) & (following != BLANK) & (following != BREAK)
    kinds[last] = np.where(codes[last] == 32, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(codes[:-1] == 39)
    first, second = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = QUOTE_1
    pairs = first * np.uint32(256) + second
    long = np.isin(pairs, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (second < 256)
    kinds[quotes[long]] = QUOTE_2
    return kinds


def piece_starts(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin, by a two-level scan over blocks of characters."""
    step, begins = _automaton()
    kinds = np.full(-(-len(codes) // BLOCK) * BLOCK, BREAK, np.uint8)
    kinds[: len(codes)] = _classify(codes, table)
    blocks = np.ascontiguousarray(kinds.reshape(-1, BLOCK).T)
    flat, flat_begins = step.ravel(), begins.ravel()
    through = np.tile(np.arange(8, dtype=np.uint8), (blocks.shape[1], 1))
    for kind in blocks:
        through = flat[through * np.uint8(9) + kind[:, None]]
    reach = 1
    while reach < len(through):  # compose each block's function with all before it
        through[reach:] = np.take_along_axis(through[reach:], through[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.append(np.uint8(CLOSED), through[:-1, CLOSED])
    found = np.empty(blocks.shape, bool)
    for i, kind in enumerate(blocks):
        at = state * np.uint8(9) + kind
        found[i], state = flat_begins[at], flat[at]
    return np.flatnonzero(found.T.ravel()[: len(codes)])


def _merges(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of tokens whose bytes together are a token, sorted, with that token; and the token of each byte."""
    pairs = [
        (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    table = np.array(sorted(pairs) or [(-1, NO_RANK)], np.int64).T.copy()
    return table[0], table[1], np.array([ranks[bytes([i])] for i in range(256)], np.int64)


def merge_short(pieces: list[bytes], keys: np.ndarray, pair_ranks: np.ndarray, of_byte: np.ndarray) -> list[bytes]:
    """Token ids, as int32 bytes, of many short pieces at once.

    One row per piece; in each round every row merges its adjacent pair of
    lowest rank, leftmost on ties, until no row has a pair left to merge.
    """

    def rank(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a << 32 | b
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (a >= 0) & (b >= 0), pair_ranks[at], NO_RANK)

    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    columns = np.arange(lengths.max() + 1)
    ids = np.full((len(pieces), len(columns)), -1, np.int64)
    ids[columns < lengths[:, None]] = of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    order = np.full(ids.shape, NO_RANK, np.int64)
    order[:, :-1] = rank(ids[:, :-1], ids[:, 1:])
    rows = np.arange(len(pieces))
    while len(rows):
        at = order[rows].argmin(1)
        low = order[rows, at]
        rows, at, low = rows[low < NO_RANK], at[low < NO_RANK], low[low < NO_RANK]
        each, later = np.arange(len(rows)), columns[:-1] > at[:, None]
        for table in (ids, order):  # close the gap that the merged pair leaves
            part = table[rows]
            part[:, :-1] = np.where(later, part[:, 1:], part[:, :-1])
            part[:, -1] = -1 if table is ids else NO_RANK
            table[rows] = part
        ids[rows, at] = low
        order[rows, at] = rank(low, ids[rows, at + 1])
        inner = each[at > 0]
        order[rows[inner], at[inner] - 1] = rank(ids[rows[inner], at[inner] - 1], low[inner])
    found = ids >= 0
    flat, ends = ids[found].astype(np.int32).tobytes(), np.cumsum(found.sum(1)) * 4
    return [flat[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one piece of any length, through a heap and linked parts."""
    end, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))

    def rank(i: int) -> tuple[int, int, int]:
        stop = end[end[i]] if end[i] < len(piece) else 0
        return (ranks.get(piece[i:stop], NO_RANK) if stop else NO_RANK), i, stop

    heap = [rank(i) for i in range(len(piece))]
    heapq.heapify(heap)
    alive = [True] * len(piece)
    while heap and heap[0][0] != NO_RANK:
        low, i, stop = heapq.heappop(heap)
        if not alive[i] or rank(i) != (low, i, stop):
            continue
        alive[end[i]] = False
        end[i] = stop
        if stop < len(piece):
            before[stop] = i
        heapq.heappush(heap, rank(i))
        if before[i] >= 0:
            heapq.heappush(heap, rank(before[i]))
    return [ranks[piece[i : end[i]]] for i in range(len(piece)) if alive[i]]


def _learn(pieces: set[str], model: dict) -> dict[str, bytes]:
    """Token ids of new pieces; a piece that is a token needs no merging. Short ones join the cache."""
    cache, ranks, short, long = model["cache"], model["ranks"], {}, {}
    for piece in pieces:
        data = piece.encode()
        if data in ranks:
            cache[piece] = ranks[data].to_bytes(4, "little")
        elif len(data) <= SHORT_PIECE:
            short[piece] = data
        else:
            long[piece] = np.array(merge_long(data, ranks), np.int32).tobytes()
    if short:
        cache.update(zip(short, merge_short(list(short.values()), *model["merges"]), strict=True))
    return long


def _encode(texts: list[str], model: dict) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts in one array, and the number of tokens of each text."""
    joined = TEXT_BREAK.join(texts) + TEXT_BREAK
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = piece_starts(codes, model["classes"])
    bounds = [*starts.tolist(), len(joined)]
    pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
    cache = model["cache"]
    if len(cache) > CACHE_PIECES:
        cache.clear()
    cache[TEXT_BREAK] = b""
    long = _learn(set(pieces).difference(cache), model)
    ids = [cache.get(piece) or long.get(piece, b"") for piece in pieces] if long else list(map(cache.__getitem__, pieces))
    counts = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
    ends = counts[codes[starts] == ord(TEXT_BREAK)]
    return np.frombuffer(b"".join(ids), np.int32), np.diff(ends, prepend=0)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Groups of whole texts of about ``CHUNK_CHARS`` characters, each with the place of its first text."""
    chunk, size, first = [], 0, 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield first, chunk
            first += len(chunk)
            chunk, size = [], 0
    if chunk:
        yield first, chunk


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def _decode(ids: np.ndarray, begins: np.ndarray, starts: np.ndarray, model: dict) -> pa.Array:
    """The bytes of several texts, with each token's written where it begins; ``starts`` has every text's first byte and the end."""
    lengths = model["lengths"][ids]
    source = np.repeat(model["begins"][ids] - begins, lengths) + np.arange(starts[-1])
    data = model["bytes"][source].tobytes()
    return pa.array([data[i:j] for i, j in zip(starts.tolist(), starts[1:].tolist())], pa.binary())


class BytePairs:
    """One vocabulary, read from a rank file and sent once to every executor.

    The file has a base64 token and its rank on each line.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        lines = [line.split() for line in Path(rank_file).read_bytes().splitlines() if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens])
        self._model = spark.sparkContext.broadcast({
            "ranks": ranks,
            "classes": _character_classes(),
            "merges": _merges(ranks),
            "cache": {},
            "bytes": np.frombuffer(b"".join(tokens), np.uint8),
            "lengths": lengths,
            "begins": np.cumsum(lengths) - lengths,
        })

    def encode(self, documents: DataFrame, text: str = "text", decoded: bool = False) -> DataFrame:
        """``doc`` with all columns but the text, each token's ``ids``, and the UTF-8 byte at which it begins in ``offsets``.

        ``decoded`` adds the bytes that the ids stand for, each token's written
        at its offset.
        """
        model = self._model
        others = [f"`{name}`" for name in documents.columns if name != text]
        rows = documents.select(F.struct(*others).alias("doc"), F.col(text).alias("body"))

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = model.value
            for batch in batches:
                for first, texts in _chunks(batch["body"]):
                    ids, counts = _encode(texts, known)
                    lengths = known["lengths"][ids]
                    begins = np.cumsum(lengths) - lengths
                    starts = np.append(begins, lengths.sum())[np.append(0, np.cumsum(counts))]
                    offsets = (begins - np.repeat(starts[:-1], counts)).astype(np.int32)
                    columns = {"doc": batch["doc"].slice(first, len(texts)), "ids": _lists(ids, counts), "offsets": _lists(offsets, counts)}
                    if decoded:
                        columns["decoded"] = _decode(ids, offsets + np.repeat(starts[:-1], counts), starts, known)
                    yield pa.record_batch(columns)

        schema = f"doc {dict(rows.dtypes)['doc']}, ids array<int>, offsets array<int>" + ", decoded binary" * decoded
        return rows.mapInArrow(encoded, schema)
