"""Token groups, links and counts against sets of byte positions, one document at a time."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from formdigest.llm import queries, token_alignment

from .helpers import TEXTS, documents


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def _written_bytes():
    """The byte that each character of a byte-level token stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    table = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(table) == set(ByteLevel.alphabet())
    return table


def _groups(text, first, second, table):
    """[(first ids, second ids)] of a text, cut where tokens of both sides end."""
    if not text:
        return []
    a = first.encode(" " + text, add_special_tokens=False)
    a_tokens = [(i, bytes(table[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
    b_tokens = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b_tokens.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    sides, ends = (a_tokens, b_tokens), []
    if {b"".join(t for _, t in side) for side in sides} != {(" " + text).encode()}:
        return []
    for side in sides:
        place, found = 0, []
        for _, token in side:
            place += len(token)
            found.append(place)
        ends.append(found)
    cuts, groups = sorted(set(ends[0]) & set(ends[1])), []
    for low, high in zip([0, *cuts], cuts):
        groups.append(tuple([i for (i, _), end in zip(side, at) if low < end <= high] for side, at in zip(sides, ends)))
    return groups


def _expected(texts, tokenizers):
    grouped = [_groups(text, *tokenizers, _written_bytes()) for text in texts]
    links = [Counter((a, b) for ga, gb in groups for a in ga for b in gb) for groups in grouped]
    holding = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in holding.items():
        most[a] = max(n, most.get(a, 0))
    out = {}
    for i, (groups, found) in enumerate(zip(grouped, links)):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out[i] = (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
            sum(n for pair, n in found.items() if holding[pair] == most[pair[0]]), sum(n * holding[pair] for pair, n in found.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )
    return out


def test_alignment_matches_byte_positions(spark, tmp_path, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 3_000)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 9_000)
    pick = random.Random(3)
    parts = ["the ", "ing", "über", "  ", "\n", "<|endoftext|>", "<s>", "日本", "😀", "١٢", "é", "\x00", "▁", "aaaa", ", "]
    texts = [*TEXTS, *["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(150)]]
    documents(spark, texts).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert got == _expected(texts, tokenizers)
    assert sum(row[0] > 0 for row in got.values()) > 50


def test_no_documents_and_no_tokens(spark, tmp_path):
    for name, texts in (("none", []), ("blank", [None, ""])):
        documents(spark, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        rows = queries.aligned_tokens(spark, f"{tmp_path}/{name}").collect()
        assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * len(texts)
