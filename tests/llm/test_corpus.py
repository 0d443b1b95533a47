"""Mixing, sharding, tokens, language-model scores, page text and the whole pipeline."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from formdigest.llm import lm_scoring, mixing, page_extraction, page_nodes, sharding
from formdigest.llm.byte_pairs import BytePairs

from .helpers import TEXTS, documents, words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_mix_meets_its_targets(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice("aaaaaabbc"), pick.randint(0, 300)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "id long, source string, size long")
    mixed = mixing.mix(docs, F.col("size"), F.col("id"))
    got = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in "abc"}
    total, weights, targets = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "c": 2}, {}
    while any(total * weights[s] / sum(weights.values()) > 2 * sizes[s] for s in weights):
        for s in [s for s in weights if total * weights[s] / sum(weights.values()) > 2 * sizes[s]]:
            targets[s] = 2 * sizes[s]
        total = 1.5 * sum(sizes.values()) - sum(targets.values())
        weights = {s: w for s, w in weights.items() if s not in targets}
    targets |= {s: total * w / sum(weights.values()) for s, w in weights.items()}
    for row in got.collect():
        assert row.target == pytest.approx(targets[row.source]) and abs(row.taken - row.target) < 100 and row.most <= 2
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(3), F.col("size"), F.col("id")).collect())
    assert mixing.mix(docs.limit(0), F.col("size"), F.col("id")).count() == 0


def test_shards_move_rows_only_into_a_new_shard(spark):
    keys = np.arange(50_000, dtype=np.int64) * 7_919_999_999
    for shards in (1, 7, 24):
        old, new = sharding.jump(keys, shards), sharding.jump(keys, shards + 1)
        assert set(new[old != new]) <= {shards}
        assert np.bincount(old, minlength=shards).min() > 0.8 * len(keys) / shards
    placed = sharding.assign(documents(spark, TEXTS * 9), F.col("doc_id"), 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_tokens_match_a_public_encoder_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    public = tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    pick = random.Random(4)
    parts = [*"ab's  \n\t'!12é 　😀ß", "'ll", "'re", " '", "word", "'S"]
    texts = [*TEXTS, *["".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(3000)]]
    docs = documents(spark, texts)
    rows = BytePairs(spark, path).encode(docs, decoded=True)
    assert rows.count() == len(texts) and BytePairs(spark, path).encode(docs.limit(0)).count() == 0
    for row in rows.collect():
        text = texts[row.doc.doc_id] or ""
        assert row.ids == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.doc.kept == "mine"
        sizes = [len(public.decode_single_token_bytes(i)) for i in row.ids]
        assert row.offsets == [sum(sizes[:i]) for i in range(len(sizes))] or len(sizes) > 200


def _losses(texts, targets, document):
    """Target and background loss of one document, with all counts taken from the others."""
    texts = [[w.lower() for w in words(t)] for t in texts]
    vocabulary = len({w for t in texts for w in t}) + 1
    corpora = [[t for i, t in enumerate(texts) if i != document and i in chosen] for chosen in (targets, range(len(texts)))]
    whole = [sum(len(t) for i, t in enumerate(texts) if i in chosen) for chosen in (targets, range(len(texts)))]
    losses = []
    for corpus, scale in zip(corpora, (1, whole[0] / whole[1] if whole[0] else 1)):
        single, pairs = Counter(w for t in corpus for w in t), Counter(p for t in corpus for p in zip([None, *t], t))
        single[None], size, loss = len(corpus), sum(map(len, corpus)) * scale, 0
        for before, word in zip([None, *texts[document]], texts[document]):
            chance = lm_scoring.PRIOR * (single[word] * scale + 1) / (size + vocabulary)
            loss -= math.log((pairs[before, word] * scale + chance) / (single[before] * scale + lm_scoring.PRIOR))
        losses.append(loss / len(texts[document]))
    return losses


def test_scores_match_a_model_of_all_other_documents(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 1500)
    monkeypatch.setattr(lm_scoring, "BATCH_WORDS", 400)
    monkeypatch.setattr(lm_scoring, "SLICE_KEYS", 900)
    pick = random.Random(6)
    good, bad = ([f"{kind}{i}" for i in range(50)] for kind in "gb")
    texts = [" ".join(pick.choices(good if i % 2 else bad, k=80)) for i in range(100)] + [None, " ", "Once g1", "once G1"]
    docs = documents(spark, texts).withColumn("target_id", F.lit(1)).repartition(3)
    rows = {r.doc_id: r for r in lm_scoring.score(docs, docs.where("doc_id % 4 = 1")).collect()}
    assert len(rows) == len(texts) and rows[100].score is None and rows[101].n_words == 0
    for i in (0, 1, 2, 3, 57, 99, 102, 103):
        target, background = _losses(texts, set(range(1, len(texts), 4)), i)
        assert rows[i].target_loss == pytest.approx(target) and rows[i].background_loss == pytest.approx(background)
        assert rows[i].score == pytest.approx(target - background) and rows[i].n_words == len(words(texts[i]))
    held_out = [rows[i].score for i in range(100) if i % 4 == 3]
    assert max(held_out) < min(rows[i].score for i in range(0, 100, 2))
    untrained = {r.doc_id: r.target_loss for r in lm_scoring.score(docs, docs.limit(0)).collect()}
    assert untrained[5] == pytest.approx(_losses(texts, set(), 5)[0])
    assert lm_scoring.score(docs.limit(0), docs).count() == 0


def test_page_text(spark):
    trees = page_extraction.as_arrays(page_extraction.train(spark))
    right = [((page_extraction.margins(np.array([r["features"] for r in rows]), trees) > 0) == [r["label"] for r in rows]).mean()
             for rows in map(page_extraction.training_rows, range(9000, 9060))]
    assert np.mean(right) > 0.98
    page = (
        '<html><head><title>T</title></head><body><a href="#main">Skip to content</a><nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav><div class="ad">'
        "<p>Buy now.</p></div><article><h1>A&amp;B</h1><p>Some  <b>long</b>\ntext here, with words.<p>No.<script>x='<p>'</script></article>"
        '<section class="comments"><div class="comment"><p>First!</p></div></section><footer>&copy; me</footer></body></html>Served in 3 ms'
    )
    text = page_extraction.extractor(spark, trees)
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<" * 3000,)], "html string")
    assert [r[0] for r in pages.select(text(F.col("html"))).collect()][:3] == ["A&B\nSome long text here, with words.\nNo.", "", ""]


def test_text_after_an_open_head_and_after_scripts_is_seen():
    pages = {
        "<head><title>T</title><meta charset=utf-8><body><p>One.": ["One."],
        "<head><style>p > a {}</style><p>One.<p>Two.": ["One.", "Two."],
        "<p>One.</p><script>for(i=0;i<n;i++)s+=i;</script><p>Two.</p>": ["One.", "Two."],
        "<head><script>if(a<b)c='</p>';</SCRIPT ></head><p>One.<script>'<p>x'": ["One."],
    }
    for page, blocks in pages.items():
        assert [text for _, text in page_nodes.parse(page)[1]] == blocks, page


def test_unclosed_unseen_elements_end_with_the_element_around_them():
    for name in ("button", "select", "svg", "noscript", "template"):
        page = f"<div><p>One.</p><div><{name}>x<div>y</div>z</div><p>Two.</p></div><{name}>u<p>v</p></{name}><p>Three.</p>"
        assert [text for _, text in page_nodes.parse(page)[1]] == ["One.", "Two.", "Three."], name


def test_loose_text_is_a_node_of_its_own():
    nodes, blocks = page_nodes.parse("<body>Skip <a>this</a><div>a<p>b</p>c</div><p>d</p>e</body></html>f")
    assert [(nodes[i].tag, text) for i, text in blocks] == [(page_nodes.LOOSE if t in ("Skip this", "a", "c", "e", "f") else "p", t) for t in ("Skip this", "a", "b", "c", "d", "e", "f")]
    assert (nodes[blocks[0][0]].chars, nodes[blocks[0][0]].linked, nodes[1].chars) == (8, 4, 0)


def test_share_of_like_siblings_counts_all_of_them():
    nodes, _ = page_nodes.parse("<p>a" * 60 + "<div>b</div>" * 40)
    column = 10
    assert [page_nodes.features(nodes)[i][column] for i in (1, 100)] == [0.6, 0.4]


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    pick = random.Random(8)
    texts = ["The " + " ".join(pick.choices(["of", "and", "tree", "river", "stone", "is", "old"], k=60)) + "." for _ in range(30)]
    docs = documents(spark, [*TEXTS, *texts, *texts[:5]])
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    rows = docs.collect()
    assert len({r.doc_id for r in rows}) == 31 and all(r.n_tokens == len(r.ids) == len(r.offsets) > 0 for r in rows)
    assert re.match("struct<doc_id:bigint", docs.schema.simpleString())
