"""Main text of web pages by boosted trees over their block elements.

Gradient-boosted trees judge each block element from its subtree's density,
its attribute tokens, its depth and its siblings: given that the element around
it belongs to the main text, does it? Decisions go from the page down, so what
lies in an excluded element is excluded with it and no choice contradicts one
above it. The trees are trained on ``TRAINING_PAGES`` invented pages.

The text of a page is that of its included blocks in page order, one per line,
with character references decoded and white space inside a block made one
space. Defined results: NULL and empty pages have empty text; broken or
unclosed markup is read as far as it goes; repeated pages give the same text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from formdigest.llm.page_layouts import layout
from formdigest.llm.page_nodes import FEATURES, features, parse

TRAINING_PAGES = 800
TREES, DEPTH = 20, 5
PAGES_AT_ONCE = 200


def training_rows(seed: int) -> list[dict]:
    """Features and label of each node of an invented page whose surroundings are main text."""
    nodes, _ = parse(layout(seed))
    part, inside = ["mixed"] * len(nodes), {i for i, n in enumerate(nodes) if n.part == "main"}
    rows = []
    for i, (node, row) in enumerate(zip(nodes, features(nodes), strict=True)):
        above = part[node.parent] if i else "mixed"
        part[i] = node.part or above
        if above != "other" and i:
            holds_main = part[i] == "main" or part[i] == "mixed" and bool(node.children) and any(k > i for k in inside)
            rows.append({"features": row, "label": float(holds_main)})
    return rows


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> GBTClassificationModel:
    """Fits the trees; the pages are built and parsed on the executors."""
    rows = F.udf(training_rows, "array<struct<features:array<double>,label:double>>")
    nodes = spark.range(0, pages, 1, 4).select(F.explode(rows("id")).alias("node")).select("node.*").checkpoint()
    nodes = nodes.select(array_to_vector("features").alias("features"), "label")
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=5).fit(nodes)


def as_arrays(model: GBTClassificationModel) -> dict[str, np.ndarray]:
    """The trees as complete binary trees: feature and threshold per inner node, weighted value per leaf."""
    split = np.zeros((len(model.trees), 2**DEPTH - 1), np.int64)
    bound = np.full(split.shape, np.inf)
    value = np.zeros((len(model.trees), 2**DEPTH))

    def fill(tree: int, node, at: int, depth: int, weight: float) -> None:
        if depth == DEPTH:
            value[tree, at - (2**DEPTH - 1)] = weight * node.prediction()
        elif node.subtreeDepth() == 0:
            first = (at + 1) * 2 ** (DEPTH - depth) - 2**DEPTH
            value[tree, first : first + 2 ** (DEPTH - depth)] = weight * node.prediction()
        else:
            split[tree, at], bound[tree, at] = node.split().featureIndex(), node.split().threshold()
            fill(tree, node.leftChild(), 2 * at + 1, depth + 1, weight)
            fill(tree, node.rightChild(), 2 * at + 2, depth + 1, weight)

    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights, strict=True)):
        fill(i, tree._call_java("rootNode"), 0, 0, weight)
    return {"split": split, "bound": bound, "value": value}


def margins(rows: np.ndarray, trees: dict[str, np.ndarray]) -> np.ndarray:
    """The summed value of all trees per row; above zero means main text."""
    total, each = np.zeros(len(rows)), np.arange(len(rows))
    for split, bound, value in zip(trees["split"], trees["bound"], trees["value"]):
        at = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            at = 2 * at + 1 + (rows[each, split[at]] > bound[at])
        total += value[at - (2**DEPTH - 1)]
    return total


def _texts(pages: list[str], trees: dict[str, np.ndarray]) -> list[str]:
    parsed = [parse(page) for page in pages]
    rows = [features(nodes) for nodes, _ in parsed]
    main = margins(np.array(reduce(list.__iadd__, rows, [])).reshape(-1, FEATURES), trees) > 0
    texts, first = [], 0
    for nodes, blocks in parsed:
        kept = [True] * len(nodes)
        for i in range(1, len(nodes)):
            kept[i] = kept[nodes[i].parent] and bool(main[first + i])
        texts.append("\n".join(text for node, text in blocks if kept[node]))
        first += len(nodes)
    return texts


def extractor(spark: SparkSession, trees: dict[str, np.ndarray] | None = None):
    """A function from a column of HTML to the column of its main text."""
    known = as_arrays(train(spark)) if trees is None else trees

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        rows = pages.to_pylist()
        return pa.array([t for i in range(0, len(rows), PAGES_AT_ONCE) for t in _texts(rows[i : i + PAGES_AT_ONCE], known)], pa.string())

    def column(page: Column) -> Column:
        # Spark repeats a deterministic function for each use of its result.
        return extract.asNondeterministic()(F.coalesce(page, F.lit("")))

    return column
