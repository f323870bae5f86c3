"""Extract the main text of web pages.

Gradient-boosted trees score each DOM node on whether its subtree contains main text. Thresholding
the scores independently could keep a paragraph inside a discarded sidebar, so a page's nodes are
decoded jointly. Parsing, scoring and decoding run map-side, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from shelfspark.errors import InputError
from shelfspark.llm import dom
from shelfspark.llm.boosted_trees import BoostedTrees
from shelfspark.llm.workers import map_texts, prepare_workers
from shelfspark.storage import persisted

MAX_TRAINING_PAGES = 2_000

_MAX_BATCH_BYTES = 1 << 19


def train_extractor(
    labelled_df: DataFrame,
    num_trees: int = 30,
    max_depth: int = 6,
    max_pages: int = MAX_TRAINING_PAGES,
) -> BoostedTrees:
    """Train the node classifier on ``html`` and its ``main_text``, which has one block per line.

    Rows with nulls are dropped, and at most ``max_pages`` pages are sampled by hash. Training runs
    on a single partition, so the same input produces the same model on any cluster.
    """
    prepare_workers(labelled_df.sparkSession)
    pages_df = labelled_df.select("html", "main_text").dropna()
    nodes_df = (
        pages_df.orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
        .mapInArrow(_label_nodes, "features array<double>, label double")
        .withColumn("features", array_to_vector(col("features")))
    )
    with persisted(nodes_df):
        if nodes_df.isEmpty():
            raise InputError("there are no labelled pages")
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.4,
            minInstancesPerNode=50,
            # Subsample features so the trees learn fallback signals for when others fail.
            featureSubsetStrategy="0.5",
            seed=42,
        )
        return BoostedTrees.of(classifier.fit(nodes_df))


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row, including duplicates.

    ``text`` holds the main content blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It is empty if the page is null, empty or has no main content.
    Truncated pages yield the available text, and there is no length limit. Other columns are
    ignored, and empty input returns no rows.
    """
    text = map_texts(
        pages_df.sparkSession,
        lambda batch: extract_batch_texts(batch, model),
        "string",
        "html",
        _MAX_BATCH_BYTES,
    )
    return pages_df.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def extract_batch_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a batch."""
    forest = dom.parse(pages)
    keep_mask = decode(forest, model.log_odds(_build_feature_matrix(forest)))
    text_nodes = np.flatnonzero(keep_mask & (forest.kind == dom.NodeKind.TEXT))
    nodes_by_page = np.split(text_nodes, np.searchsorted(text_nodes, forest.roots[1:]))
    return ["\n".join(forest.lines(nodes.tolist()).values()) for nodes in nodes_by_page]


def decode(forest: dom.DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely mask of nodes to keep, where keeping a node requires its parent.

    A node's score is its own log-odds plus its children's positive scores, so strong evidence in
    descendants can outweigh a low-scoring wrapper. A score of exactly zero drops the node.
    """
    scores = log_odds.tolist()
    for node, parent in reversed(list(enumerate(forest.parent.tolist()))):
        if scores[node] > 0 and parent != node:
            scores[parent] += scores[node]
    return forest.above(np.array(scores) <= 0) == 0


def _build_feature_matrix(forest: dom.DomForest) -> np.ndarray:
    return np.stack(
        list(dom.compute_node_features(forest).values()), axis=1, dtype=np.float64
    )


def _label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            forest = dom.parse([page["html"]])
            target_lines = set(page["main_text"].split("\n")) - {""}
            has_main_text = (
                forest.below(_match_main_text_leaves(forest, target_lines)) > 0
            )
            yield pa.record_batch(
                {
                    "features": list(_build_feature_matrix(forest)),
                    "label": has_main_text.astype(float),
                }
            )


def _match_main_text_leaves(
    forest: dom.DomForest, target_lines: set[str]
) -> np.ndarray:
    """Return a mask of the leaves that form a target line, with or without its inline nodes."""
    is_leaf = forest.kind == dom.NodeKind.TEXT
    is_matched = np.zeros(len(forest.kind), bool)
    for leaf_mask in (
        is_leaf,
        is_leaf & (forest.above(forest.kind == dom.NodeKind.INLINE) == 0),
    ):
        lines = forest.lines(np.flatnonzero(leaf_mask))
        is_matched |= leaf_mask & np.isin(
            forest.line, [n for n, text in lines.items() if text in target_lines]
        )
    return is_matched
