"""Extract the main text of web pages by minimum-cut labelling.

A logistic classifier scores each block of a page with its log-odds of being content, which is the
extra cost of labelling it boilerplate. These costs are the terminal capacities of a graph whose
edges connect blocks that are consecutive or close in the DOM tree. The minimum cut gives the
lowest-cost labelling of the whole page: a two-word line inside the article is kept, while a
sentence inside a list of links is dropped.

The classifier is weakly supervised and needs no annotated pages. It trains on sampled blocks whose
markup implies a label, and generalizes to pages without such markup.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, length, xxhash64

from triplake.functions.values import ColumnOrName
from triplake.llm.batches import apply_kernel, sanitize_text
from triplake.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Role,
    text_blocks,
)
from triplake.llm.learning import Adam, sigmoid
from triplake.llm.min_cut import find_min_cut_source_side
from triplake.llm.samples import hash_sample
from triplake.llm.tables import read_corpus

# Log-odds per feature, used as both the initial weights and the regularization target.
PRIOR_WEIGHTS = {
    "bias": -4.5,
    "length": 2.0,
    "link_share": -4.5,
    "listed_link_share": -3.5,
    "ends_sentence": 0.5,
    "paragraph": 1.0,
    "heading": 1.0,
    "headline": 3.5,
    "in_densest": 5.0,
    "notice": -3.0,
}
# Log-odds added by markup: inside the marked main text, outside it, and marked as boilerplate.
_INSIDE, _BESIDE, _BOILERPLATE = 6.0, -4.0, -16.0

# Smoothness weights for consecutive blocks and for siblings. The latter halves per level apart.
_ADJACENCY, _PROXIMITY, _FARTHEST = 0.4, 1.2, 4
# Edges that cross a markup boundary are scaled by this factor, making them cheaper to cut.
_MARKUP_BOUNDARY_WEIGHT = 0.1
# Capacities are quantized to integer multiples of this unit so that flows cancel exactly.
_CAPACITY_UNIT = 0.01

_HEADLINE_BOOST = 1.9
_PRIOR_STRENGTH = 0.05
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookie|privacy policy|advertisement|sponsored|subscribe|sign up|log in",
    re.IGNORECASE,
)


def extract_main_text(
    html: ColumnOrName, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> Column:
    """Return the content blocks of a page of any length, one per line, in document order.

    Whitespace within a block collapses to one space. Null, empty and all-boilerplate pages return
    an empty string, and a block is dropped if both labels cost the same. Rows are processed
    independently, so duplicate rows, extra columns and empty tables need no special handling.
    """
    coefficients = np.array([weights[name] for name in PRIOR_WEIGHTS])

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract(page, coefficients) for page in pages.to_pylist()], pa.string()
        )

    return apply_kernel(sanitize_text(html), lambda: extract_batch, "string")


def _extract(html: str, coefficients: np.ndarray) -> str:
    if not (blocks := text_blocks(html)):
        return ""
    markup = _markup_evidence(blocks)
    terminals = np.rint(
        (_features(blocks, markup) @ coefficients + markup) / _CAPACITY_UNIT
    ).astype(int)
    is_content = find_min_cut_source_side(
        terminals.tolist(), _build_smoothness_edges(blocks, markup)
    )
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _markup_evidence(blocks: list[Block]) -> list[float]:
    """Return markup log-odds per block. The most specific role with enough prose is main text."""
    prose_by_role = Counter()
    for block in blocks:
        prose_by_role[block.element.role] += len(block.text) * (1 - block.link_share)
    headline_roles = {
        block.element.role for block in blocks if block.element.tag == "h1"
    }
    total = (
        prose_by_role[Role.UNMARKED]
        + prose_by_role[Role.CONTENT]
        + prose_by_role[Role.ARTICLE]
    )

    evidence = dict.fromkeys(Role, 0.0)
    for main_role in (Role.CONTENT, Role.ARTICLE):
        if 4 * prose_by_role[main_role] > total or (
            main_role == Role.ARTICLE and main_role in headline_roles
        ):
            evidence = {
                role: _INSIDE if role >= main_role else _BESIDE for role in Role
            }
    evidence[Role.BOILERPLATE] = _BOILERPLATE
    return [
        (
            _INSIDE
            if element.tag == "h1" and element.role >= Role.CONTENT
            else evidence[element.role]
        )
        for element in (block.element for block in blocks)
    ]


def _container(element: Element) -> Element:
    """Return the enclosing block element, or the element itself if it is the root."""
    return element.parent.holder if element.parent else element


def _in_densest_element(blocks: list[Block], markup: list[float]) -> list[bool]:
    """Flag the blocks under the element whose children and grandchildren contain the most prose.

    Prose next to a headline is boosted so that a long comment thread does not outscore the article.
    """
    scores = Counter()
    for block, evidence in zip(blocks, markup):
        if evidence >= 0:
            prose_len = len(block.text) * (1 - block.link_share)
            parent = _container(block.element)
            scores[parent] += prose_len
            scores[_container(parent)] += prose_len / 2 if parent.parent else 0
    for element in {
        _container(block.element) for block in blocks if block.element.tag == "h1"
    }:
        scores[element] *= 1 if element.tag in ("", "body") else _HEADLINE_BOOST
    in_densest = {element: True for element, _ in scores.most_common(1)}
    for block in blocks:
        path = [block.element]
        while path[-1] not in in_densest and path[-1].parent:
            path.append(_container(path[-1]))
        in_densest |= dict.fromkeys(path, in_densest.get(path[-1], False))
    return [in_densest[block.element] for block in blocks]


def _features(blocks: list[Block], markup: list[float]) -> np.ndarray:
    """Build the feature matrix: one row per block, with columns in `PRIOR_WEIGHTS` order."""
    return np.array(
        [
            (
                1,
                min(1, math.log(len(block.text)) / math.log(300)) ** 2,
                block.link_share,
                0 if block.element.tag in PARAGRAPH_TAGS else block.link_share,
                block.text[-1] in '.!?。"”',
                block.element.tag in PARAGRAPH_TAGS,
                block.element.tag in HEADING_TAGS,
                block.element.tag == "h1",
                in_densest,
                len(block.text) < 200 and bool(_BOILERPLATE_PATTERN.search(block.text)),
            )
            for block, in_densest in zip(blocks, _in_densest_element(blocks, markup))
        ]
    ).reshape(len(blocks), len(PRIOR_WEIGHTS))


def _proximity(a: Element, b: Element) -> float:
    """Return 1 for siblings, halved per step between their containers, or 0 if too far apart."""
    a, b = _container(a), _container(b)
    for distance in range(_FARTHEST):
        if a is b:
            return 0.5**distance
        a, b = (_container(a), b) if a.depth >= b.depth else (a, _container(b))
    return 0.0


def _build_smoothness_edges(
    blocks: list[Block], markup: list[float]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block and previous sibling, adjacent or not."""
    last_child = {}
    for index, block in enumerate(blocks):
        parent = _container(block.element)
        for neighbor in {index - 1, last_child.get(parent, -1)} - {-1}:
            weight = _PROXIMITY * _proximity(blocks[neighbor].element, block.element)
            weight += _ADJACENCY if neighbor == index - 1 else 0
            weight *= (
                1 if markup[neighbor] == markup[index] else _MARKUP_BOUNDARY_WEIGHT
            )
            yield neighbor, index, round(weight / _CAPACITY_UNIT)
        last_child[parent] = index


def fit_block_classifier(
    pages_df: DataFrame, max_pages: int = 2000, max_blocks: int = 20_000
) -> dict[str, float]:
    """Fit weights for `extract_main_text` on markup-labelled blocks from a sample of `pages_df`.

    Collects at most `max_blocks` distinct examples from the `html` of up to `max_pages` values of
    `page_id`, both sampled by hash. Returns `PRIOR_WEIGHTS` if there are no examples.
    """

    def label_blocks(html: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_training_examples, html.to_pylist()),
            pa.list_(pa.list_(pa.float64())),
        )

    sampled_ids_df = hash_sample(
        pages_df.select("page_id"), xxhash64("page_id"), max_pages
    )
    examples = apply_kernel(
        sanitize_text("html"), lambda: label_blocks, "array<array<double>>"
    )
    sample = (
        pages_df.join(broadcast(sampled_ids_df), "page_id", "left_semi")
        .select(explode(examples).alias("example"))
        .groupBy("example")
        .count()
        .orderBy(xxhash64("example"))
        .limit(max_blocks)
        .collect()
    )
    if not sample:
        return dict(PRIOR_WEIGHTS)
    rows, counts = map(np.array, zip(*sample))
    labels = rows[:, 0]
    features = rows[:, 1:]
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    optimizer = Adam({"weights": weights}, rate=0.02)
    for _ in range(300):
        errors = counts * (sigmoid(features @ weights) - labels) / counts.sum()
        optimizer.step(
            {"weights": errors @ features + _PRIOR_STRENGTH * (weights - prior)}
        )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def _extract_training_examples(html: str) -> list[list[float]]:
    """Return `[label, *features]` per markup-labelled block. Features exclude markup evidence."""
    blocks = text_blocks(html)
    markup = np.array(_markup_evidence(blocks))
    features = _features(blocks, [0.0] * len(blocks))
    return np.column_stack([markup > 0, features])[markup != 0].tolist()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages_df = read_corpus(spark, data_dir, "pages")
    text = extract_main_text("html", fit_block_classifier(pages_df)).alias("text")
    return pages_df.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )
