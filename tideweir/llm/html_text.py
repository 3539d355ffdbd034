"""Extracts the main text of web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013). An article's paragraphs share a
root-to-leaf tag path, which has a lot of text and punctuation in few containers. Both are summed per path,
smoothed over neighbouring paths to retain headings and lists, combined into one score, and compared with
the page's highest score. Pages are processed independently, so no shuffle is needed.

Tags, names, links and headline position are never hard filters. They only weight a path's ratios and
control how much of its neighbours' ratios propagates to it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tideweir.llm.batches import sanitize_text, with_arrow_columns
from tideweir.llm.page_roles import (
    CELL_TAGS,
    DOUBTFUL,
    FURNITURE,
    HEADER,
    PROSE,
    PROSE_TAGS,
    WRAPPER,
)
from tideweir.llm.tag_paths import TagPath, lineage, parse_page

# Per element role: the weight of its own text, and the fraction of a score that propagates into it.
_SELF_WEIGHTS = {PROSE: 1.0, WRAPPER: 1.0, HEADER: 0.1, DOUBTFUL: 0.25, FURNITURE: 0.01}
_PROPAGATION_WEIGHTS = {
    PROSE: 1.0,
    WRAPPER: 0.4,
    HEADER: 0.4,
    DOUBTFUL: 0.2,
    FURNITURE: 0.01,
}
_OUT_OF_WRAPPER, _OUT_OF_FRAME = 0.6, 0.3
# Headline proximity weights: decay per intervening wrapper, its floor, and the factor outside the headline's container.
_PER_WRAPPER = 0.4
_FARTHEST = 0.1
_OUTSIDE_FRAME = 0.25
# Lower bound on a page's best score, so that a page with only short boilerplate yields no text.
_MIN_BEST_SCORE = 1.8


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add ``text``, the article extracted from each full page, and ``n_chars``, its length in code points.

    A path counts as content if it scores at least ``threshold`` times the page's best score, including ties.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order. Null pages and pages without an article produce an empty string.
    All rows are kept, including duplicates, and existing output columns are overwritten.
    """

    def extract_batch(sources: pa.Array) -> list:
        return [[main_text(source, threshold) for source in sources.to_pylist()]]

    extracted = with_arrow_columns(
        pages, [sanitize_text(html)], "text string", extract_batch
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    paths, blocks = parse_page(html)
    scores = path_scores(paths)
    min_score = threshold * max(_MIN_BEST_SCORE, *scores)
    return "\n".join(block for idx, block in blocks if scores[idx] >= min_score)


def path_scores(paths: Sequence[TagPath]) -> list[float]:
    """Score each path as the geometric mean of its weighted, smoothed text and punctuation ratios."""
    subtree_chars = [path.characters for path in paths]
    for idx in range(len(paths) - 1, 0, -1):
        subtree_chars[paths[idx].parent] += subtree_chars[idx]
    headline_paths = _headline_ancestors(paths, subtree_chars)
    weights = _path_weights(paths, subtree_chars, headline_paths)
    text = [
        weight * _ratio(path.characters, path) for path, weight in zip(paths, weights)
    ]
    punct = [
        weight * _ratio(path.punctuation + 1, path)
        for path, weight in zip(paths, weights)
    ]
    factors = _propagation_factors(
        paths,
        headline_paths,
        best=max(range(len(paths)), key=lambda idx: text[idx] * punct[idx]),
    )
    return [
        math.sqrt(a * b)
        for a, b in zip(
            _smooth_scores(paths, text, factors), _smooth_scores(paths, punct, factors)
        )
    ]


def _ratio(total: int, path: TagPath) -> float:
    """Return the geometric mean of a path's total and its average per container.

    An article is concentrated in one container, whereas comments and teasers spread as much text over many.
    """
    return path.containers and total / math.sqrt(path.containers)


def _headline_ancestors(
    paths: Sequence[TagPath], subtree_chars: Sequence[int]
) -> list[int]:
    """Return the indices of the headline's path and its ancestors, innermost first, or an empty list for a site title.

    A headline is a site title if it is inside boilerplate or a page-level header with at most half the page's text.
    """
    headline_paths = [idx for idx, path in enumerate(paths) if path.has_headline][::-1]
    for idx in headline_paths:
        path = paths[idx]
        is_page_header = path.role == HEADER and paths[path.parent].tag in ("", "body")
        if (
            (path.role == FURNITURE or is_page_header)
            and path.tag != "article"
            and 2 * subtree_chars[idx] <= subtree_chars[0]
        ):
            return []
    return headline_paths


def _enclosing_container(paths: Sequence[TagPath], path_idx: int) -> int:
    """Return the index of a path's nearest enclosing ``article``, falling back to the nearest wrapper."""
    wrappers = [
        idx
        for idx in lineage(paths, path_idx)
        if paths[idx].tag not in PROSE_TAGS | {"section"}
    ]
    return next(
        (idx for idx in wrappers if paths[idx].tag == "article"), (wrappers or [0])[0]
    )


def _path_weights(
    paths: Sequence[TagPath],
    subtree_chars: Sequence[int],
    headline_paths: Sequence[int],
) -> list[float]:
    """Compute the weight of each path's own text, penalizing boilerplate and distance from the headline.

    The headline's container is an ``article``, or the nearest wrapper with substantially more text than the headline.
    """
    candidates = [
        idx
        for idx in headline_paths
        if subtree_chars[idx] >= 3 * subtree_chars[headline_paths[0]]
        or paths[idx].tag == "article"
    ]
    candidates = [idx for idx in candidates if paths[idx].role != HEADER]
    container = _enclosing_container(paths, (candidates or [0])[0])
    headline_set = set(headline_paths)
    weights = [1.0]
    proximity = [1.0]
    in_container = [container == 0]
    for idx, path in enumerate(paths[1:], 1):
        lacks_headline = idx not in headline_set
        should_decay = bool(headline_paths) and lacks_headline and path.role != PROSE
        weights.append(
            weights[path.parent] * (_SELF_WEIGHTS[path.role] if lacks_headline else 1)
        )
        proximity.append(
            max(
                proximity[path.parent] * (_PER_WRAPPER if should_decay else 1),
                _FARTHEST,
            )
        )
        in_container.append(in_container[path.parent] or idx == container)
    return [
        weight * decay * (1 if inside else _OUTSIDE_FRAME)
        for weight, decay, inside in zip(weights, proximity, in_container)
    ]


def _propagation_factors(
    paths: Sequence[TagPath], headline_paths: Sequence[int], best: int
) -> list[tuple[float, float]]:
    """Return the (outgoing, incoming) score propagation factors for the last element of each path.

    Wrapper decay is skipped between the ``best`` path and the headline, and for wrappers of only a table, list, etc.
    """
    headline_set = set(headline_paths)
    best_lineage = list(lineage(paths, best))
    container = _enclosing_container(
        paths,
        (
            next((idx for idx in best_lineage if idx in headline_set), 0)
            if headline_paths
            else best
        ),
    )
    connecting_paths = {
        idx for idx in (*headline_paths, *best_lineage) if idx > container
    }
    has_paragraphs = [
        bool(path.containers) and (path.tag == "p" or path.tag not in PROSE_TAGS)
        for path in paths
    ]
    for idx in range(len(paths) - 1, 0, -1):
        if paths[paths[idx].parent].tag not in PROSE_TAGS:
            has_paragraphs[paths[idx].parent] |= has_paragraphs[idx]

    factors = []
    for idx, path in enumerate(paths):
        skip_decay = (
            idx in connecting_paths
            or path.role == PROSE
            or (path.role == WRAPPER and not has_paragraphs[idx])
        )
        outgoing, incoming = (
            (1.0, 1.0)
            if skip_decay
            else (_OUT_OF_WRAPPER, _PROPAGATION_WEIGHTS[path.role])
        )
        is_boundary = idx == container or (
            path.tag in CELL_TAGS and idx not in connecting_paths
        )
        factors.append(
            (
                _OUT_OF_FRAME if is_boundary else outgoing,
                incoming * min(1.0, 2.5 * (1 - path.link_share)),
            )
        )
    return factors


def _smooth_scores(
    paths: Sequence[TagPath],
    scores: list[float],
    factors: Sequence[tuple[float, float]],
) -> list[float]:
    """Raise each score to the maximum propagated from any other path, with decay at each intervening wrapper.

    Parents precede their children, so one bottom-up and one top-down pass over the tree cover all pairs.
    """
    for idx in range(len(paths) - 1, 0, -1):
        parent = paths[idx].parent
        scores[parent] = max(scores[parent], scores[idx] * factors[idx][0])
    for idx, path in enumerate(paths):
        scores[idx] = max(scores[idx], scores[path.parent] * factors[idx][1])
    return scores
