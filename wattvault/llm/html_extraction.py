"""Extract the main text of web pages using tag-path ratios, based on Wu et al., "Web News
Extraction via Path Ratios" (2013).

Blocks are scored by their tag path from the root, so a two-word paragraph is kept along with its
longer siblings. For each page:

1. Text length and punctuation counts, discounted for links, are summed per path and divided by the
   number of containers the path spans. An article fills one container; comments have one each.
2. Both ratios are smoothed over the tree, which boosts headings, lists and tables near the text.
3. The ratios are combined by geometric mean and penalised by the path's link density.
4. Paths that reach a given fraction of the top score are selected as content.

Elements marked up as boilerplate, such as ``nav`` or the class ``ad``, are excluded. Each page is
processed independently, so no shuffle is needed.
"""

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wattvault.llm.batches import limit_arrow_batch_size
from wattvault.llm.html_blocks import Block, Element, Page, parse_page

_PUNCTUATION = ".,;:!?。，、！？"
# Generic layout containers, as opposed to tags that structure text.
_CONTAINER_TAGS = {"div", "td"}
# Decay factors for propagating a ratio up to a parent and down into a generic container.
_UPWARDS, _INTO_A_BOX = 0.7, 0.4
# Weights for paths outside the content root: by default, and when that root is an article element.
_AWAY_FROM_HOME, _OUTSIDE_ARTICLE = 0.3, 0.01
# A container below both this length and this fraction of the highest text ratio is a title block.
_TITLE_BLOCK_CHARS, _TITLE_BLOCK_SHARE = 150, 0.3


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``text``, the main text of the full ``html``; empty if it is null or has no content.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Tied paths are all kept.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract_text(batch: pa.Array) -> pa.Array:
        parsed = (parse_page(html or "") for html in batch.to_pylist())
        texts = [
            " ".join(block.text for block in select_content_blocks(page, threshold))
            for page in parsed
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_text("html"))


def select_content_blocks(page: Page, threshold: float) -> list[Block]:
    """Return the blocks whose tag path scores at least ``threshold`` times the top score."""
    tree = _ElementTree(page.elements, _remove_boilerplate(page))
    if not tree.blocks:
        return []
    paths = tree.tag_paths()
    text_ratio, punctuation_ratio = {}, {}
    for path in paths:
        elements = dict.fromkeys(block.element for block in path)
        weight = (1 - _link_density(path)) / len(set(map(tree.container, elements)))
        n_chars = sum(len(block.text) for block in path)
        n_punctuation = sum(
            block.text.count(mark) for block in path for mark in _PUNCTUATION
        )
        text_ratio |= dict.fromkeys(elements, weight * n_chars)
        punctuation_ratio |= dict.fromkeys(elements, weight * (n_punctuation + 1))

    content_root = tree.home(text_ratio)
    text_scores, punct_scores = (
        tree.smoothed(ratio, content_root) for ratio in (text_ratio, punctuation_ratio)
    )

    def score_path(path: list[Block]) -> float:
        combined = max(
            math.sqrt(text_scores[block.element] * punct_scores[block.element])
            for block in path
        )
        return combined * (1 - _link_density(path) ** 2)

    scores = list(map(score_path, paths))
    min_score = threshold * max(scores)
    selected = {
        block.element
        for path, score in zip(paths, scores)
        if 0 < score >= min_score
        for block in path
    }
    return [block for block in tree.blocks if block.element in selected]


class _ElementTree:
    """A page's elements, parents first, with block and character counts for each subtree."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements, self.blocks = elements, blocks
        self._sizes = Counter(block.element for block in blocks)
        self.chars = Counter()
        for block in blocks:
            self.chars[block.element] += len(block.text) - block.link_chars
        for element in reversed(elements[1:]):
            self._sizes[element.parent] += self._sizes[element]
            self.chars[element.parent] += self.chars[element]

    def tag_paths(self) -> list[list[Block]]:
        """Group blocks by tag and class path, keying classless generic containers by position."""
        path_ids = {}
        element_path_ids = {}
        paths = defaultdict(list)
        for index, element in enumerate(self.elements):
            is_generic_container = (
                element.tag in _CONTAINER_TAGS and self._is_container(element)
            )
            key = (
                element_path_ids.get(element.parent),
                element.tag,
                element.classes or is_generic_container and index,
            )
            element_path_ids[element] = path_ids.setdefault(key, len(path_ids))
        for block in self.blocks:
            paths[element_path_ids[block.element]].append(block)
        return list(paths.values())

    def container(self, element: Element) -> Element:
        """Return the nearest ancestor-or-self that contains more than one paragraph."""
        while element.parent and not self._is_container(element):
            element = element.parent
        return element

    def home(self, text_ratio: dict[Element, float]) -> Element:
        """Return the likely content root: the article with the headline or the only article,
        falling back to the container of the headline, then to that of the densest path.
        """
        densest = max(text_ratio, key=text_ratio.get)
        articles = [e for e in self.elements if e.tag == "article" and self._sizes[e]]
        article_elements = _with_descendants(set(articles), self.elements)
        headlines = [block for block in self.blocks if block.element.tag == "h1"]
        headline = max(
            headlines,
            key=lambda h: (h.element in article_elements, len(h.text)),
            default=None,
        )
        candidate = headline.element if headline else densest
        if len(articles) == 1 and (densest in article_elements or not headline):
            return articles[0]
        if candidate not in article_elements:
            min_chars = min(
                _TITLE_BLOCK_CHARS, _TITLE_BLOCK_SHARE * text_ratio[densest]
            )
            while candidate.parent and self.chars[candidate] < min_chars:
                candidate = candidate.parent
            return self.container(candidate)
        while candidate.tag != "article":
            candidate = candidate.parent
        return candidate

    def smoothed(
        self, ratio: dict[Element, float], content_root: Element
    ) -> dict[Element, float]:
        """Propagate ratios through the tree with decay, keeping the maximum for each element.

        No decay applies within ``content_root`` if it is an article. Elements outside it are
        down-weighted both before and after propagation.
        """
        content_elements = _with_descendants({content_root}, self.elements)
        article_elements = content_elements if content_root.tag == "article" else set()
        outside_weight = _OUTSIDE_ARTICLE if article_elements else _AWAY_FROM_HOME
        weights = {
            element: 1 if element in content_elements else outside_weight
            for element in self.elements
        }
        scores = {
            element: ratio.get(element, 0) * weights[element]
            for element in self.elements
        }
        for element in reversed(self.elements[1:]):
            decays = element.parent not in article_elements and self._is_container(
                element
            )
            scores[element.parent] = max(
                scores[element.parent], scores[element] * _UPWARDS**decays
            )
        for element in self.elements[1:]:
            is_generic_container = (
                element.tag == "div"
                or element.tag == "td"
                and self._is_container(element)
            )
            decays = is_generic_container and element not in article_elements
            scores[element] = max(
                scores[element], scores[element.parent] * _INTO_A_BOX**decays
            )
        return {
            element: scores[element] * weights[element] for element in self.elements
        }

    def _is_container(self, element: Element) -> bool:
        return self._sizes[element] > 1 and element.tag != "p"


def _link_density(path: list[Block]) -> float:
    link_chars = sum(block.link_chars for block in path if block.element.tag != "h1")
    return link_chars / sum(len(block.text) for block in path)


def _remove_boilerplate(page: Page) -> list[Block]:
    """Return the blocks outside boilerplate elements.

    The boilerplate flag is ignored on ``main``, an article with a headline, and their ancestors,
    and on a form or generic container with a headline and over a third of the text. Such elements
    are page wrappers or unclosed tags.
    """
    wrappers = set()
    has_headline = {element for element in page.elements if element.tag == "h1"}
    for element in reversed(page.elements):
        is_main_content = (
            element.tag == "main"
            or element.tag == "article"
            and element in has_headline
        )
        if element in has_headline:
            has_headline.add(element.parent)
        if is_main_content or element in wrappers:
            wrappers |= {element, element.parent}
    flagged = {element for element in page.elements if element.furniture}
    if wrapper_candidates := {
        e for e in flagged & has_headline if e.tag in ("form", *_CONTAINER_TAGS)
    }:
        char_counts = _ElementTree(page.elements, page.blocks).chars
        wrappers |= {
            e
            for e in wrapper_candidates
            if 3 * char_counts[e] > char_counts[page.elements[0]]
        }
    boilerplate = _with_descendants(flagged - wrappers, page.elements)
    return [block for block in page.blocks if block.element not in boilerplate]


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
