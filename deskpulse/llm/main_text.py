"""Extract article text from web pages using tag-path ratios.

Based on Wu et al., "Web news extraction via path ratios" (2013). An article's blocks share a few root-to-leaf tag
paths with a lot of text and punctuation per occurrence. Both are aggregated per path, smoothed across related paths
and neighbouring blocks, combined into one score, and compared with the page's best-scoring path.
"""

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from deskpulse.llm.html_blocks import (
    HEADINGS,
    ARTICLE_TAGS,
    TEXT_TAGS,
    Element,
    ParsedPage,
)
from deskpulse.llm.runtime import limit_arrow_batch_size

# Tags, and words in a class, id or role, that identify boilerplate elements. Their text is ignored.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr
    login masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)

# Classes such as `has-sidebar` or `category-social` do not describe the element's own role.
_NON_ROLE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTAINER_TAGS = frozenset("article div footer header".split())
_PUNCTUATION = ".,;:!?。，、；：！？،।"

# A Gaussian kernel over the two blocks on either side.
_SMOOTHING_KERNEL = {
    offset: math.exp(-offset * offset / 2) / 1.5 for offset in (-2, -1, 1, 2)
}

# Penalty multipliers for each step away from the title, for a list of records, and for lying outside the article's frame.
_AWAY, _RECORDS, _ELSEWHERE = 0.3, 0.3, 0.5


class _PageOutline:
    """Structural features of each element in a page's DOM tree.

    An element's `frame` is the nearest enclosing element that does more than structure text, and its `container` is the
    nearest such element with multiple blocks. `story` is its enclosing `article` or `main` element. `blocks` excludes
    boilerplate, and `centre` is the expected location of the article: around the `title`, or the largest `story`.
    """

    def __init__(self, page: ParsedPage) -> None:
        self.size: Counter[Element] = Counter()
        block_counts: Counter[Element] = Counter()
        contains_h1_or_main = {
            element for element in page.elements if element.tag in ("h1", "main")
        }
        for block in page.blocks:
            self.size[block.element] += block.unlinked
            block_counts[block.element] += 1
        root, *descendants = page.elements
        for element in reversed(descendants):
            self.size[element.parent] += self.size[element]
            block_counts[element.parent] += block_counts[element]
            if element in contains_h1_or_main:
                contains_h1_or_main.add(element.parent)
        self.last_child = {element.parent: element for element in descendants}
        first_child_tag = {
            element.parent: element.tag for element in reversed(descendants)
        }
        section_counts = Counter(
            (element.parent, element.path)
            for element in descendants
            if first_child_tag.get(element) in HEADINGS
        )
        frames_with_h1: set[Element] = set()

        def is_text_structure(element: Element, article: Element | None) -> bool:
            tag, parent = element.tag, element.parent
            if tag in TEXT_TAGS:
                # A multi-block cell is page layout, and a multi-block list item starting with a container is a record.
                return block_counts[element] < 2 or not (
                    tag == "td"
                    or (tag == "li" and first_child_tag.get(element) in _CONTAINER_TAGS)
                )
            if tag == "header":
                return article is not None
            if (
                tag == "section"
                and not element.names
                and article is not None
                and article.tag == "article"
            ):
                return True
            is_section = tag == "section" or (
                tag == "div" and first_child_tag.get(element) == "h2"
            )
            return (
                is_section
                and section_counts[parent, element.path] > 1
                and self.frame[parent] in frames_with_h1
            )

        self.frame = {root: root}
        self.container = {root: root}
        self.story = {root: None}
        for element in descendants:
            tag, parent = element.tag, element.parent
            if parent not in self.frame or tag in BOILERPLATE_TAGS:
                continue
            article = element if tag in ARTICLE_TAGS else self.story[parent]
            # Some pages wrap everything in a form, or in an element whose class mentions the sidebar.
            text_fraction = self.size[element] / max(self.size[root], 1)
            is_wrapper = block_counts[element] > 2 and (
                text_fraction == 1
                or (element in contains_h1_or_main and text_fraction > 0.25)
            )
            if not is_wrapper and _is_boilerplate(element, article):
                continue
            is_text = is_text_structure(element, article)
            self.frame[element] = self.frame[parent] if is_text else element
            inherits_container = is_text or (
                block_counts[element] < 2 and article is not element
            )
            self.container[element] = (
                self.container[parent] if inherits_container else element
            )
            self.story[element] = article
            if tag == "h1" and self.frame[element] is not root:
                frames_with_h1.add(self.frame[element])

        self.blocks = [block for block in page.blocks if block.element in self.frame]
        self.title = self._title(page.name)
        if self.title:
            article = self.story[self.title]
            self.centre = (
                article
                if article and article.tag == "article"
                else self.container[self.title]
            )
        else:
            self.centre = max(
                filter(None, self.story.values()),
                key=self.size.__getitem__,
                default=root,
            )
        self.closeness = self._closeness()

    def _title(self, page_name: str) -> Element | None:
        """Pick an `h1`, or an `h2` matching the page name: the first in a `story`, else the one followed by most text."""
        text_lengths: dict[Element, int] = {}
        current_heading = None
        for element, text, unlinked_length in self.blocks:
            matches_page_name = (
                element.tag == "h2"
                and page_name.startswith(text)
                and 3 * len(text) > len(page_name)
            )
            if element.tag == "h1" or matches_page_name:
                current_heading = element
            if current_heading:
                text_lengths[current_heading] = (
                    text_lengths.get(current_heading, 0) + unlinked_length
                )
        return next(filter(self.story.get, text_lengths), None) or max(
            text_lengths, key=text_lengths.get, default=None
        )

    def _closeness(self) -> dict[Element, float]:
        """Return each element's proximity weight: 1 inside `centre`, decaying with each ancestor that adds text."""
        weights, element = {self.centre: 1.0}, self.centre
        while parent := element.parent:
            decay = _AWAY if self.size[parent] > self.size[element] else 1
            weights[parent], element = max(weights[element] * decay, _AWAY**2), parent
        for element in self.frame:
            weights.setdefault(element, weights.get(element.parent, 1.0))
        return weights

    def zone(self, element: Element) -> Element | float:
        """Return a key that separates identical paths by page region. Regions without a class are keyed by container."""
        container = self.container[element]
        closeness = self.closeness[element]
        is_central = closeness == 1 and self.centre.parent is not None
        return closeness if is_central or container.names else container

    def kinship(
        self, element: Element, best_element: Element, has_links: bool
    ) -> float:
        """Return the smoothing weight for a block adjacent to the best frame, which contains `best_element`.

        A paragraph in its own wrapper gets a lower weight, and lower still if it has links, as adverts do.
        """
        frame = self.frame[element]
        best_container = self.container[best_element]
        article = self.story[best_element]
        if element.tag not in TEXT_TAGS or best_container.parent is None:
            return 0
        if frame is best_container:
            return 1
        if frame.parent is best_container or (
            article and article.tag == "article" and self.story[element] is article
        ):
            return 1 if element.tag != "p" else 0.1 if has_links else 0.5
        return 0

    def is_beside(self, element: Element, best_element: Element) -> bool:
        """Check whether the containers of two blocks are the same, siblings, or parent and child."""
        container = self.container[element]
        best_container = self.container[best_element]
        return not {container, container.parent}.isdisjoint(
            (best_container, best_container.parent)
        )

    def is_titled(self, best_element: Element) -> bool:
        """Check whether the title belongs to the article rather than the site, i.e. they share a non-root ancestor."""
        if self.title is None or self.story[self.title]:
            return bool(self.title and self.story[best_element])
        title_container = self.container[self.title]
        best_container = self.container[best_element]
        return any(
            shared and shared.parent
            for shared in {title_container, title_container.parent}
            & {best_container, best_container.parent}
        )


def _is_boilerplate(element: Element, article: Element | None) -> bool:
    words = (
        set(
            map(
                str.lower,
                _IDENTIFIER_WORD_PATTERN.findall(
                    _NON_ROLE_CLASS_PATTERN.sub("", element.names)
                ),
            )
        )
        if element.names
        else set()
    )
    if element.tag == "header" or "header" in words:
        if (
            article is None
            and element.tag not in HEADINGS
            and words.isdisjoint(("article", "entry", "post", "story"))
        ):
            return True
    return element.tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS)


class _TagPath(NamedTuple):
    """A tag path with its block indices, first element, frame, and text and punctuation ratios.

    `is_list` is true if the path repeats in more than two containers, as is typical of comments or teasers.
    """

    places: list[int]
    element: Element
    frame: tuple[int, Element | float]
    containers: int
    is_list: bool
    has_links: bool
    text: float
    punctuation: float


def _paths(outline: _PageOutline) -> list[_TagPath]:
    """Compute each path's text and punctuation per occurrence, dropping paths that are mostly link text.

    Occurrences are mostly counted by container, so that many short paragraphs in one article outweigh one long notice,
    and that article outweighs many comments, which typically have one block in each of many containers.
    """
    indices_by_path: defaultdict[tuple, list[int]] = defaultdict(list)
    path_containers: defaultdict[int, Counter[Element]] = defaultdict(Counter)
    for index, (element, _, _) in enumerate(outline.blocks):
        indices_by_path[element.path, outline.zone(element)].append(index)
        path_containers[element.path][outline.container[element]] += 1
    record_paths = {
        path
        for path, block_counts in path_containers.items()
        if 2 < len(block_counts) == block_counts.total()
    }
    sibling_counts = Counter(
        (path, container.parent)
        for path in path_containers
        for container in path_containers[path]
        if container.parent
    )

    paths = []
    for (path, zone), indices in indices_by_path.items():
        elements, texts, unlinked_lengths = zip(
            *(outline.blocks[index] for index in indices), strict=True
        )
        text = "".join(texts)
        if 3 * sum(unlinked_lengths) >= len(text):
            num_containers = len({outline.container[element] for element in elements})
            num_wrappers = (
                len(
                    {outline.frame[element] for element in elements}.difference(
                        elements
                    )
                )
                or 1
            )
            container = outline.container[elements[0]]
            is_record = path in record_paths and (
                outline.title is None or container is not outline.centre
            )
            occurrences = (
                num_containers**2 * num_wrappers * len(indices)
            ) ** 0.25 / (_RECORDS if is_record else 1)
            ratios = (
                sum(unlinked_lengths) / occurrences,
                sum(map(text.count, _PUNCTUATION)) / occurrences,
            )
            frame = outline.frame[elements[0]].path, zone
            is_list = num_containers > 2 or (
                sibling_counts[path, container.parent] > 2
                and container.parent.parent is not None
            )
            paths.append(
                _TagPath(
                    indices,
                    elements[0],
                    frame,
                    num_containers,
                    is_list,
                    sum(unlinked_lengths) < len(text),
                    *ratios,
                )
            )
    return paths


def _compute_position_weights(
    paths: list[_TagPath], outline: _PageOutline
) -> list[float]:
    """Return a score multiplier for each path based on its position on the page.

    If `centre` has a paragraph of any length, a single block or a list of records elsewhere is rarely the article.
    The same applies to content before the title, and to a list of records after other paragraphs.
    """
    centre = outline.centre
    closeness = outline.closeness
    paragraphs = [
        path for path in paths if path.element.tag == "p" and path.containers == 1
    ]
    central_paths = [
        path for path in paragraphs if centre.parent and closeness[path.element] == 1
    ]
    body_paths = central_paths or [
        path for path in paragraphs if len(path.places) > 1 and not path.is_list
    ]
    body_start = min((path.places[0] for path in body_paths), default=math.inf)
    title_index = next(
        (
            index
            for index, block in enumerate(outline.blocks)
            if block.element is outline.title
        ),
        0,
    )
    has_semantic_centre = centre.tag == "main" or (
        centre.tag == "article" and outline.title is not None
    )

    def compute_weight(path: _TagPath) -> float:
        penalty_steps = int(path.places[-1] < title_index)
        if not central_paths:
            penalty_steps += path.is_list and path.places[0] > body_start
        elif closeness[path.element] < 1:
            penalty_steps += 2 * (path.is_list + has_semantic_centre) + (
                len(path.places) == 1
            )
        return closeness[path.element] * _AWAY**penalty_steps

    return list(map(compute_weight, paths))


def _score_paths(
    paths: list[_TagPath], outline: _PageOutline
) -> tuple[list[float], _TagPath]:
    """Return each path's smoothed score relative to the best score, along with the best path."""
    # Sum the ratios per frame, so that headings, lists and tables stay with their paragraphs.
    text, punctuation = Counter(), Counter()
    for path in paths:
        text[path.frame] += path.text
        punctuation[path.frame] += path.punctuation
    raw_scores = [
        text[path.frame] ** 0.75 * (1 + punctuation[path.frame]) ** 0.25
        for path in paths
    ]
    scored_paths = list(
        zip(paths, raw_scores, _compute_position_weights(paths, outline), strict=True)
    )
    best_path, best_score, best_weight = max(
        scored_paths, key=lambda entry: entry[1] * entry[2]
    )
    best_indices = {
        index
        for path in paths
        if path.frame == best_path.frame
        for index in path.places
    }

    def smooth_score(path: _TagPath, score: float, weight: float) -> float:
        if path.frame == best_path.frame:
            return 1.0
        weight = min(weight / best_weight, 1)
        relative_score = (
            score / best_score * weight * (_RECORDS if path.containers > 1 else 1)
        )
        if not (
            smoothing_weight := outline.kinship(
                path.element, best_path.element, path.has_links
            )
        ):
            may_continue = weight == 1 and outline.is_beside(
                path.element, best_path.element
            )
            return (
                relative_score
                * _ELSEWHERE
                * (
                    1
                    if may_continue or len(best_path.places) < len(path.places)
                    else _AWAY
                )
            )
        proximity = sum(
            coeff
            for index in path.places
            for offset, coeff in _SMOOTHING_KERNEL.items()
            if index + offset in best_indices
        )
        return relative_score + smoothing_weight * proximity / min(len(path.places), 2)

    return [smooth_score(*entry) for entry in scored_paths], best_path


def extract_page_text(markup: str | None, threshold: float = 0.3) -> str:
    """Return the page's blocks whose path scores at least `threshold` relative to the best path, one per line."""
    outline = _PageOutline(ParsedPage(markup or ""))
    if not (paths := _paths(outline)):
        return ""
    scores, best_path = _score_paths(paths, outline)
    selected = {
        index
        for path, score in zip(paths, scores, strict=True)
        if score >= threshold
        for index in path.places
    }
    title = outline.title if outline.is_titled(best_path.element) else None
    body_end = max(
        (
            index
            for index in selected
            if outline.blocks[index].element.tag not in HEADINGS
        ),
        default=math.inf,
    )

    def precedes_dropped_blocks(index: int, heading: Element) -> bool:
        if heading.parent.tag == "section":
            return index + 1 not in selected
        return index > body_end and outline.last_child[heading.parent] is not heading

    def is_content(index: int, element: Element) -> bool:
        is_orphan_heading = element.tag in HEADINGS and precedes_dropped_blocks(
            index, element
        )
        return element is title or (index in selected and not is_orphan_heading)

    return "\n".join(
        [
            block.text
            for index, block in enumerate(outline.blocks)
            if is_content(index, block.element)
        ]
    )


def extract_main_text(
    pages: DataFrame, source: str = "html", target: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add or replace column `target` with the article text from the full HTML in `source`, without boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. A `br` also ends a block. No shuffle is needed, and processing time scales with page length.

    Null or empty HTML, and pages without an article, give an empty string. Ties for the best path go to the first
    one. Each row is processed independently, regardless of its other columns, and empty input gives an empty result.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract_articles(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, threshold) for page in markup.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        target, extract_articles.asNondeterministic()(make_valid_utf8(source))
    )
