"""Main text extraction from web pages by site template removal.

Every element subtree is hashed, Spark counts the hashes per host, and subtrees that recur across many of a host's
pages are deleted. Boilerplate that varies between pages, such as ads and comments, does not recur and is detected
from its markup instead. Markup detection also covers hosts with too few pages to infer a template.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import split_batches
from gustline.llm.columns import to_valid_utf8, url_host
from gustline.llm.html_outline import CONTAINER_TAGS, Element, Outline
from gustline.operators.skew import lookup
from gustline.workspace import materialize

# Tags and class, id or role keywords that indicate boilerplate. Headers only count outside the article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies search share sharing sidebar social sponsor sponsored subscribe widget""".split()
)

# Template confidence grades: the subtree recurs; it is on most of its host's pages; the sample is also large enough.
RECURRING, PREVALENT, CERTAIN = 1, 2, 3

_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for treating a subtree as part of its host's template. Pages with the same main text count once.

    A container outside the article is removed if it is on at least ``min_pages`` pages and ``min_share`` of them.
    Prose, and containers with most of a page's text, are removed only if they are on ``prevalent_share`` of the
    pages. Subtrees inside the article must also be on ``certain_pages`` pages, since articles can quote each other.
    """

    min_pages: int = 3
    min_share: float = 0.02
    prevalent_share: float = 0.6
    certain_pages: int = 8


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and the number of ``template_chars`` removed for each page.

    The text is the remaining blocks in page order, one per line, and is empty if there are none or ``html`` is
    null. Pages without a host share no template. Null and duplicate IDs pass through; other columns are ignored.
    """
    normalized = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        to_valid_utf8("html").alias("html"),
        url_host("url").alias("host"),
    )
    with_templates = lookup(
        normalized,
        _detect_templates(normalized.filter("host != ''"), rules),
        ["host"],
        "left",
    )
    return with_templates.mapInArrow(
        _extract_text_batches,
        "page_id bigint, url string, text string, template_chars bigint",
    )


def _detect_templates(pages: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``digests`` and confidence ``grades`` of each host's recurring subtrees.

    A host's list length is bounded by its subtrees per page divided by ``min_share``, regardless of page count. The
    counts shuffle by page first, so neither a large host nor its footer skews a single task.
    """
    hashed = pages.select("host", "html").mapInArrow(
        _compute_subtree_digests, "host string, story bigint, digests array<bigint>"
    )
    hashed = materialize(hashed)
    host_counts = materialize(
        hashed.groupBy("host").agg(F.count_distinct("story").alias("host_pages"))
    )
    exploded = hashed.select("host", "story", F.explode("digests").alias("digest"))
    digest_counts = exploded.groupBy("host", "digest").agg(
        F.count_distinct("story").alias("pages")
    )

    page_count = F.col("pages")
    share = F.col("pages") / F.col("host_pages")
    recurring = lookup(
        digest_counts.filter(page_count >= rules.min_pages), host_counts, ["host"]
    ).filter(share >= rules.min_share)
    grade = F.when(share < rules.prevalent_share, RECURRING).when(
        page_count < rules.certain_pages, PREVALENT
    )
    graded = F.collect_list(F.struct("digest", grade.otherwise(CERTAIN).alias("grade")))
    aggregations = graded["digest"].alias("digests"), graded["grade"].alias("grades")
    return materialize(recurring.groupBy("host").agg(*aggregations))


def _compute_subtree_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES, "html"):
        text_hashes, digests = [], []
        for page in map(_Page, batch["html"].to_pylist()):
            text_hashes.append(
                xxhash.xxh3_64_intdigest(page.main_text().encode()) - 2**63
            )
            digests.append(list({element.digest for element in page.elements}))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "story": pa.array(text_hashes),
                "digests": pa.array(digests, pa.list_(pa.int64())),
            }
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES, "html"):
        templates, texts, template_chars = {}, [], []
        for row, (host, html) in enumerate(
            zip(batch["host"].to_pylist(), batch["html"].to_pylist())
        ):
            if host not in templates:
                templates[host] = dict(
                    zip(
                        batch["digests"][row].as_py() or (),
                        batch["grades"][row].as_py() or (),
                    )
                )
            page = _Page(html)
            template_chars.append(page.delete_template(templates[host]))
            texts.append(page.main_text())
        result = batch.select(["page_id", "url"]).append_column("text", pa.array(texts))
        yield result.append_column("template_chars", pa.array(template_chars))


class _Page:
    """A parsed page outline that supports template removal and main text extraction."""

    def __init__(self, html: str):
        outline = Outline(html)
        self.blocks = outline.blocks
        self.elements = outline.elements
        self._characters = list(accumulate(map(len, self.blocks), initial=0))
        self._linked = list(accumulate(outline.linked, initial=0))
        self._in_template = [False] * len(self.blocks)

        articles, mains = (
            [element for element in self.elements if element.tag == tag]
            for tag in ("article", "main")
        )
        in_content = self._cover(articles + mains)
        boilerplate = [
            element
            for element in self.elements
            if _is_boilerplate(element, in_content[element.start])
        ]
        self._in_furniture = self._cover(boilerplate)
        if not self._shown(articles + mains):
            content_start = next(
                (
                    element.start
                    for element in self.elements
                    if element.tag in ("h1", "main")
                ),
                -1,
            )
            self._in_furniture = self._cover(
                [
                    element
                    for element in boilerplate
                    if not self._wraps_page(element, content_start)
                ]
            )
        self._content = self._shown(articles) or self._shown(mains)

    def delete_template(self, grades: Mapping[int, int]) -> int:
        """Delete subtrees that meet the grade required for their location, and return the character count removed."""
        in_content = self._cover(
            [element for element in self._content if element.tag == "article"]
        )

        def get_required_grade(element: Element) -> int:
            if in_content[element.start]:
                return CERTAIN
            return (
                RECURRING
                if element.tag in CONTAINER_TAGS and not self._is_bulk(element)
                else PREVALENT
            )

        candidates = (element for element in self.elements if element.digest in grades)
        self._in_template = self._cover(
            [
                element
                for element in candidates
                if grades[element.digest] >= get_required_grade(element)
            ]
        )
        return sum(
            len(block)
            for block, deleted in zip(self.blocks, self._in_template)
            if deleted
        )

    def main_text(self) -> str:
        """Return the article's remaining text, or that of the innermost container with the headline and enough text."""
        keep_mask = [
            not (in_template or in_boilerplate)
            for in_template, in_boilerplate in zip(
                self._in_template, self._in_furniture
            )
        ]
        containers = [
            element for element in self.elements if element.tag in CONTAINER_TAGS
        ]
        if not any(element.tag == "article" for element in self._content):
            in_menu = self._cover(
                [
                    container
                    for container in containers
                    if self._is_links(container) and not self._is_bulk(container)
                ]
            )
            keep_mask = [keep and not menu for keep, menu in zip(keep_mask, in_menu)]
        if scope := self._content or self._around_headline(containers, keep_mask):
            keep_mask = [
                keep and in_scope
                for keep, in_scope in zip(keep_mask, self._cover(scope))
            ]
        return "\n".join(block for block, keep in zip(self.blocks, keep_mask) if keep)

    def _around_headline(
        self, containers: list[Element], keep_mask: list[bool]
    ) -> list[Element]:
        char_offsets = list(
            accumulate(
                (len(block) * keep for block, keep in zip(self.blocks, keep_mask)),
                initial=0,
            )
        )
        headline = next(
            (
                element
                for element in self.elements
                if element.tag == "h1" and keep_mask[element.start]
            ),
            None,
        )
        ancestors = (
            container
            for container in containers
            if headline
            and container.start <= headline.start
            and headline.stop < container.stop
        )
        longest_block = max(
            range(len(keep_mask)),
            key=lambda i: char_offsets[i + 1] - char_offsets[i],
            default=0,
        )

        def has_enough_text(container: Element) -> bool:
            min_share = (
                0.4 if container.start <= longest_block < container.stop else 2 / 3
            )
            return (
                char_offsets[container.stop] - char_offsets[container.start]
                >= min_share * char_offsets[-1]
            )

        return list(filter(has_enough_text, ancestors))[-1:]

    def _cover(self, elements: list[Element]) -> list[bool]:
        """Return a mask of the blocks that lie within any of ``elements``."""
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.stop] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def _shown(self, elements: list[Element]) -> list[Element]:
        """Return the elements that contain non-boilerplate text and are not mostly links."""
        content_counts = list(
            accumulate(
                (not in_boilerplate for in_boilerplate in self._in_furniture), initial=0
            )
        )
        return [
            element
            for element in elements
            if content_counts[element.stop] > content_counts[element.start]
            and not self._is_links(element)
        ]

    def _wraps_page(self, element: Element, content_start: int) -> bool:
        """Return whether apparent boilerplate, such as a form or ``has-sidebar`` div, is actually the page wrapper."""
        min_share = 0.5 if element.start <= content_start < element.stop - 1 else 0.9
        return element.tag in (
            "div",
            "form",
            "section",
            "article",
            "main",
        ) and self._is_bulk(element, min_share)

    def _is_bulk(self, element: Element, min_share: float = 0.5) -> bool:
        return (
            self._characters[element.stop] - self._characters[element.start]
            > min_share * self._characters[-1]
        )

    def _is_links(self, element: Element) -> bool:
        link_chars = self._linked[element.stop] - self._linked[element.start]
        return link_chars > 0.7 * (
            self._characters[element.stop] - self._characters[element.start]
        )


def _is_boilerplate(element: Element, in_content: bool) -> bool:
    """Detect boilerplate by tag, class, id and role. Body attributes are ignored, as they describe the whole page."""
    markers = {element.tag} & BOILERPLATE_TAGS
    if element.attributes and element.tag != "body":
        words = _NAME_WORDS.findall(
            " ".join(_NAME_ATTRIBUTES.findall(element.attributes))
        )
        markers |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
    return bool(markers - {"header"} if in_content else markers)
