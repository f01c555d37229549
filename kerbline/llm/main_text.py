"""Main content extraction: the text in a web page's template slots within its content region.

Static template text, such as a site-wide notice, is never extracted. The slot with the most prose
across the host determines the content region. Other slots in that region are also kept, unless
their markup identifies them as boilerplate or they consist mostly of links.
"""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8

from kerbline.llm.columns import null_to_empty, temp_column_name
from kerbline.llm.page_templates import with_template_tokens
from kerbline.llm.page_tokens import Block, Page

# Non-heading slots above this link density are treated as navigation menus.
MAX_LINK_SHARE = 0.6
# Score multiplier for prose in elements marked up as content.
CONTENT_WEIGHT = 5
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that appear within an article but are never its container.
CONTENT_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
}


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the article `text` extracted from each page's full `html`, and its length `n_chars`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Hosts without a template fall back to each page's own markup. Pages with null
    HTML or no article get an empty string. Duplicate rows get identical results, and empty input
    yields empty output. A null URL has no host. Existing output columns are overwritten.
    """
    tokens_col = temp_column_name()

    @arrow_udf("string")
    def extract_articles(
        sources: pa.Array, roles: pa.Array, counts: pa.Array, slots: pa.Array
    ) -> pa.Array:
        texts = []
        for source, row_roles, row_counts, row_slots in zip(
            sources, roles, counts, slots
        ):
            template = dict(
                zip(
                    row_roles.values.to_numpy().tolist(),
                    row_counts.values.to_numpy().tolist(),
                )
            )
            texts.append(
                _extract_article(Page(source.as_py()), template, row_slots.as_py())
            )
        return pa.array(texts, pa.string())

    slots = F.filter(tokens_col, lambda token: token.chars.isNotNull())
    template_cols = [col(tokens_col)["role"], col(tokens_col)["pages"], slots]
    return (
        with_template_tokens(pages, templates, tokens_col)
        .withColumn(
            "text",
            extract_articles(make_valid_utf8(null_to_empty("html")), *template_cols),
        )
        .withColumn("n_chars", length("text").cast("bigint"))
        .drop(tokens_col)
    )


def _extract_article(
    page: Page, template: dict[int, int], host_slots: list[dict]
) -> str:
    """Return the page's article text. `template` maps each token role to its page count."""
    blocks = _non_boilerplate_blocks(page)
    if not blocks:
        return ""
    chars, link_chars = Counter(), Counter()
    for block in blocks:
        if block.role not in template:
            chars[block.slot] += len(block.text)
            link_chars[block.slot] += block.link_chars
    for slot in host_slots:
        chars[slot["role"]], link_chars[slot["role"]] = (
            slot["chars"],
            slot["link_chars"],
        )
    role_counts = Counter(element.role for element in page.elements)

    def score_block(block: Block) -> tuple[float, int]:
        element = page.elements[block.element]
        # Prose spread over many repeated records is more likely to be comments or teasers.
        num_records = role_counts[page.elements[element.parent].role]
        score = (chars[element.role] - link_chars[element.role]) / math.sqrt(
            num_records
        )
        return score * (CONTENT_WEIGHT if element.is_content else 1), len(block.text)

    best_block = max(blocks, key=score_block)
    in_region = _content_region_mask(
        page, {block.element for block in blocks if block.slot == best_block.slot}
    )

    def is_menu(block: Block) -> bool:
        exempt = (
            block.slot == best_block.slot
            or page.elements[block.element].tag in HEADING_TAGS
        )
        return (
            not exempt and link_chars[block.slot] > MAX_LINK_SHARE * chars[block.slot]
        )

    body = [
        block for block in blocks if in_region[block.element] and not is_menu(block)
    ]
    if not any(page.elements[block.element].tag == "h1" for block in body):
        preceding = blocks[: blocks.index(body[0])]
        body[:0] = [
            block for block in preceding if page.elements[block.element].tag == "h1"
        ][-1:]
    # Duplicates of an article with its own markup also form an equivalence class. In that case the
    # class covers all of their text in a slot that other pages fill with different text.
    min_page_count = min(
        template.get(block.role, 0) for block in blocks if block.slot == best_block.slot
    )
    num_copies = (
        min_page_count if min_page_count < template.get(best_block.slot, 0) else 0
    )
    # If nothing in the region varies, the host's pages are duplicates of one article: keep it all.
    content = [
        block for block in body if template.get(block.role, 0) <= num_copies
    ] or body
    return " ".join(block.text for block in content)


def _non_boilerplate_blocks(page: Page) -> list[Block]:
    exempt_article = _find_misclassified_article(page)
    return [
        block
        for block in page.blocks
        for element in [page.elements[block.element]]
        if not element.is_furniture(
            within=exempt_article if element.article == exempt_article else 0
        )
    ]


def _find_misclassified_article(page: Page) -> int:
    """Return the index of an <article> misclassified as boilerplate, or 0 if there is none.

    A name such as `ad-free` on the element or an ancestor can cause this. The article must contain
    a headline and most of the prose, and the page must have no non-boilerplate article or headline.
    """
    landmarks = [
        element for element in page.elements if element.tag in ("article", "h1")
    ]
    if not all(element.is_furniture() for element in landmarks):
        return 0
    prose_chars = Counter()
    for block in page.blocks:
        prose_chars[page.elements[block.element].article] += (
            len(block.text) - block.link_chars
        )
    candidates = [
        element.article
        for element in landmarks
        if element.tag == "h1" and element.article
    ]
    longest = max(candidates, key=prose_chars.__getitem__, default=0)
    return longest if 2 * prose_chars[longest] > prose_chars.total() else 0


def _content_region_mask(page: Page, seed_elements: set[int]) -> list[bool]:
    """Return a mask of the elements in the <article> or container enclosing `seed_elements`."""
    containers = {page.elements[index].article or index for index in seed_elements}
    while (tag := page.elements[min(containers)].tag) != "article":
        if len(containers) == 1 and tag not in CONTENT_TAGS:
            break
        containers = {page.elements[index].parent for index in containers}
    in_region = [False] * len(page.elements)
    for index, element in enumerate(page.elements):
        in_region[index] = index in containers or in_region[element.parent]
    return in_region
