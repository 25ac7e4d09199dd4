"""Extract article text from web pages by removing each host's page template."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.markup import END, Block, Page, make_page_parser
from tillflow.llm.rows import (
    decodable_text,
    map_batches,
    pack_columns,
    split_batches,
    unpack_columns,
)
from tillflow.llm.templates import TemplateCriteria, get_class_maps, infer_templates
from tillflow.scale.joins import lookup_join

_HOST_PATTERN = r"^\s*(?:[^/?#:]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_articles(
    pages: DataFrame,
    criteria: TemplateCriteria = TemplateCriteria(),
    carry: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    line break element starts a new block, and invalid UTF-8 bytes are replaced with U+FFFD.

    If ``url`` is null or the host has too few pages to infer a template, only the page's own markup
    is used. Null or empty HTML, or a page without an article, yields an empty string. Long pages
    are not truncated. Every row gets a result, including duplicates and rows with null IDs. Empty
    input returns no rows. The output column overwrites a ``carry`` column of the same name.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parse_page = make_page_parser()
        for batch in split_batches(batches, "html"):
            parsed_pages = map(parse_page, batch["html"].to_pylist())
            texts = map(
                article_text,
                parsed_pages,
                get_class_maps(batch),
                batch["content"].to_pylist(),
            )
            yield [batch["row"], list(texts)]

    url = decodable_text("url")
    packed_df = pack_columns(
        pages, carry, url=url, host=extract_host(url), html=decodable_text("html")
    )
    joined_df = lookup_join(
        packed_df,
        infer_templates(packed_df, criteria),
        ["host"],
        ["url", "html"],
        "left",
    )
    return unpack_columns(
        map_batches(joined_df.drop("url"), extract_batches, ["row"], "text string"),
        "text",
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a possibly malformed URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def article_text(page: Page, classes: dict[int, int], content: int | None) -> str:
    """Return the text of a page's main content, excluding template and boilerplate blocks."""
    non_boilerplate = [block for block in page.blocks if not block.element.furniture]
    candidates = [
        block for block in non_boilerplate if not _is_template(block, page, classes)
    ]
    content_blocks = []
    if content in page.tokens:
        start = page.tokens.index(content)
        end = len(page.tokens) - page.tokens[::-1].index(content | END)
        content_blocks = [block for block in candidates if start < block.place < end]
    return "\n".join(
        block.text for block in _expand_content_blocks(content_blocks, candidates)
    )


def _is_template(block: Block, page: Page, classes: dict[int, int]) -> bool:
    """Return whether a block belongs to the host's template.

    Inside an article landmark, the text must be in the same template class as its element, and an
    ``h1`` is never treated as template.
    """
    class_id = classes.get(page.tokens[block.place])
    if class_id is None or block.element.landmark != "article":
        return class_id is not None
    return class_id == classes.get(block.element.token) and block.element.tag != "h1"


def _expand_content_blocks(
    content_blocks: list[Block], candidates: list[Block]
) -> list[Block]:
    """Expand the content blocks to their enclosing landmark, if any, and include the headline.

    With no content blocks, fall back to a landmark, then to all blocks with more prose than links.
    """
    for landmark in ("article", "main"):
        landmark_blocks = [
            block for block in candidates if block.element.landmark == landmark
        ]
        if landmark_blocks and (
            not content_blocks
            or 2 * _count_prose_chars(content_blocks, landmark)
            > _count_prose_chars(content_blocks)
        ):
            return _prepend_headline(landmark_blocks, candidates)
    if content_blocks:
        return _prepend_headline(content_blocks, candidates)
    return [block for block in candidates if block.prose_chars > block.link_chars]


def _count_prose_chars(blocks: list[Block], landmark: str | None = None) -> int:
    return sum(b.prose_chars for b in blocks if landmark in (None, b.element.landmark))


def _prepend_headline(blocks: list[Block], candidates: list[Block]) -> list[Block]:
    if any(block.element.tag == "h1" for block in blocks):
        return blocks
    headlines = [
        b for b in candidates if b.element.tag == "h1" and b.place < blocks[0].place
    ]
    return [block for block in headlines[-1:] if block.prose_chars] + blocks
