"""Tests for article extraction. All sites and pages are synthetic."""

from collections import Counter

import pytest

from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import collect_dicts, generate_text
from tillflow.llm.extraction import article_text, extract_articles
from tillflow.llm.markup import make_page_parser
from tillflow.llm.queries import page_articles
from tillflow.llm.templates import nest_classes

SHARED_LINE = "A line that every article ends with."


def make_article(seed, n_paragraphs):
    return [
        generate_text((seed, "title"), 4),
        *[generate_text((seed, n), 12) for n in range(n_paragraphs)],
    ]


def make_semantic_page(page_id, blocks):
    """Build a page whose semantic tags and classes separate the article from boilerplate."""
    title, *paragraphs = blocks
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><script>a='</p>'</script></head><body>"
        f"<header><h1>Site</h1></header><nav><ul><li><a href=/>{generate_text(page_id, 2)}</a></ul></nav>"
        f'<div class="ad">{generate_text((page_id, "ad"), 60)}</div><article class="post-{page_id}">'
        f"<header><h1>{title}</h1></header><div class=tools>Print this</div>"
        f"<p>{'<p>'.join(paragraphs)}</article><aside>{generate_text(-page_id, 9)}</aside>"
        f"<section id=comments><article><p>{generate_text((page_id, 'reply'), 80)}</article></section>"
        "<form><input value='a>b'>Search</form><footer>&copy; The site</footer>"
    )


def make_non_semantic_page(page_id, blocks):
    """Build a page without semantic markup, so extraction must rely on the host's other pages."""
    title, *paragraphs = blocks
    promotion = "<div class=f>Only today: two for one</div>" * (page_id % 2)
    return (
        f"<div class=a>{generate_text('terms', 300)}</div><div class=b>{generate_text((page_id, 'b'), 5)}</div>"
        f"<div class=c><div class=d>{title}</div><div class=e>Read aloud</div>"
        + "".join(f"<div>{text}</div>" for text in paragraphs)
        + f"{promotion}</div><div class=g>{generate_text((page_id, 'g'), 4)}</div>"
    )


def make_page(page_id, url, html):
    return {"page_id": page_id, "url": url, "html": html}


def test_extracts_full_articles_regardless_of_host_page_count(spark, tmp_path):
    cases = [
        (f"https://big.example/{n}", [*make_article(n, n % 4), SHARED_LINE])
        for n in range(12)
    ]
    cases += [("http://copies.example/", make_article("copied", 1))] * 5
    cases += [
        ("http://alone.example", make_article("alone", 3000)),
        (None, make_article("no url", 2)),
    ]
    cases += [("not an address", make_article("odd url", 2))]
    rows = [
        make_page(n, url, make_semantic_page(n, blocks))
        for n, (url, blocks) in enumerate(cases)
    ]
    expected_texts = ["\n".join(blocks) for _, blocks in cases[:12]]
    # Without a host template, this unmarked line cannot be identified as boilerplate.
    expected_texts += [
        "\n".join([title, "Print this", *rest]) for _, (title, *rest) in cases[12:]
    ]
    rows += [
        rows[0],
        make_page(None, rows[0]["url"], None),
        make_page(99, rows[0]["url"], ""),
    ]
    expected_texts += [expected_texts[0], "", ""]
    assert_rows(
        page_articles(spark, corpus.write_table(tmp_path, rows, "pages")),
        [
            (row["page_id"], row["url"], text, len(text))
            for row, text in zip(rows, expected_texts)
        ],
    )


def test_template_extracts_articles_without_semantic_markup(
    spark, nothing_fits_broadcast
):
    articles = [make_article(n, 3 + n % 4) for n in range(12)]
    for blocks in articles[:5]:
        blocks.append(SHARED_LINE)
    rows = [
        make_page(n, f"//user@Plain.example:{n}/", make_non_semantic_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    pages_df = corpus.create_dataframe(spark, rows, "pages")
    extracted = collect_dicts(extract_articles(pages_df, carry=pages_df.columns))
    assert Counter(row["text"] for row in extracted) == Counter(
        map("\n".join, articles)
    )
    corpus.assert_extra_columns_preserved(extracted)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a <b>b</b>c\n\t d</P><p> </p>e<br>f", "a bc d\ne\nf"),
        ("<p>&amp;lt; &eacute;&#233;&#x1F600; 1 < 2 &lt;p&gt;", "&lt; éé😀 1 < 2 <p>"),
        ("<p>a<!-- <p>b --><style>p>b{}</style><svg/>c<script>never closed", "ac"),
        ("<ul><li>a<li>b</ul></div><table><tr><td>c<td>d", "a\nb\nc\nd"),
        (
            "<div><a href=/>Home</a></div><p>Words with <a href=/>a link</a>.",
            "Words with a link.",
        ),
        ("<form><p>a<main class='with-sidebar'>b<button>c</button></main></form>", "b"),
        ("<h1>a</h1><p>b<article>c<footer>d</footer></article>", "a\nc"),
        (
            "<div class='page-with-sidebar'><div class=post-header>a</div>b</div>",
            "a\nb",
        ),
        ("<nav>a</nav><div class='cookie-notice'>b</div>", ""),
        ("<div>" * 20_000 + "deep" + "<a title='" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_markup_without_template(html, text):
    assert article_text(make_page_parser()(html), {}, None) == text


@pytest.mark.parametrize(
    ("tokens", "valid"),
    [
        ([10, 20, 21, 20, 21, 11, 30, 31, 12], {1, 2, 3}),
        ([10, 20, 11, 21, 12], {1}),
        ([20, 10, 21, 11, 12], {1}),
        ([10, 20, 21, 21, 20, 11, 12], {1}),
    ],
)
def test_token_classes_must_be_ordered_and_properly_nested(tokens, valid):
    results = nest_classes(tokens, [], {token: token // 10 for token in tokens})
    assert {class_id for class_id, _, is_valid in results if is_valid} == valid
