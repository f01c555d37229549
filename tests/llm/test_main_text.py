"""Tests for main text extraction. All sites, articles and comments are synthetic."""

import time

import pytest

from kerbline.llm.main_text import extract_main_text
from kerbline.llm.page_templates import infer_templates, find_nested_classes
from kerbline.llm.page_tokens import Page
from tests.llm.support import assert_adds_columns, column, generate_text


def line(*seed, length=40):
    return " ".join(generate_text(seed, length).split())


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "page_id bigint, url string, html string"
    )


def collect_main_texts(spark, rows):
    pages_df = make_pages_df(spark, rows)
    return column(
        extract_main_text(pages_df, infer_templates(pages_df)), "text", "page_id"
    )


def make_unlabelled_page(page_id, paragraphs):
    """Build a page with no semantic markup, so only the host's template can locate its article."""
    links = "".join(
        f'<li><a href="/{i}">{line(page_id, i, length=2)}</a>' for i in range(5)
    )
    comments = "".join(
        f'<div class="r"><div class="u">user</div><p>{line(page_id, "remark", i)}</p></div>'
        for i in range(page_id % 4)
    )
    return f"""<html><body><div class="t"><ul>{links}</ul></div>
        <div class="k">{line("terms", length=400)}</div><div class="x">{line(page_id, "offer")}</div>
        <div class="m"><h1>Title {page_id}</h1>{"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}
        <p>Tell your friends about us.</p><ul>{links}</ul></div>
        <div class="c">{comments}</div><div class="f">Page {page_id} of our site</div>"""


def test_template_locates_article_without_semantic_markup(spark):
    articles = [
        ["Brief."],
        *([line(n, i) for i in range(2 + n % 5)] for n in range(1, 12)),
    ]
    for article in articles[3:9]:
        article.append("A quotation that half of the articles share.")
    rows = [
        (f"https://a.example/{n}", make_unlabelled_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    expected = [
        " ".join([f"Title {n}", *article]) for n, article in enumerate(articles)
    ]
    assert collect_main_texts(spark, rows) == expected


@pytest.mark.parametrize(("layouts", "is_divided"), [(7, False), (150, True)])
def test_infers_template_for_each_host_layout(spark, layouts, is_divided):
    articles = [[line(n, i) for i in range(2 + n % 5)] for n in range(13 * layouts)]
    html_pages = [
        make_unlabelled_page(n, paragraphs).replace(
            'class="', f'class="{"z" * (n // 13)}'
        )
        for n, paragraphs in enumerate(articles)
    ]
    pages_df = make_pages_df(
        spark, [("https://a.example/", html) for html in html_pages]
    )
    templates_df = infer_templates(pages_df.where("page_id % 13 > 0"))
    expected = [
        " ".join([f"Title {n}", *article]) for n, article in enumerate(articles)
    ]
    assert (
        column(extract_main_text(pages_df, templates_df), "text", "page_id") == expected
    )
    token_counts = [
        sum(len(token_class.tokens) for token_class in row.classes)
        for row in templates_df.collect()
    ]
    assert (len(token_counts) > 1) == is_divided and max(token_counts) < 2000


def test_duplicate_articles_with_custom_markup_are_not_treated_as_layout(spark):
    articles = [[line(n, i) for i in range(2 + n % 5)] for n in range(30)]
    articles += [[line("copied"), "<blockquote>Quoted.</blockquote>"]] * 5
    rows = [
        (f"https://a.example/{n}", make_unlabelled_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    expected = [f"Title {n} {line('copied')} Quoted." for n in range(30, 35)]
    assert collect_main_texts(spark, rows)[30:] == expected


def test_equivalence_classes_group_by_occurrence_vector_and_nest(spark):
    def make_page(n):
        records = "".join(f"<li>Price<div>{n} {i}</div></li>" for i in range(1 + n % 3))
        return f"<h1>Shop</h1><ul>{records}</ul>"

    urls = [
        "http://A.example",
        "https://me@a.example:8/x",
        "//a.example?q",
        "http://a.example/#",
    ]
    rows = [
        *zip(urls, map(make_page, range(4))),
        ("https://lonely.example/", make_page(0)),
    ]
    (template,) = infer_templates(make_pages_df(spark, rows)).collect()
    h1, shop, end_h1, ul, li, price, div, _, end_div, end_li, end_ul = Page(
        make_page(0)
    ).roles
    assert template.host == "a.example"
    assert {
        token_class.after: token_class.tokens for token_class in template.classes
    } == {
        None: [h1, shop, end_h1, ul, end_ul],
        ul: [li, price, div, end_div, end_li],
    }
    assert [slot.role for slot in template.slots] == [div]


def test_rejects_classes_that_are_unordered_or_cross_higher_priority_class():
    assert find_nested_classes([2, 4, 4, 2], [[2, 4]]) == []
    assert find_nested_classes([2, 2, 4, 4], [[2, 4]]) == []
    assert find_nested_classes([2, 6, 4, 8], [[2, 4], [6, 8]]) == [([6, 8], None)]
    assert find_nested_classes([2, 6, 4, 8], [[6, 8], [2, 4]]) == [([2, 4], None)]


def test_falls_back_to_markup_heuristics_without_template(spark):
    filler = line("furniture", length=300)
    cases = {
        None: "",
        "": "",
        "no markup &amp; 1 < 2": "no markup & 1 < 2",
        f"<nav>{filler}</nav><footer>{filler}</footer>": "",
        f"""<title>T</title><script>x = "</p>"</script><style>p {{}}</style><header>{filler}</header>
        <div class="has-sidebar"><ARTICLE><header><h1>Caf&eacute;</h1></header><!-- <p>gone</p> -->
        <p title="a>b">un<b>bro</b>ken\n\t text<br>here<p>&#x1F600; &lt;b&gt; &amp;amp;
        <div class="ad-slot">{filler}</div><form>{filler}</form><p hidden>{filler}</p><li>last</article>
        <aside>{filler}</aside><section id="comments"><article><p>{filler}""": (
            "Café unbroken text here 😀 <b> &amp; last"
        ),
        f"Skip<form>{filler}<article><p>Wrapped</p><form>{filler}</form></article></form>": "Wrapped",
        f"<h1>Headline</h1><div><p>{filler}</p></div><div>aside</div>": f"Headline {filler}",
        f"<p>{line(1, length=200_000)}</p>": line(1, length=200_000),
    }
    urls = [None, "no url", *(f"https://site{n}.example/" for n in range(len(cases)))]
    assert collect_main_texts(spark, list(zip(urls, cases))) == list(cases.values())


def test_extracts_article_despite_misleading_class_or_tag_names(spark):
    article = f"<h1>News</h1><p>{line(1)}</p><div class='ad'>Buy now</div>"
    teaser = f"<aside><article><h1>Other news</h1><p>{line(2, length=300)}</p></article></aside>"
    html_pages = [
        f"<div class='layout ad-free'>Skip<article>{article}</article><footer>End</footer></div>",
        f"<header><h1>Site</h1></header><article class='post comments-open'>{article}</article>",
        f"<div>{article}</div>{teaser}",
    ]
    assert (
        collect_main_texts(spark, [(None, html) for html in html_pages])
        == [f"News {line(1)}"] * 3
    )


def test_extracts_article_when_all_host_pages_are_identical(spark):
    html = f"<nav>Home</nav><article><h1>Same</h1><p>{line(1)}</p></article>"
    assert (
        collect_main_texts(spark, [("https://a.example/", html)] * 6)
        == [f"Same {line(1)}"] * 6
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<ul>", "</x>", "<!--", '<p a="', "<script>", "&#1", "1"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    Page("&#" + piece * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_columns(spark):
    rows = [("https://a.example/", make_unlabelled_page(n, ["text"])) for n in range(3)]
    assert_adds_columns(
        lambda df: extract_main_text(df, infer_templates(df)),
        make_pages_df(spark, rows),
        ["text", "n_chars"],
    )
