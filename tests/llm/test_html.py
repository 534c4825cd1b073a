from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict

import pytest

from reeltrail.llm import html_templates
from reeltrail.llm.html_pages import Page
from reeltrail.llm.html_templates import (
    infer_templates,
    extract_articles,
    compute_class_placements,
)
from reeltrail.llm.queries import SCHEMAS, main_texts, read_table
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import collect_by_id, prose, with_conflicting_columns

SINGLE_PAGE_CASES = {
    "": "",
    "plain &amp; bare &#x1F37F; &#233;&nbsp;&lt;b&gt;": "plain & bare 🍿 é <b>",
    "<p>a<b>b</b> c<br>d<p>e\n\t f</p><ul><li>g<li>h</ul>": "ab c d e f g h",
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x': "x",
    "<p>1 < 2 &#" + "9" * 5000 + "; <unfinished": "1 < 2 \ufffd",
    "<header><h1>Site</h1></header><nav>n</nav><article><header><h1>T</h1></header><p>body "
    "<a href=x>link</a></p><aside>s</aside><form><p>f</form>"
    "<footer>f</footer></article>": "T body link",
    '<div class="with-sidebar"><div id="cookie-notice">c</div><h1>T</h1><div><p>the story here</p>'
    '<div class="adBox">buy now, buy more, buy again</div><p>goes on <span hidden>h</span>well'
    '</div><section id="comments"><article>a long, long comment by a reader</article></section>'
    "</div>": "T the story here goes on well",
    "<form><h1>T</h1><p>all of the page is one form</p></form>": "T all of the page is one form",
    "<article><p>story</p><ul><li><a href=x>more links</a></ul>"
    "<article>reply</article></article>": "story",
    "<div><a href=x>Home</a> | <a href=y>Archive</a></div><div><p>one part of the story</p>"
    "<p>and more</p></div><div>(c) me</div>": "one part of the story and more",
    "<table><tr><td><a href=x>Home</a><td><p>the whole story</p><table><tr><td>1<td>2</table>"
    "<p>ends here</p><tr><td>foot</table>": "the whole story 1 2 ends here",
    "<div><div>a</div><div>paragraph in a container</div></div>": "a paragraph in a container",
    f'<h1>T</h1><p>story</p><div class="comment-feed"><h2>C</h2>{"word " * 900}': "T story",
    f'<h1>T</h1><p>story</p><div class="cookie-policy"><p>{"word " * 900}': "T story",
    "<header><h1>Site</h1><p>all the news that fits</p></header><p>story</p>": "story",
    "<div><header><h1>Site</h1></header><h2>T</h2><p>story</p></div>": "T story",
    '<article><p>long story</p><div class="text-widget">more</div></article>': "long story more",
    "<div>" * 5000 + "deep": "deep",
}

# Layouts containing only article text. The {0} and {1} placeholders vary per page.
ARTICLE_BODY = prose(-5, 80)
ARTICLE_TEMPLATES = [
    "<article><h1>{0}</h1><h2>Ingredients</h2><ul><li>salt</ul><h2>Method</h2><p>{1}</p>"
    "<div>Enjoy!</div></article>",
    "<div class=a><h1>{0}</h1><h2>Ingredients</h2><p>{1}</p><h2>Method</h2><p>Stir.</p></div>",
    f"<article><h1>{{0}}</h1><p>{ARTICLE_BODY}</p></article>",
    f"<div class=a><h1>{{0}}</h1><div class=b><p>{ARTICLE_BODY}</p></div></div>",
    "<div class=a><div><p>Hello.</p></div><div><p>{1}</p><p>{1}</p></div><div>{0}</div></div>",
    "<h1>{0}</h1><div>Hello.</div><div><p>{1}</p><p>{1}</p></div><div>The end.</div>",
    "<article><p>{1}</p><ul><li><a href=x>{0}</a><li><a href=y>Install the package</a> first</ul>",
    '<div class="page sidebar-right"><h2>{0}</h2><p>{1}</p></div>',
    '<div class="page sidebar-right"><article><h2>{0}</h2><p>{1}</p></article></div>',
    "<form><div><h2>{0}</h2><p>{1}</p></div></form>",
    '<article class="post comments-open"><h2>{0}</h2><p>{1}</p></article>',
    '<div class="post comments-open"><h2>{0}</h2><p>{1}</p></div>',
    '<h1>{0}</h1><p>{0}</p><div class="text-widget"><p>{1}</p></div>',
    '<article><h1>{0}</h1><div class="text-widget">{1}</div><div class="text-widget">{0}</div>',
    '<article><p>{1}</p><section id="related-work"><p>{0}</p></section>'
    '<h2 id="social-impact">Social impact</h2><p>{0}</p></article>',
    '<h1>{0}</h1><div class="lead">{0}</div><div class="body"><p>{1}</p></div>',
    '<div class=a><div class="lead">{0}</div><div class="body"><p>{1}</p></div></div>',
    "<div class=a><header><h1>{0}</h1></header><p>{1}</p></div>",
    "<article><header><h2>{0}</h2></header><p>{1}</p>"
    + "<section><h3>Step</h3><p>{0}</p></section>" * 2,
]
BOILERPLATE_HTML = (
    '<header><h1>Site</h1></header><div class="cookie-bar">We use cookies.</div>'
    '<div class="sidebar"><h2>About</h2><p>{about}</p></div><div class=z>{article}</div>'
    '<div id="comments"><h2>Comments</h2><p>{comment}</p></div><div>© the example press</div>'
)


def strip_markup(markup: str) -> str:
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def make_site_page(page_number: int, article: list[str]) -> str:
    """Build a page with no semantic markup to distinguish boilerplate, article and comments."""
    rng = random.Random(page_number)
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in article[1:])
    comments = "".join(
        f'<div class="c1"><div class="who">{prose(seed, 2)}</div>'
        f'<div class="said">{prose(seed, 25)}</div></div>'
        for seed in rng.sample(range(1000, 9000), rng.randint(1, 4))
    )
    advert = '<div class="x"><p>Half price today</p></div>' * (page_number % 4 > 0)
    return (
        f'<body><div class="top">Home News</div><div class="left"><p>{prose(-1, 300)}</p></div>'
        f'<div class="mid"><h2>{article[0]}</h2>{paragraphs}'
        f'<div class="by">Printed by the example press.</div>'
        f'{advert}{comments}</div><div class="right">{prose(page_number + 500, 30)}</div></body>'
    )


def pages(spark, rows):
    return with_conflicting_columns(df_from_tuples(spark, SCHEMAS["pages"], rows))


@pytest.mark.parametrize(
    ("source", "text"), SINGLE_PAGE_CASES.items(), ids=range(len(SINGLE_PAGE_CASES))
)
def test_extracts_main_text_without_template(source, text):
    assert Page(source).main_text((), (), {}) == text


def test_extracts_complete_articles_for_any_host_size(spark):
    rows, expected = [], []
    for layout, template in enumerate(ARTICLE_TEMPLATES):
        for num_pages in (1, 3, 20):
            for n in range(len(rows), len(rows) + num_pages):
                article = template.format(prose(n, 4), prose(-n, 60))
                source = BOILERPLATE_HTML.format(
                    about=prose(0, 20), article=article, comment=prose(n, 200)
                )
                rows.append((n, f"http://{layout}-{num_pages}.example/", source))
                expected.append((n, strip_markup(article)))
    assert_rows_equal(
        extract_articles(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_template_overrides_css_class_heuristic(spark):
    template = (
        '<div class="a"><p>{}</p></div><div class="story-promo-layout"><p>{}</p></div>'
    )
    rows = [
        (n, "x://a", template.format(prose(0, 300), prose(n, 20))) for n in range(1, 5)
    ]
    assert Page(rows[0][2]).main_text((), (), {}) == prose(0, 300)
    assert_rows_equal(
        extract_articles(pages(spark, rows)).select("text"),
        [(prose(n, 20),) for n in range(1, 5)],
    )


def test_equivalence_classes_match_explicit_occurrence_vectors(spark):
    sources = [
        make_site_page(n, [prose(n, 4), *[prose(-n, 30)] * (1 + n % 3)])
        for n in range(12)
    ]
    parsed_pages = list(map(Page, sources))
    token_counts = [
        Counter(node.token for node in (*page.elements, *page.blocks))
        for page in parsed_pages
    ]
    classes = defaultdict(set)
    for token in set().union(*token_counts):
        classes[tuple(counts[token] for counts in token_counts)].add(token)
    element_tokens = {
        element.token for page in parsed_pages for element in page.elements
    }
    expected = [
        sorted(tokens)
        for vector, tokens in classes.items()
        if sum(map(bool, vector)) >= 3 and tokens & element_tokens
    ]
    actual = infer_templates(
        pages(spark, [(0, "x://a", source) for source in sources])
    ).collect()
    assert sorted(sorted(row.elements + row.fixed_texts) for row in actual) == sorted(
        expected
    )


def test_selects_first_article_when_weights_tie():
    source = "<article class=a>one</article><article class=b>two</article>"
    assert Page(source).main_text((), (), {}) == "one"


def test_equivalence_classes_must_be_ordered_and_nested():
    class_by_token = {1: 10, 2: 10, 3: 20, 4: 20}

    def get_placements(*tokens):
        return {
            class_id: (order is not None, parent)
            for class_id, order, parent in compute_class_placements(
                tokens, class_by_token
            )
        }

    assert get_placements(1, 3, 99, 4, 3, 4, 2) == {10: (True, None), 20: (True, 10)}
    assert get_placements(1, 3, 2, 4) == {10: (True, None), 20: (False, 10)}
    assert get_placements(3, 4, 4, 3) == {20: (False, None)}


def test_infers_template_from_other_pages_on_same_host(spark):
    articles = [
        [prose(10 * n + m, 40 if m else 4) for m in range(2 + n % 4)] for n in range(12)
    ]
    articles[3] = ["Short", "Very short."]
    # Most of the host's pages duplicate one article, which must not be classified as boilerplate.
    articles += [articles[0]] * 20
    pages_df = pages(
        spark,
        [
            (n, "http://site.example/", make_site_page(n, article))
            for n, article in enumerate(articles)
        ],
    )
    templates_df = infer_templates(pages_df)
    result_df = extract_articles(pages_df, templates=templates_df).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result_df, [(n, " ".join(article)) for n, article in enumerate(articles)]
    )
    assert templates_df.filter("is_record").count() == 1
    assert Page(make_site_page(1, articles[1])).main_text((), (), {}) != " ".join(
        articles[1]
    )


@pytest.mark.parametrize("looked_up", [False, True])
def test_infers_separate_template_for_each_host_layout(spark, monkeypatch, looked_up):
    if looked_up:
        monkeypatch.setattr(html_templates, "_LISTED_TOKENS", 0, raising=False)
    # The layouts share some containers, and the last swaps the roles of two of them.
    layouts = [
        {"left": "aa", "right": "ab"},
        {"left": "ba", "right": "bb", "mid": "bc"},
        {"left": "mid", "mid": "aa", "right": "cb"},
    ]
    rows, expected = [], []
    for n, layout in enumerate([0] * 12 + [1] * 10 + [2] * 4):
        article = [prose(10 * n + m, 40 if m else 4) for m in range(2 + n % 4)]
        source = make_site_page(n, article).replace(
            prose(-1, 300), prose(-1 - layout, 300)
        )
        class_renames = layouts[layout]
        source = re.sub(
            r'(?<=class=")\w+',
            lambda match: class_renames.get(match[0], match[0]),
            source,
        )
        rows.append((n, "http://site.example/", source))
        expected.append((n, " ".join(article)))
    rows += [(99, "http://other.example/", "<p>alone"), rows[0]]
    expected += [(99, "alone"), expected[0]]
    assert_rows_equal(
        extract_articles(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_articles_with_same_title_and_heading_are_distinct_pages(spark):
    articles = [f"{prose(0, 20)} {prose(n, 40)}" for n in range(1, 6)]
    sources = [
        f'<title>Site</title><div class="top"><h1>Site</h1></div><div class="left">'
        f'<p>{prose(-1, 300)}</p></div><div class="mid"><p>{article}</p></div>'
        for article in articles
    ]
    assert len({Page(source).identity() for source in sources}) == len(sources)
    duplicates = (
        f"<p>{prose(n, 200)}</p><article><h1>T</h1><p>story</p></article>"
        for n in (1, 2)
    )
    assert len({Page(source).identity() for source in duplicates}) == 1
    pages_df = pages(
        spark, [(n, "http://site.example/", source) for n, source in enumerate(sources)]
    )
    assert_rows_equal(
        extract_articles(pages_df).select("page_id", "text"), list(enumerate(articles))
    )


@pytest.mark.usefixtures("without_broadcast")
def test_handles_edge_case_rows_without_broadcast(spark):
    long_text = prose(1, 50_000)
    rows = [
        (1, None, None),
        (2, "no scheme", ""),
        (None, "x://a", f"<p>{long_text}"),
        *[(3, "x://b", "<p>twice")] * 4,
    ]
    expected_texts = ["", "", long_text, *["twice"] * 4]
    assert_rows_equal(
        extract_articles(pages(spark, rows)),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_articles(pages(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    rows_by_id = collect_by_id(main_texts(spark, sample_dir), "page_id")
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = strip_markup(article)
        assert (rows_by_id[page.page_id].text, rows_by_id[page.page_id].n_chars) == (
            text,
            len(text),
        )
