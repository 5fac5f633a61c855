"""Test main-text extraction on synthetic sites, with and without semantic markup."""

import html
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tarn.llm import main_text
from tarn.llm.main_text import infer_templates, extract_main_text
from tarn.llm.markup import parse
from tarn.llm.tables import read_corpus_table
from tarn.llm.templates import MIN_PAGES, Template, find_equivalence_classes
from tests.helpers import rows_of
from tests.llm.samples import prose

PAGES_SCHEMA = "page_id long, url string, html string"


def article(page_id: int) -> list[str]:
    paragraphs = [prose(100 * page_id + i, 25) for i in range(1 + page_id % 4)]
    shared = ["A line that many articles quote."] * (page_id % 3 == 0)
    return [prose(-page_id - 1, 5), *shared, *paragraphs]


def make_unmarked_page(page_id: int) -> str:
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    title, *paragraphs = article(page_id)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    links = "".join(f"<li><a href='/{n}'>{prose(page_id + n, 4)}</a>" for n in range(3))
    comments = "".join(
        f"<div class='k'><div class='w'>{prose(7000 + 9 * page_id + n, 2)}</div>"
        f"<p>{prose(9000 + 9 * page_id + n, 60)}</p></div>"
        for n in range(page_id % 5)
    )
    return (
        f"<html><body class='page-{prose(page_id, 1)}'><div id='a'>The Daily Example</div>"
        f"<div id='b'><div class='c'><h1>{title}</h1><div class='d'>{body}"
        f"<div class='e'>{prose(5000 + page_id % 2, 12)}</div><p>Tell your friends about us.</p>"
        f"<ul class='f'>{links}</ul></div></div><div class='g'>{comments}</div>"
        f"<div class='h'><p>{prose(6000, 300)}</p></div></div><div id='i'>Page {page_id}</div>"
    )


def make_plain_page(page_id: int) -> str:
    title, *paragraphs = article(page_id)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div id='a'>The Daily Example</div><div id='b'><div class='x'><h1>{title}</h1>{body}"
        f"</div><div class='y'>{prose(6001, 200)}</div></div><div id='i'>Page {page_id}</div>"
    )


def make_single_host_rows(sources: dict[int, str]) -> list[tuple]:
    return [(n, f"//daily.example.org/{n}", source) for n, source in sources.items()]


@pytest.mark.parametrize(
    "source, text",
    [
        ("", ""),
        ("just  text &amp; a < b", "just text & a < b"),
        ("<p>a<b>b</b>c<br>d&nbsp;&#233;&lt;p&gt;<p>e\n f", "abc d é<p> e f"),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>x --><p title='a>b'>y<!-- z",
            "y",
        ),
        ("<nav>x</nav><article></article><footer>y</footer>", ""),
        (
            "<header><h1>Site</h1><p>x</header><article><header><h1>A</h1></header><p>b",
            "A b",
        ),
        (
            "<article><p>a<div class='ad-slot'>x</div>b<form>x</form><aside>x</aside><p>c",
            "a b c",
        ),
        (
            "<main><p>a</p></main><div id='comments'><article><p>x x x x x</article></div>",
            "a",
        ),
        (
            "<form><div class='has-sidebar'><h1>A</h1><p>b</p><p hidden>x</div></form>",
            "A b",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><h2>E</h2>",
            "a b c d E",
        ),
        (
            "<table><tr><td><p>x x<td><h1>A</h1><p>b b<p>c<td><a>x x x x x x x x x</a>",
            "A b b c",
        ),
        (
            "<div>x x</div><h1>A</h1><p>b b b<ul><li><a>x</a></ul><p>c<div>x</div>",
            "A b b b c",
        ),
        (
            "<div><h1>A</h1><p>b</p><div id='t'><p>c c c c</div><div id='u'>x</div>",
            "A b c c c c",
        ),
        ("<div>" * 3000 + "deep", "deep"),
        ("<div>a</div>" * 30_000, " ".join("a" * 30_000)),
        ("<blockquote>a" * 30_000, " ".join("a" * 30_000)),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "�A"),
        (
            "<main><section class=intro><p>a</section><section class=method><p>b b</main>x",
            "a b b",
        ),
        (
            "<main><div><p>a</div><div class=k><p>b b</div><div class=my-social><p>x</div>",
            "a b b",
        ),
        (
            "<div><section class=k><p>a</section><section><div><p>b b</section><div>x",
            "a b b",
        ),
        (
            "<article class='post category-social sponsored'><header><h2>A</header><p>b",
            "A b",
        ),
        (
            "<article><section id=binary-search><h2 id=related-work>A</h2></section>",
            "A",
        ),
        (
            "<article><table><tr class=header><th>a</table><p>b <i class=share-price>c",
            "a b c",
        ),
        (
            "<article><pre><i class=hljs-comment>a</i> <i class=comment>b</pre><i class=ad>x",
            "a b",
        ),
        ("<article>" + "<header>" * 20_000 + "<h1>deep", "deep"),
        (
            "<div role=main><div class=k><p>a</div><div><p>b b</div></div><div>x</div>",
            "a b b",
        ),
        (
            "<article><section id=search><h2>A</h2><p>b</section><section id=comments><p>x",
            "A b",
        ),
        (
            "<article><table><td class=comment>a</table><blockquote>b<footer>c</footer>",
            "a b c",
        ),
        (
            "<article><p>a <span class=search>b</span><a class=share>x</a><p class=no-ads>c",
            "a b c",
        ),
        (
            "<article>a<div class=newsletter-cta>x</div><div class=comment-respond>x</div>",
            "a",
        ),
    ],
    ids=range(30),
)
def test_extracts_main_text_without_inferred_template(source, text):
    assert Template().main_text(parse(source)) == text


def test_template_removes_unmarked_boilerplate(frame, as_at_scale):
    pages = [
        (n, f"https://Daily.example.org:80/{n}", make_unmarked_page(n))
        for n in range(30)
    ]
    refetched = [(0, f"{pages[0][1]}?{n % 50}", pages[0][2]) for n in range(100)]
    actual = rows_of(
        extract_main_text(frame(PAGES_SCHEMA, *pages, *refetched)), "page_id", "text"
    )
    assert actual == [
        (page_id, " ".join(article(page_id))) for page_id in [*[0] * 100, *range(30)]
    ]
    assert Template().main_text(parse(make_unmarked_page(4))) != " ".join(article(4))


def test_equivalence_classes_match_explicit_occurrence_vectors(frame):
    sources = {
        n: make_unmarked_page(n) if n % 3 else f"<nav>x</nav>{make_plain_page(n)}"
        for n in range(20)
    }
    pages = list(map(parse, sources.values()))
    role_counts = [Counter(element.role for element in page.elements) for page in pages]
    token_counts = [
        roles + Counter(b.token() for b in page.blocks)
        for roles, page in zip(role_counts, pages)
    ]
    classes = defaultdict(set)
    for token in set().union(*token_counts):
        classes[tuple(counts[token] for counts in token_counts)].add(token)
    expected = [
        sorted(members)
        for vector, members in classes.items()
        if sum(map(bool, vector)) >= MIN_PAGES and members & set().union(*role_counts)
    ]
    sources_df = main_text._select_html_sources(
        frame(PAGES_SCHEMA, *make_single_host_rows(sources) * 2), "url", "html"
    )
    stats_df = main_text._aggregate_token_stats(
        main_text._tokenize_pages(sources_df).withColumn("layout", lit(0))
    )
    actual = find_equivalence_classes(
        row.asDict() for row in main_text._filter_frequent_tokens(stats_df).collect()
    )
    assert sorted(
        [token["token"] for token in members] for members in actual
    ) == sorted(expected)


def test_three_pages_suffice_to_override_class_name_hint_and_find_all_slots(frame):
    def make_page(page_id: int) -> str:
        return (
            f"<div class='widget'><div class='a'><p>{prose(page_id, 30)}<p>Tell your friends.</div>"
            f"<div class='b'><p>{prose(10 + page_id, 60)}</div><div class='c'><p>{prose(9, 99)}"
            f"</div><div class='ad'><p>{prose(20 + page_id, 9)}</div></div>"
        )

    result_df = extract_main_text(
        frame(PAGES_SCHEMA, *make_single_host_rows({n: make_page(n) for n in range(3)}))
    )
    expected = [(n, f"{prose(n, 30)} {prose(10 + n, 60)}") for n in range(3)]
    assert rows_of(result_df, "page_id", "text") == expected
    assert Template().main_text(parse(make_page(0))) == ""


def test_infers_template_for_rare_layout_alongside_dominant_layout(frame, as_at_scale):
    sources = {
        n: make_unmarked_page(n) if n < 30 else make_plain_page(n) for n in range(630)
    }
    sources[630] = make_plain_page(630).replace("class='x'", "class='once'")
    actual = rows_of(
        extract_main_text(frame(PAGES_SCHEMA, *make_single_host_rows(sources))),
        "page_id",
        "text",
    )
    assert actual == [(page_id, " ".join(article(page_id))) for page_id in sources]


def test_stored_templates_apply_to_host_with_many_small_layouts(frame):
    def make_page(page_id: int) -> str:
        return make_unmarked_page(page_id).replace(
            "id='b'", f"id='{'b' * (1 + page_id // 20 % 25)}'"
        )

    train_df = frame(
        PAGES_SCHEMA, *make_single_host_rows({n: make_page(n) for n in range(500)})
    )
    new_pages = {n: make_page(n) for n in range(500, 1000, 7)}
    result_df = extract_main_text(
        frame(PAGES_SCHEMA, *make_single_host_rows(new_pages)),
        infer_templates(train_df),
    )
    assert rows_of(result_df, "page_id", "text") == [
        (n, " ".join(article(n))) for n in new_pages
    ]


def test_stored_templates_apply_to_new_pages(frame):
    train_df = frame(
        PAGES_SCHEMA,
        *[(n, f"//daily.example.org/{n}", make_unmarked_page(n)) for n in range(20)],
    )
    new_df = frame(
        PAGES_SCHEMA, (44, "http://daily.example.org/44", make_unmarked_page(44))
    )
    result_df = extract_main_text(new_df, infer_templates(train_df))
    assert rows_of(result_df, "text") == [(" ".join(article(44)),)]


def test_preserves_text_of_duplicate_pages_and_malformed_rows(frame):
    page = "<div class='x'><h1>Same</h1><p class='y'>on every page</p></div>"
    duplicates = [
        (page_id, f"http://copies.example.org/{page_id}", page) for page_id in range(8)
    ]
    malformed = [
        (None, None, page),
        (8, "no address", page),
        (9, "http://copies.example.org/", None),
    ]
    actual = rows_of(
        extract_main_text(frame(PAGES_SCHEMA, *duplicates, *malformed)),
        "page_id",
        "text",
    )
    assert actual == [
        (page_id, "Same on every page") for page_id in [None, *range(9)]
    ] + [(9, "")]


def test_extracts_article_element_from_sample_pages(spark, data_dir):
    pages_df = read_corpus_table(spark, data_dir, "pages")
    for source, text in rows_of(extract_main_text(pages_df), "html", "text"):
        article_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        assert text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
