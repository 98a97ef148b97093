import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm.decision_tree import Split, fit_tree
from tableferry.llm.html_features import FEATURES, page_blocks
from tableferry.llm.html_extraction import default_tree, extract_main_text, train_tree
from tableferry.llm.queries import page_main_texts
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, html string"
TITLE, FIRST, SHORT, LAST = ARTICLE = [
    generate_text(n, size) for n, size in enumerate((6, 90, 2, 45))
]
NOISE = generate_text(8, 25)
TALK = generate_text(9, 170)
MENU_HTML = "<a href='/'>Home</a> | <a href='/x'>News</a> | <a href='/y'>About us</a>"
BODY_HTML = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"

# Synthetic pages with layouts that are not in the default tree's training data.
HELD_OUT_PAGES = [
    f"""<div role=banner><p>{NOISE}</div><div role=main><h1>{TITLE}</h1>{BODY_HTML}</div>
    <div role=complementary><p>{TALK}</div><div role=contentinfo>{NOISE}</div>""",
    f"""<body class="has-sidebar comments-open"><form id=page><div id=topNav>{MENU_HTML}</div>
    <div class=storyBody><h1>{TITLE}</h1>{BODY_HTML}</div><div id=userComments><p>{TALK}</div></form>""",
    f"""<article><h1>{TITLE}</h1><p>{FIRST}<div class="ad-slot"><p>{NOISE}</div><p>{SHORT}
    <script>if (a<b) write("<p>{NOISE}")</script><!-- <p>{NOISE} --><p hidden>{NOISE}<p>{LAST}
    <form><label>{NOISE}</label><button>Send</button></form></article><section><p>{TALK}""",
    f"""<div class=c1>{MENU_HTML}</div><div class=c2><div class=c3><h1>{TITLE}</h1><div>{FIRST}</div>
    <div>{SHORT}</div><div>{LAST}</div></div><div class=c4><h4>More</h4><p>{NOISE}</p></div></div>
    <div class=c5><div><b>Ann</b><p>{TALK}</p></div><div><b>Bo</b><p>{NOISE}</p></div></div>""",
    f"""<TABLE><TR><TD COLSPAN=2>{MENU_HTML}<TR><TD>{MENU_HTML}<P>{NOISE}<TD><H1>{TITLE}</H1>{BODY_HTML}</TABLE>
    <CENTER>Copyright 1999</CENTER>""",
    f"""<div class="layout with-sidebar"><main><div class=post><h1 class=post-title>{TITLE}</h1>
    <div class=post-body>{BODY_HTML}</div></div><ol class=comment-list><li><article><p>{TALK}</article>
    </ol></main><aside><article><p>{NOISE}</article></aside></div>""",
    f"""<div>{MENU_HTML}</div><main><h1>{TITLE}</h1><section><p>{FIRST}<p>{SHORT}</section>
    <section><p>{LAST}</section></main><div><p>{NOISE}<p>{MENU_HTML}</div>""",
    f"""<div><h1>Site name</h1>{MENU_HTML}</div><div>{NOISE}</div><div><h1>{TITLE}</h1>
    <div><a href=/ann>Ann Author</a></div><div>{BODY_HTML}</div></div><div>{NOISE}</div>""",
    f"<article><div><h1>{TITLE}</h1><p>{FIRST}</p></div><div><p>{SHORT}<p>{LAST}</div></article>",
    f"<div><h1>{TITLE}</h1>{BODY_HTML}<h4>See also</h4><p><a href=/1>{NOISE}</a><p><a href=/2>Two</a>",
    # Misleading attribute values and wrapper elements, and content split across two containers.
    f'<div class="layout has-sidebar"><article><h2>{TITLE}</h2>{BODY_HTML}</article><aside>{NOISE}',
    f'<div class="content-sidebar-wrap">{MENU_HTML}<article><h2>{TITLE}</h2>{BODY_HTML}</article></div>',
    f"""<article class="post category-social"><h1>{TITLE}</h1>{BODY_HTML}</article>
    <div id=comments><p>{TALK}<p>{TALK}</div>""",
    f"""<form><nav>{MENU_HTML}</nav><article><h2>{TITLE}</h2>{BODY_HTML}</article>
    <footer>{NOISE}</footer></form>""",
    f"""<main><div><h1>{TITLE}</h1><p>{FIRST}</div><div class=ad>{NOISE}</div>
    <div><p>{SHORT}<p>{LAST}</div></main>""",
    f"""<article><h1>{TITLE}</h1><p>{FIRST}<section id=related-work><h2>{SHORT}</h2><p>{LAST}
    </section><section id=related-posts><h2>More</h2><p>{MENU_HTML}</section></article>""",
    f"""<article><h1>{TITLE}</h1><div hidden class=x>{NOISE}</div>
    <div title='not hidden'>{BODY_HTML}</div>""",
]


def extract_block_texts(html: str) -> list[str]:
    return [text for text, _ in page_blocks(html)]


def test_extracts_main_text_from_held_out_layouts(spark):
    rows = collect_by_id(
        extract_main_text(make_df(spark, enumerate(HELD_OUT_PAGES), PAGES_SCHEMA)),
        "page_id",
    )
    assert {n: row.text.split("\n") for n, row in rows.items()} == dict.fromkeys(
        rows, ARTICLE
    )


@pytest.mark.parametrize(
    "blanked", [FEATURES[:2], FEATURES[2:6]], ids=["own", "neighbours"]
)
def test_tree_depends_on_word_and_link_features_of_block_and_neighbours(blanked):
    def is_main_content(node, features: tuple) -> bool:
        while isinstance(node, Split):
            value = 0 if FEATURES[node.feature] in blanked else features[node.feature]
            node = node.low if value <= node.threshold else node.high
        return node

    tree = default_tree()
    pages = map(page_blocks, HELD_OUT_PAGES)
    texts = (
        [text for text, features in page if is_main_content(tree, features)]
        for page in pages
    )
    assert any(text != ARTICLE for text in texts)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp; c &amp;lt;",
            ["a&b <i> é😀 c &lt;"],
        ),
        ("<p> un<b>bro</b>ken\n\t text <p><p>next", ["unbroken text", "next"]),
        ("one<br>line<br> <br/>two<hr>three", ["one line", "two", "three"]),
        ("<a title='a > b' href=x>1 < 2</a> <3", ["1 < 2 <3"]),
        (
            "<title>t</title><style>p{}</style>x<svg><text>y</text></svg><script>z",
            ["x"],
        ),
        ("a</div></p>b<!-- never closed <p>c", ["a", "b"]),
        ("<![bad[ x ]]>y &#" + "9" * 5000 + ";", ["y �"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert extract_block_texts(html) == blocks


def test_features_describe_a_block_and_its_neighbours():
    blocks = page_blocks("<p>a <a href=x>b</a><p>c d e<p><a href=y>f</a>")
    assert blocks[1][1][:6] == (3, 0, 2, 0.5, 1, 1)
    assert len(blocks[1][1]) == len(FEATURES)


@pytest.mark.parametrize(
    "piece", "<a |<div>x|</div>|<!--|<svg>|<p x='|<br> |&".split("|")
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert len(page_blocks(piece * 100_000)) <= 100_000


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> < > ' = x <br> <h1> <li>".split()
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        text and text == text.strip()
        for text in extract_block_texts(" ".join(fragments))
    )


def test_fit_tree_learns_decision_rule_despite_label_noise():
    features = np.array([(a, b) for a in range(10) for b in range(10)], float)
    labels = (features[:, 0] > 2) & (features[:, 1] <= 4)
    labels[-1] = True
    assert fit_tree(features, labels) == Split(
        1, 4.5, Split(0, 2.5, False, True), False
    )


def test_trains_tree_on_labelled_pages(spark):
    pages = [
        (n, f"<p>{generate_text(n, 3 + n)}<p><a href=x>more</a>") for n in range(20)
    ]
    training_df = make_df(
        spark, [(html, "more") for _, html in pages], "html string, main_text string"
    )
    result = extract_main_text(
        make_df(spark, pages, PAGES_SCHEMA), train_tree(training_df)
    )
    assert {row.text for row in result.collect()} == {"more"}


def test_keeps_short_final_paragraph_followed_by_links(spark):
    page = f"<div><h1>{TITLE}</h1><p>{FIRST}<p>End.</div><div>{MENU_HTML.replace('|', '')}</div>"
    [row] = extract_main_text(make_df(spark, [(1, page)], PAGES_SCHEMA)).collect()
    assert row.text.split("\n") == [TITLE, FIRST, "End."]


def test_handles_edge_case_rows(spark):
    long_page = "<article><h1>Long</h1>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, long_page),
        *[(None, BODY_HTML)] * 2,
    ]
    rows.append(
        (5, f"<div class=ad>{NOISE}</div><article></article><footer>{NOISE}</footer>")
    )
    pages_df = with_clashing_columns(
        make_df(spark, rows, PAGES_SCHEMA), "text", "blocks"
    )
    long_text = "\n".join(["Long", *[FIRST] * 5000])
    body_text = "\n".join(ARTICLE[1:])
    assert bag(extract_main_text(pages_df).select("page_id", "text")) == bag(
        [
            (1, ""),
            (2, ""),
            (3, ""),
            (4, long_text),
            (5, ""),
            (None, body_text),
            (None, body_text),
        ]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def extract_article_text(html: str) -> str:
    """Extract the main text of a page, assuming the layout used in the sample data."""
    article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (
        " ".join(unescape(b).split())
        for b in re.split("</?(?:h1|p|br|b)>", article_html)
    )
    return "\n".join(filter(None, blocks))


def test_query_returns_every_article_without_a_shuffle(spark, corpus_dir):
    result = page_main_texts(spark, corpus_dir)
    pages = read_table_rows(corpus_dir, "pages")
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    assert "Exchange" not in get_query_plan(result)
    assert bag(result) == bag((*row, len(row[2])) for row in expected)
