"""Synthetic training data for the default HTML extraction decision tree.

The templates imitate common page layouts. ``{+n}`` expands to up to n article words, ``{-n}`` to
up to n boilerplate words, and sections in square brackets are optional. Each layout is sampled
several times so that the tree doesn't overfit to block lengths or neighbours. Some samples are
wrapped in a misleading element or truncated at the end of the article.
"""

import random
import re
from functools import partial

from tableferry.llm.html_features import page_blocks

SAMPLES_PER_LAYOUT = 96
FILLER_WORDS = {"+": "yes ", "-": "no "}
PLACEHOLDER_PATTERN = re.compile(r"\{([+-])(\d+)\}")
OPTIONAL_PATTERN = re.compile(r"\[([^\[\]]*)\]")

LINKS_TEMPLATE = "<ul>" + "<li><a href=/>{-4}</a>" * 3 + "</ul>"
RELATED_TEMPLATE = "<h3>{-3}</h3>" + LINKS_TEMPLATE
BODY_TEMPLATE = """<p>{+150}[<p>{+4}][<h2>{+8}</h2>]<p>{+60}[<a href=/>{+4}</a> {+40}][<p>{+20}]
    [<p>{+3} <a href=/>{+9}</a>][<ul><li>{+10}<li>{+10}</ul>][<blockquote>{+30}</blockquote>]
    <p>{+120}[<p>{+3}]"""
SHORT_BODY_TEMPLATE = "<p>{+40}[<p>{+8}]"
ARTICLE_TEMPLATE = "<h1>{+12}</h1>" + BODY_TEMPLATE
WRAPPERS = ("", "", "", "", "<div>", "<form>", "<div class=sidebar-layout>")

LAYOUTS = (
    # Semantic elements.
    f"""[<header><h1>{{-3}}</h1><nav>{LINKS_TEMPLATE}</nav></header>][<div class=ad>{{-40}}</div>]
    <article>{ARTICLE_TEMPLATE}</article>[<aside><h3>{{-3}}</h3><p>{{-90}}</aside>]<footer>{{-30}}</footer>""",
    f"""[<nav>{LINKS_TEMPLATE}</nav>][<div>{{-30}}</div>]<article><h1>{{+9}}</h1>{SHORT_BODY_TEMPLATE}</article>
    [<p>{{-40}}]""",
    f"""[<nav>{LINKS_TEMPLATE}</nav>][<div class=promo>{{-20}}</div>]<article>[<h1>{{+2}}</h1>]<p>{{+3}}
    </article>[<footer>{{-20}}</footer>]""",
    f"""<main><div class=entry><h1>{{+9}}</h1>{BODY_TEMPLATE}[<form>{{-40}}</form>]</div>
    <ul class=replies><li><article><p>{{-200}}</article></ul></main>[<aside>{{-40}}</aside>]""",
    # Boilerplate and comments inside the article.
    f"""[{LINKS_TEMPLATE}]<main><article>[<div class=notice>{{-30}}</div>]<header><h1>{{+12}}</h1></header>
    {BODY_TEMPLATE}[<div class=advert>{{-60}}</div>]<p>{{+90}}[<aside>{{-50}}</aside>]<p>{{+70}}[{RELATED_TEMPLATE}]
    [<form><p>{{-25}}</form>][<footer>{{-9}}</footer>]
    <section id=comments><h2>{{-2}}</h2><article><p>{{-120}}</article></section></article>""",
    f"""[<nav>{LINKS_TEMPLATE}</nav>]<article><header><h1>{{+12}}</h1></header>[<p>{{+30}}]
    [<div class=share>{{-6}}</div>]<div>{BODY_TEMPLATE}</div>[{LINKS_TEMPLATE}][<div class=promo>{{-60}}</div>]
    <div class=comments><p>{{-3}}<p>{{-120}}</div></article>""",
    f"""[<header><h1>{{-3}}</h1></header>]<article><header><h1>{{+12}}</h1></header>
    <div><p>{{+6}}{SHORT_BODY_TEMPLATE}</div>[<aside>{{-40}}</aside>]<div>{BODY_TEMPLATE}</div>[{RELATED_TEMPLATE}]
    <div><h2>{{+5}}</h2>{SHORT_BODY_TEMPLATE}</div></article>[{LINKS_TEMPLATE}][<div>{{-40}}</div>]""",
    f"<article><header><h1>{{+12}}</h1></header><p>{{+6}}{BODY_TEMPLATE}</article>[{LINKS_TEMPLATE}]",
    # A multi-section article alongside notices, teasers and comments with no class or id.
    f"""[<div><p>{{-50}}</div>]<article><h1>{{+9}}</h1><p>{{+30}}<section>{BODY_TEMPLATE}</section>
    <section><h2>{{+5}}</h2>{SHORT_BODY_TEMPLATE}</section></article>
    [<div><h3>{{-3}}</h3><div><p>{{-2}}<p>{{-140}}</div><div><p>{{-2}}<p>{{-60}}</div></div>]
    [<article><h2><a href=/>{{-9}}</a></h2><p>{{-30}}</article>]""",
    # Text split across several divs, and sections with misleading ids.
    f"""[<nav>{LINKS_TEMPLATE}</nav>]<main><div>[<h1>{{+9}}</h1>]{BODY_TEMPLATE}</div>
    [<div class=advert>{{-40}}</div>]<div>{SHORT_BODY_TEMPLATE}<p>{{+70}}</div>[<div>{RELATED_TEMPLATE}</div>]</main>
    [<div>{{-20}}</div>]""",
    f"""[{LINKS_TEMPLATE}]<article><h2>{{+9}}</h2>{BODY_TEMPLATE}<section id=search-methods><h2>{{+4}}</h2><p>{{+90}}
    [<p>{{+40}}]</section>[<section id=social-costs><p>{{+70}} {{+70}}</section>]
    [<section class=related>{RELATED_TEMPLATE}</section>][<div class=share>{{-12}}</div>]</article>
    [<div class=sidebar><h3>{{-3}}</h3><p>{{-60}}</div>]
    [<div id=comments><p>{{-400}}<p>{{-9}}</div>]""",
    # Divs with a class or id, with the headline above the text.
    f"""[<div class=cookie-notice>{{-50}}</div>][<div id=masthead><h1>{{-3}}</h1>{{-8}}</div>]
    [<div class=menu>{LINKS_TEMPLATE}</div>]<div id=content><h1>{{+12}}</h1>
    <div class=entry-content>{BODY_TEMPLATE}</div>[<div class=comments><p>{{-130}}<p>{{-9}}</div>]</div>
    [<div class=sidebar><p>{{-80}}{LINKS_TEMPLATE}</div>]<div class=footer>{{-20}}</div>""",
    f"""[<div class=navbar>{LINKS_TEMPLATE}</div>]<div class=main>{ARTICLE_TEMPLATE}[<div class=share>{{-6}}</div>]
    <p>{{+50}}</div>[<div class=related>{LINKS_TEMPLATE}</div>][<div><p>{{-30}}<p>{{-6}}</div>]""",
    # No class or id to identify the content.
    f"""[<h1><a href=/>{{-3}}</a></h1>][<div>{LINKS_TEMPLATE}</div>][<div>{{-30}}</div>]
    <div>{ARTICLE_TEMPLATE}[{RELATED_TEMPLATE}]</div>
    [<div><h3>{{-3}}</h3><div><p>{{-2}}<p>{{-70}}</div><div><p>{{-2}}<p>{{-40}}</div></div>]
    <div>{{-6}} <a href=/>{{-2}}</a> {{-12}}</div>""",
    f"""[<div><a href=/>{{-2}}</a> {{-1}} <a href=/>{{-2}}</a></div>]<h1>{{+10}}</h1>
    [<div>{{-4}} <a href=/>{{-2}}</a></div>]<div>{BODY_TEMPLATE}</div>
    [<div><div>{{-3}}</div><div>{{-40}}</div>{LINKS_TEMPLATE}</div>]<div>{{-15}}</div>""",
    f"""<header><h1>{{-3}}</h1>[{{-6}}]</header>[<div class=banner>{{-70}}</div>]
    <div><h2>{{+9}}</h2>{BODY_TEMPLATE}</div>[{LINKS_TEMPLATE}][<div>{{-9}}</div>]""",
    f"""<div><h1>{{-3}}</h1>{LINKS_TEMPLATE}</div>[<div>{{-30}}</div>]
    <div><h1>{{+10}}</h1><p><a href=/>{{-3}}</a><div>{BODY_TEMPLATE}</div></div>[<div>{{-30}}</div>]""",
    # Plain paragraphs, where only word counts and links separate content from boilerplate.
    f"""<p><a href=/>{{-9}}</a>[<p>{{-1}} <a href=/>{{-9}}</a>][{LINKS_TEMPLATE}]{ARTICLE_TEMPLATE}<p>{{+60}}{RELATED_TEMPLATE}
    [<p><a href=/>{{-30}}</a>]{LINKS_TEMPLATE}[<p>{{-7}}]""",
    f"""[{LINKS_TEMPLATE}]<div>{ARTICLE_TEMPLATE}<h4>{{-3}}</h4><p><a href=/>{{-30}}</a><p><a href=/>{{-6}}</a>
    [<p>{{-3}}{LINKS_TEMPLATE}]</div>""",
    "<p>{+6}[<p>{+90}][<p>{+60}]",
    BODY_TEMPLATE,
    # A table-based layout, a minimal page, and pages without an article.
    f"""<table>[<tr><td>{{-6}}]<tr><td>{LINKS_TEMPLATE}<td><h2>{{+9}}</h2>{{+160}}<br><br>{{+9}}<br><br>
    {{+90}}[<td>{{-20}}]<tr><td>{{-12}}</table>""",
    f"[<header><h1>{{-3}}</h1><p>{{-9}}</header>][{LINKS_TEMPLATE}]{ARTICLE_TEMPLATE}[<footer>{{-20}}</footer>]",
    f"[<header><h1>{{-3}}</h1></header>][{LINKS_TEMPLATE}][<aside>{{-60}}</aside>]<footer>{{-20}}</footer>",
    f"[<nav>{LINKS_TEMPLATE}</nav>][<div class=cookies>{{-90}}</div>][<footer><p>{{-60}}<p>{{-9}}</footer>]",
)


def generate_example_blocks() -> list[tuple[tuple[float, ...], bool]]:
    """Return the features of each synthetic block and whether it is article content."""
    rng = random.Random(0)

    def expand_placeholder(match: re.Match, length_divisor: int) -> str:
        max_words = int(match[2])
        return FILLER_WORDS[match[1]] * rng.randint(
            1, max(max_words // length_divisor, min(max_words, 9))
        )

    def render_layout(layout: str) -> str:
        page = rng.choice(WRAPPERS) + layout
        page = OPTIONAL_PATTERN.sub(
            lambda match: rng.choice((match[1], match[1], "")), page
        )
        if rng.random() < 0.2:
            page = page[: page.find("}", page.rfind("{+")) + 1]
        return PLACEHOLDER_PATTERN.sub(
            partial(expand_placeholder, length_divisor=rng.choice((1, 1, 2, 5))), page
        )

    pages = (
        render_layout(layout) for layout in LAYOUTS for _ in range(SAMPLES_PER_LAYOUT)
    )
    return [
        (features, "yes" in text)
        for page in pages
        for text, features in page_blocks(page)
    ]
