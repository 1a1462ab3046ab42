"""Labelled web pages to learn page layout from, put together from invented fragments."""

from __future__ import annotations

import random

#: Fragments around the text (False) and of the text (True); {s} is a short phrase, {p} a paragraph, {l} a link.
AROUND = (
    "<nav><ul><li>{l}</li><li>{l}</li><li>{l}</li></ul></nav>",
    '<div class="menu"><a href="/">{s}</a> <a href="/a">{s}</a></div>',
    '<ul id="main-menu"><li>{l}</li><li>{l}</li></ul>',
    "<header><div>{s}</div><p>{s}</p></header>",
    '<div id="header"><h1>{s}</h1></div>',
    '<div class="breadcrumbs">{l} / {l} / {s}</div>',
)
AFTER = (
    "<footer>&copy; {s} &middot; {p}</footer>",
    "<footer><p>{s}</p><p>{p}</p></footer>",
    '<div class="footer"><p>{p}</p>{l}</div>',
    '<div id="footer">&copy; {s}</div>',
)
BESIDE = (
    '<div class="ad">{p}</div>',
    '<div class="advert"><p>{p}</p></div>',
    '<div class="ads sponsored"><span>{s}</span></div>',
    '<aside><h3>{s}</h3><p>{p}</p></aside>',
    '<div class="sidebar"><h2>{s}</h2><p>{p}</p><ul><li>{l}</li></ul></div>',
    '<div class="cookie-notice"><p>{p}</p><button>{s}</button></div>',
    '<div class="notice">{p}</div>',
    '<div class="banner">{s}</div>',
    "<form><label>{s}</label><input><p>{s}</p><button>{s}</button></form>",
    '<div class="newsletter"><form><p>{p}</p></form></div>',
    '<div class="related"><h3>{s}</h3><ul><li>{l}</li><li>{l}</li></ul></div>',
    '<div class="share social">{l} {l}</div>',
    '<section class="comments"><h2>{s}</h2><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p></div></section>',
    '<div id="comments"><p>{p}</p><article class="comment"><p>{p}</p></article></div>',
    '<ol class="commentlist"><li>{p}</li><li>{p}</li></ol>',
)
TEXT = (
    "<h1>{s}</h1>",
    "<h2>{s}</h2>",
    "<p>{p}</p>",
    "<p>{p}</p>",
    "<p>{s}</p>",
    "<p><b>{s}</b><br>{p}</p>",
    "<blockquote><p>{p}</p></blockquote>",
    "<ul><li>{p}</li><li>{s}</li></ul>",
    "<table><tr><td>{s}</td><td>{s}</td></tr></table>",
    "<pre>{p}</pre>",
    "<header><h1>{s}</h1></header>",
)
HOLDERS = (
    "<article>{}</article>",
    "<article>{}</article>",
    "<main><article>{}</article></main>",
    "<main>{}</main>",
    '<div class="content">{}</div>',
    '<div id="content"><div class="post">{}</div></div>',
    '<div class="article-body">{}</div>',
    '<div class="entry">{}</div>',
    "<div>{}</div>",
)
#: Attribute that marks labelled text in these pages.
MARK = "data-text"


def _fill(fragment: str, rng: random.Random) -> str:
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices("aeiounrstlmdk", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))
        style = rng.random()
        return text.upper() if style < 0.1 else text.replace(" ", " | ") if style < 0.2 else text.capitalize() + "."

    while "{l}" in fragment:
        fragment = fragment.replace("{l}", f'<a href="/x">{words(1, 3)}</a>', 1)
    while "{s}" in fragment:
        fragment = fragment.replace("{s}", words(1, 7), 1)
    while "{p}" in fragment:
        fragment = fragment.replace("{p}", words(3, 90), 1)
    return fragment


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """Pages whose text stands in elements marked with `data-text`; the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        parts = [_fill(f, rng).replace(">", f" {MARK}>", 1) for f in rng.choices(TEXT, k=rng.randint(1, 9))]
        for extra in rng.sample(BESIDE, rng.choice((0, 0, 1))):
            parts.insert(rng.randint(0, len(parts)), _fill(extra, rng))
        text = rng.choice(HOLDERS).format("".join(parts))
        before = [_fill(f, rng) for f in rng.sample(AROUND, rng.randint(0, 2)) + rng.sample(BESIDE, rng.randint(0, 2))]
        after = [_fill(f, rng) for f in rng.sample(BESIDE, rng.randint(0, 3)) + rng.sample(AFTER, rng.randint(0, 1))]
        pages.append("<html><body>" + "".join([*before, text, *after]) + "</body></html>")
    return pages
