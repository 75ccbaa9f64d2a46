"""Labelled pages to train on: made-up texts in the layouts that web pages commonly have.

Elements with ``data-main="yes"`` hold main text, those with ``"no"`` do not.
"""

from __future__ import annotations

import random

MAIN = """article|main|div class=content|div id=content|div class=article-body|div class=post|div class=entry-content|div class=story|
section class=text|div id=main|div role=main|div itemprop=articleBody|td|section|div|div class=page-text|article class=post|div class=body""".replace("\n", "").split("|")

# Ways in which pages mark what is not their main text.
ASIDE = {
    "menu": """nav|ul class=menu|div id=navigation|div class=navbar|div class=breadcrumbs|div role=navigation|div class=tabs|div class=pagination|
ul class=links|div class=toc|nav class=main-menu""",
    "header": "header|div id=header|div class=masthead|div class=site-header|div class=topbar|div role=banner|div class=logo",
    "footer": "footer|div id=footer|div class=copyright|div class=site-footer|div role=contentinfo|div class=legal|div class=imprint",
    "sidebar": """aside|div class=sidebar|div class=widget|div class=related|div class=popular|div role=complementary|div class=recommended|
div class=teaser|div id=rail|aside class=more|div class=trending|div class=share|div class=social""",
    "notice": """div class=cookie-notice|div class=alert|div class=notice|div id=consent|div class=gdpr|div class=popup|div class=modal|dialog|
div class=banner|div class=cookies|div class=disclaimer|div class=paywall|p class=notice|div role=alert|div class=message|div class=warning""",
    "advert": """div class=ad|div class=ads|div class=advert|div class=advertisement|div class=sponsored|div class=promo|div class=promotion|
div id=sponsor|div class=banner-ad|div class=affiliate|p class=ad|section class=ad|aside class=ad""",
    "form": "form|div class=newsletter|div class=subscribe|div class=signup|div class=login|div class=search|fieldset|form class=contact",
    "comments": """section class=comments|div id=comments|ol class=commentlist|div class=comment|div class=discussion|div class=replies|
div class=responses|article class=comment|div class=reader-comments|div id=disqus|section id=respond|div class=reviews|ul class=comments|div class=feedback""",
}
ASIDE_KINDS = {kind: ways.replace("\n", "").split("|") for kind, ways in ASIDE.items()}


def sentence(rng: random.Random, most: int = 25) -> str:
    words = ["".join(rng.choices("aeioubcdfglmnprstéüñ", k=rng.randint(1, 9))) for _ in range(rng.randint(1, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", ".", "!", "?", "", ","])


def element(opening: str, inside: str, main: str = "") -> str:
    tag, _, attribute = opening.partition(" ")
    name, _, value = attribute.partition("=")
    return f"<{tag}{f' {name}="{value}"' if name else ''}{f' data-main="{main}"' if main else ''}>{inside}</{tag}>"


def _links(rng: random.Random) -> str:
    items = [f"<a href=/>{sentence(rng, 4)}</a>" for _ in range(rng.randint(1, 8))]
    listed = "".join(f"<li>{x}</li>" for x in items)
    return rng.choice([f"<ul>{listed}</ul>", f"<ul>{listed}</ul>", listed, " ".join(items)])


def _aside(rng: random.Random, kind: str) -> str:
    texts = [sentence(rng, 30) for _ in range(rng.choice([1, 1, 2, 4]))]
    if kind == "menu" or (kind not in ("comments", "advert") and rng.random() < 0.4):
        inside = _links(rng)
    elif rng.random() < 0.5:
        inside = " ".join(texts)
    else:
        inside = "".join(f"<p>{text}</p>" for text in texts)
    if kind == "footer" and rng.random() < 0.5:
        inside = f"&copy; {inside}"
    if kind == "form":
        inside += "<input><button>ok</button>"
    return element(rng.choice(ASIDE_KINDS[kind]), inside, "no")


def _main(rng: random.Random) -> list[str]:
    parts = [f"<h1>{sentence(rng, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 3, 6, 12])):
        text = " ".join(sentence(rng) for _ in range(rng.choice([1, 1, 3, 6])))
        kind = rng.choices(["p", "h2", "li", "blockquote", "td", "div", "pre", "linked"], [14, 2, 2, 1, 1, 2, 1, 1])[0]
        around = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</table>"}.get(kind, "{}")
        parts.append(f"<p>{text} <a href=/>{sentence(rng, 3)}</a></p>" if kind == "linked" else around.format(f"<{kind}>{text}</{kind}>"))
    return parts


def labelled_page(rng: random.Random) -> str:
    """One page: a main text with other parts before, after and within it; a few are bare text."""
    if rng.random() < 0.05:
        return element("span", " ".join(sentence(rng) for _ in range(rng.randint(1, 20))), "yes")
    parts = _main(rng)
    for _ in range(rng.choice([0, 0, 1, 2])):
        kind = rng.choice(["sidebar", "notice", "advert", "form", "comments", "menu", "footer"])
        parts.insert(len(parts) if kind in ("comments", "footer") else rng.randint(0, len(parts)), _aside(rng, kind))
    main = element(rng.choice(MAIN), "".join(parts), "yes")
    before = [_aside(rng, k) for k in ("notice", "header", "menu", "advert", "sidebar") if rng.random() < 0.5]
    after = [_aside(rng, k) for k in ("comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.5]
    page = "".join([*before, main, *after])
    if rng.random() < 0.5:
        page = element(rng.choice(["div id=page", "div class=wrapper", "div class=container", "div class=layout"]), page)
    return f"<html><head><title>{sentence(rng, 8)}</title></head><body>{page}</body></html>"


def labelled_pages(count: int = 400, seed: int = 42) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
