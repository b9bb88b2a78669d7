"""Made-up page layouts whose main text is known, to learn from where real pages carry no labels."""

from __future__ import annotations

import random

#: Kinds of blocks around or inside an article: tags, names, and how the text looks.
AROUND = (
    (("nav", "div", "ul"), ("menu", "nav", "navbar", "breadcrumb", "pagination"), "links"),
    (("header", "div"), ("header", "masthead", "topbar", "site-header"), "short"),
    (("footer", "div"), ("footer", "copyright", "site-footer", "legal"), "short"),
    (("aside", "div", "section"), ("sidebar", "widget", "related", "recommended"), "mixed"),
    (("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "banner", "promo"), "prose"),
    (("div", "section"), ("cookie-notice", "consent", "alert", "popup", "notice"), "prose"),
    (("form", "div"), ("newsletter", "subscribe", "search", "login"), "short"),
)
COMMENTS = (("section", "div", "ol"), ("comments", "comment-list", "replies", "discussion"), "comments")
SHARING = (("div", "ul"), ("share", "social", "tags"), "links")
MAIN = (("article", "main", "div", "section"), ("", "content", "post", "entry-content", "article-body", "story", "main"))


def _prose(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) + rng.choice(["", "", "", "", "", ",", "."]) for _ in range(words))
    return text + "."


def _block(rng: random.Random, tags: tuple, names: tuple, look: str) -> str:
    tag, name = rng.choice(tags), rng.choice(names)
    named = f' {rng.choice(["class", "id"])}="{name}"' if tag in ("div", "section", "ul", "ol") or rng.random() < 0.4 else ""
    links = "<ul>" + "".join(f'<li><a href="#">{_prose(rng, rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
    inner = {
        "links": links, "short": _prose(rng, rng.randint(2, 15)), "prose": rng.choice(["", "<p>"]) + _prose(rng, rng.randint(4, 40)),
        "mixed": f"<h3>{_prose(rng, 3)}</h3>" + rng.choice([links, f"<p>{_prose(rng, 20)}</p>"]),
        "comments": "".join(f'<div class="comment"><p>{_prose(rng, rng.randint(3, 60))}</p></div>' for _ in range(rng.randint(1, 6))),
    }[look]
    return f"<{tag}{named}>{inner}</{tag}>"


def page(seed: int) -> str:
    """A page; the blocks of its main text carry the attribute ``data-main``."""
    rng = random.Random(seed)
    parts = [f"<p data-main>{_prose(rng, rng.choice([1, 3, 6, 12, 40, 90]))}</p>" for _ in range(rng.choice([1, 1, 1, 2, 3, 5, 9]))]
    if rng.random() < 0.3:
        parts.insert(rng.randint(0, len(parts)), f"<ul data-main>{''.join(f'<li data-main>{_prose(rng, 8)}</li>' for _ in range(4))}</ul>")
    for inside in (*AROUND[3:], COMMENTS, SHARING):
        if rng.random() < 0.15:
            parts.insert(rng.randint(1, len(parts)), _block(rng, *inside))
    tag, name = rng.choice(MAIN[0]), rng.choice(MAIN[1])
    heading = f"<h1 data-main>{_prose(rng, 6)}</h1>" if rng.random() < 0.8 else ""
    article = f'<{tag} class="{name}" data-main>{heading}{"".join(parts)}</{tag}>'
    before = [_block(rng, *kind) for kind in AROUND if rng.random() < 0.4]
    after = [_block(rng, *kind) for kind in (*AROUND, COMMENTS) if rng.random() < 0.4]
    rng.shuffle(before)
    body = "".join((*before, article, *after))
    return f"<html><body>{f'<div>{body}</div>' if rng.random() < 0.4 else body}</body></html>"
