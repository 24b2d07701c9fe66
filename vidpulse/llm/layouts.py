"""Made-up page layouts with known main text, on which the page classifier is trained."""

from __future__ import annotations

import random

#: Every word of main text holds this character; the classifier's features don't look at words.
MAIN_MARK = "\ue000"

#: What surrounds main text: tag, class words and form of the content.
SIDE_PARTS = [
    ("nav", "menu", "links"), ("div", "nav main-menu", "links"), ("ul", "navigation", "items"), ("div", "breadcrumbs", "links"),
    ("header", "", "short"), ("header", "site-header", "links"), ("div", "header masthead", "short"), ("div", "ad", "short"), ("div", "ads banner", "prose"),
    ("div", "advertisement sponsored", "short"), ("aside", "", "prose"), ("aside", "sidebar", "links"), ("div", "sidebar widget", "items"),
    ("footer", "", "short"), ("footer", "site-footer", "links"), ("div", "footer copyright", "short"), ("div", "cookie-notice", "prose"),
    ("div", "notice alert", "prose"), ("p", "notice", "bare"), ("section", "comments", "comments"), ("div", "comments discussion", "comments"),
    ("ol", "comment-list", "items"), ("form", "", "form"), ("form", "newsletter subscribe", "form"), ("div", "related", "links"),
    ("div", "share social", "links"), ("section", "recommended", "items"), ("div", "popup modal", "short"), ("div", "", "links"), ("div", "tags", "links")]
MAIN_PARTS = [("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"), ("section", "story text"),
              ("div", "entry"), ("div", ""), ("section", "")]


def page(seed: int) -> str:
    """The HTML of one layout."""
    rng = random.Random(seed)

    def words(low: int, high: int, mark: str = "") -> str:
        return " ".join(mark + "x" * rng.randint(1, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(low, high)))

    def tag(name: str, named: str, inner: str) -> str:
        kind = rng.choice(["class", "class", "id"])
        return f"<{name} {kind}='{named}'>{inner}</{name}>" if named else f"<{name}>{inner}</{name}>"

    def side(name: str, named: str, form: str) -> str:
        link = lambda: f"<a href='/'>{words(1, 3)}</a>"
        many = range(rng.randint(2, 9))
        inner = {
            "links": lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in many) + "</ul>" if rng.random() < 0.6 else " ".join(link() for _ in many),
            "items": lambda: "".join(f"<li>{link() if rng.random() < 0.5 else words(3, 20)}</li>" for _ in many),
            "short": lambda: words(2, 14), "bare": lambda: words(4, 30),
            "prose": lambda: "".join(f"<p>{words(5, 50)}</p>" for _ in range(rng.randint(1, 3))),
            "comments": lambda: "".join(tag(rng.choice(["div", "article", "p"]), "comment", f"<p>{words(3, 80)}</p>") for _ in many),
            "form": lambda: f"<label>{words(1, 3)}</label><input name='q'><p>{words(2, 12)}</p><button>{words(1, 2)}</button>",
        }[form]()
        return tag(name, named, inner)

    def main() -> str:
        blocks = [f"<h1>{words(2, 12, MAIN_MARK)}</h1>"] if rng.random() < 0.8 else []
        if blocks and rng.random() < 0.2:
            blocks = [f"<header>{blocks[0]}</header>"]
        for _ in range(rng.choice([1, 2, 4, 8, 20])):
            text = words(*rng.choice([(1, 3), (5, 30), (30, 120)]), MAIN_MARK)
            blocks.append(rng.choice([f"<p>{text}</p>"] * 8 + [f"<ul><li>{text}</li><li>{text}</li></ul>", f"<h2>{text[:40]}</h2>", f"<p><b>{text}<br>",
                                      f"<blockquote>{text}</blockquote>", f"<div><p>{text}</p></div>", f"<table><tr><td>{text}</td></tr></table>"]))
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            blocks.insert(rng.randint(0, len(blocks)), side(*rng.choice([p for p in SIDE_PARTS if p[1]])))
        return tag(*rng.choice(MAIN_PARTS), "".join(blocks))

    parts = [main()] + [side(*part) for part in rng.sample(SIDE_PARTS, rng.randint(1, 8))]
    rng.shuffle(parts)
    inner = "".join(parts)
    for _ in range(rng.choice([0, 0, 1, 2])):
        inner = tag("div", rng.choice(["", "page", "wrapper"]), inner)
    return f"<html><head><title>{words(1, 5)}</title></head><body>{inner}</body></html>"
