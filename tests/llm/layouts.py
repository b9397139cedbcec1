"""Synthetic web pages in varied layouts, each paired with its expected article text."""

import random
from collections.abc import Callable

from tests.llm.support import generate_text

# How page sections are marked up: semantic tags, descriptive class names, opaque class names, or plain divs.
MARKUP_STYLES = ("tags", "classes", "opaque", "none")
_TAGS = {
    "menu": "nav",
    "header": "header",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


def generate_page_and_article(seed: int, markup_style: str) -> tuple[str, str]:
    rng = random.Random(seed)
    opaque_classes = {}

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    def repeat(min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(rng.randint(min_count, max_count)))

    def maybe_include(fragment: str) -> str:
        return fragment if rng.random() < 0.6 else ""

    def wrap(role: str, inner: str) -> str:
        if markup_style == "tags" and role in _TAGS:
            return f"<{_TAGS[role]}>{inner}</{_TAGS[role]}>"
        class_name = (
            opaque_classes.setdefault(role, f"c{len(opaque_classes)}")
            if markup_style == "opaque"
            else role
        )
        return (
            f"<div>{inner}</div>"
            if markup_style == "none"
            else f'<div class="{class_name}">{inner}</div>'
        )

    def render_links() -> str:
        return (
            "<ul>"
            + repeat(4, 12, lambda: f'<li><a href="/">{random_text(1, 4)}</a></li>')
            + "</ul>"
        )

    def render_paragraph(text: str) -> str:
        first, second, rest = text.split(" ", 2)
        tag = rng.choice(["a", "b", "em"])
        return (
            f"<p>{first} <{tag}>{second}</{tag}> {rest}</p>"
            if rng.random() < 0.4
            else f"<p>{text}</p>"
        )

    author_template = rng.choice(
        [
            '<a href="/">{}</a>',
            '<div><a href="/">{}</a> wrote:</div>',
            "<div>{}, 3 May</div>",
        ]
    )
    reply_link = maybe_include('<a href="/">Reply</a>')

    def render_comment() -> str:
        return wrap(
            "comment",
            f"{author_template.format(random_text(1, 2))}<p>{random_text(5, 90)}</p>{reply_link}",
        )

    title = random_text(3, 9)
    paragraphs = [random_text(25, 120) for _ in range(rng.choice([1, 2, 3, 5, 12]))]
    headline, (lead, *body_paragraphs) = f"<h1>{title}</h1>", map(
        render_paragraph, paragraphs
    )
    body = "".join(body_paragraphs)
    flat = headline + lead + body
    nested = headline + wrap("text", lead + body)
    article = wrap(
        "post",
        rng.choice([flat, nested, wrap("intro", headline + lead) + wrap("text", body)]),
    )
    comments = maybe_include(
        wrap("comments", f"<h3>{random_text(1, 2)}</h3>{repeat(1, 15, render_comment)}")
    )
    columns = [
        wrap(
            "column",
            article
            + maybe_include(wrap("advert", f'<a href="/">{random_text(4, 12)}</a>'))
            + comments,
        ),
        maybe_include(
            wrap(
                "sidebar",
                f"<h3>{random_text(1, 2)}</h3>{render_links()}{maybe_include(f'<p>{random_text(10, 30)}</p>')}",
            )
        ),
    ]
    rng.shuffle(columns)
    sections = [
        maybe_include(
            wrap("notice", f"<p>{random_text(15, 35)}</p><button>Accept</button>")
        ),
        wrap(
            "header",
            maybe_include(f'<h1><a href="/">{random_text(1, 2)}</a></h1>')
            + wrap("menu", render_links()),
        ),
        wrap("page", "".join(columns)),
        wrap("footer", f"{render_links()}<p>{random_text(5, 25)}</p>"),
    ]
    page = f"<html><head><title>{title}</title></head><body>{''.join(sections)}</body></html>"
    return page, " ".join([title, *paragraphs])
