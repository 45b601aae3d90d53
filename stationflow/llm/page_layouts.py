"""Generate synthetic web pages with known main text as training data for the block labeller.

Crawled pages are unlabelled, and those with clear markup are not representative of the rest. Synthetic
pages surround an article with common boilerplate regions, marked by semantic tags, class names or neither.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from stationflow.llm.html_blocks import REGION_WORDS

_SEMANTIC_TAGS = {
    "article": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "related": ("aside", "nav"),
    "form": ("form",),
}
# Common boilerplate phrases by region.
_PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Privacy policy",
        "Terms of use",
        "Next page",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
        "Accept all",
        "Close",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save", "Special offer"),
    "related": ("Related articles", "Read more", "Most popular", "You may also like"),
    "form": (
        "Subscribe to our newsletter",
        "Search",
        "Your email",
        "Leave a reply",
        "Send",
    ),
    "comments": ("Comments", "Reply", "says:", "2 days ago", "Report"),
    "sharing": ("Share", "Share this article", "Print", "Follow us"),
    "footer": ("All rights reserved.", "Back to top", "Imprint"),
}
# Entries in these lists are repeated to increase their sampling weight.
_MARKUP_STYLES = (
    ["tags"],
    ["names"],
    ["none"],
    ["none"],
    ["tags", "names"],
    ["tags", "none"],
    ["tags", "names", "none"],
)
_PARAGRAPHS = (
    *["<p>{}</p>"] * 6,
    "<p>{}",
    "<div>{}</div>",
    '<div class="p1">{}</div>',
    "<div><p>{}</p></div>",
)
_HEADLINES = (
    *["<h1>{}</h1>"] * 7,
    *["<h2>{}</h2>"] * 3,
    '<div class="t1">{}</div>',
    "<div><b>{}</b></div>",
)
_LINK_LISTS = (
    *[("<li>{}</li>", "<ul>{}</ul>")] * 3,
    ("{} | ", "{}"),
    ("{} ", "<p>{}</p>"),
    ("<div>{}</div>", "{}"),
)
_AUTHORS = (
    "<div>{}</div>",
    "<p><b>{}</b></p>",
    "<h4>{}</h4>",
    "<a>{}</a> ",
    "<b>{}</b> ",
    "",
)


def compose_page(words: Sequence[str], seed: int) -> tuple[str, set[str]]:
    """Generate a page with text sampled from ``words``, and return its HTML and the texts of its main text blocks."""
    composer = _PageComposer(words, seed)
    return composer.page(), composer.main_text


class _HtmlWriter:
    """Generates random text and HTML elements in a single page's markup style."""

    def __init__(self, words: Sequence[str], seed: int):
        self.words = words
        self.random = random.Random(seed)
        self.markings, self.has_classes = self.pick(*_MARKUP_STYLES), self.chance(0.6)

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, *parts: tuple[float, Callable[[], str]]) -> str:
        """Render each part with its given probability and concatenate the results in random order."""
        fragments = [
            render() for probability, render in parts if self.chance(probability)
        ]
        self.random.shuffle(fragments)
        return "".join(fragments)

    def several(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def text(self, min_words: int, max_words: int) -> str:
        length = self.random.randint(min_words, max_words)
        start = self.random.randrange(max(len(self.words) - length, 1))
        return " ".join(self.words[start : start + length]) + (
            "." if self.chance(0.7 if length > 8 else 0.3) else ""
        )

    def line(self, min_words: int, max_words: int, region: str = "") -> str:
        """Return HTML-escaped random text, or occasionally a boilerplate phrase for ``region``."""
        if region and self.chance(0.25):
            return self.pick(*_PHRASES[region])
        return html.escape(self.text(min_words, max_words))

    def name(self, region: str) -> str:
        return self.pick(*REGION_WORDS[region].split())

    def element(self, tags: str, content: str, class_name: str = "") -> str:
        """Wrap ``content`` in a tag chosen at random from the space-separated ``tags``."""
        tag = self.pick(*tags.split())
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if class_name
            else f"<{tag}>{content}</{tag}>"
        )

    def unmarked(self, content: str) -> str:
        return self.element(
            "div",
            content,
            f"c{self.random.randrange(1000)}" if self.has_classes else "",
        )

    def region(self, region: str, content: str, marked: bool = False) -> str:
        """Render a region in one of the page's markup styles.

        A region nested in an article must be ``marked`` to be distinguishable from the main text.
        """
        style = self.pick(*self.markings)
        if style == "tags" and region in _SEMANTIC_TAGS:
            return self.element(
                self.pick(*_SEMANTIC_TAGS[region]),
                content,
                self.pick("", "", self.name(region)),
            )
        if style == "none" and not marked:
            return (
                self.element("section", content)
                if self.chance(0.1)
                else self.unmarked(content)
            )
        suffix = (
            f"-{self.name(self.pick('article', region))}" if self.chance(0.2) else ""
        )
        return self.element("div div div section", content, self.name(region) + suffix)

    def wrapper(self, content: str) -> str:
        style = self.pick("none", *self.markings)
        if style == "tags":
            return self.element("main section section", content)
        return (
            self.element("div", content, self.name("article"))
            if style == "names"
            else self.unmarked(content)
        )


class _BoilerplateWriter(_HtmlWriter):
    """Generates the boilerplate regions of a page, i.e. everything except the main text."""

    def menu(self) -> str:
        return self.region("menu", self._links("menu", 2))

    def header(self) -> str:
        site_title = self.element(
            "div div p h1 h2", self.pick("{}", "<a>{}</a>").format(self.line(1, 3))
        )
        extras = self.some(
            (0.4, lambda: self._note(3, 14)), (0.5, self.menu), (0.2, self.form)
        )
        return self.region("header", site_title + extras)

    def footer(self, marked: bool = False) -> str:
        legal_notice = self.pick("{}", "<p>{}</p>").format(
            self.pick("&copy; ", "") + self.line(2, 25, "footer")
        )
        extras = self.some((0.4, lambda: self._links("menu", 3)), (0.2, self._note))
        return self.region("footer", extras + legal_notice, marked)

    def sidebar(self, marked: bool = False) -> str:
        def render_widget() -> str:
            content = self.pick(
                self._note, self.advert, self.form, lambda: self._links("related", 7)
            )()
            return self.pick("{}", "<div>{}</div>", "<section>{}</section>").format(
                self._label("related") + content
            )

        return self.region("sidebar", self.several(1, 3, render_widget), marked)

    def related(self, marked: bool = False) -> str:
        tag = self.pick("div", "li", "article")

        def render_teaser() -> str:
            return self.element(
                tag, f"<h3><a>{self.line(3, 9)}</a></h3>{self._note(6, 30)}"
            )

        content = (
            self.several(2, 4, render_teaser)
            if self.chance(0.4)
            else self._links("related", 10)
        )
        return self.region("related", self._label("related") + content, marked)

    def notice(self, marked: bool = False) -> str:
        message = self.pick("{} ", "<p>{}</p>").format(self.line(5, 45, "notice"))
        button = self.some(
            (0.5, lambda: self.element("a button", self.line(1, 2, "notice")))
        )
        return self.region("notice", message + button, marked)

    def advert(self, marked: bool = False) -> str:
        template = self.pick("{}", "{}", "<p>{}</p>", "<a>{}</a>", "{} <a>More</a>")
        content = template.format(self.line(1, self.pick(12, 12, 35), "advert"))
        label = self.some((0.3, lambda: self._label("advert")))
        return self.region("advert", label + content, marked and "<a>" not in content)

    def form(self, marked: bool = False) -> str:
        fields = self.several(
            0, 2, lambda: f"<label>{self.line(1, 4, 'form')}</label><input>"
        )
        button = self.element("button", self.line(1, 2, "form"))
        content = self._label("form") + self.some((0.4, self._note)) + fields + button
        return (
            self.element("form", content)
            if self.chance(0.5)
            else self.region("form", content, marked)
        )

    def sharing(self, marked: bool = False) -> str:
        return self.region("sharing", self._links("sharing", 2), marked)

    def comments(self, marked: bool = False) -> str:
        tag = self.pick(
            "div", "div", "li", "article" if "tags" in self.markings else "div"
        )
        class_name = (
            "comment" if "none" not in self.markings and self.chance(0.6) else ""
        )
        author_template = self.pick(*_AUTHORS)
        body_template = self.pick("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}")
        reply_link = self.pick("", "", " <a>Reply</a>")

        def render_comment() -> str:
            body = body_template.format(self.line(3, self.pick(20, 50, 110)))
            return self.element(
                tag,
                author_template.format(self.line(1, 4, "comments")) + body + reply_link,
                class_name,
            )

        render_entry = (
            render_comment
            if self.chance(0.75)
            else lambda: self.element("p", self.line(5, 70))
        )
        return self.region(
            "comments",
            self._label("comments") + self.several(1, 7, render_entry),
            marked,
        )

    def _links(self, region: str, max_words: int) -> str:
        item, container = self.pick(*_LINK_LISTS)
        return container.format(
            self.several(
                1, 7, lambda: item.format(f"<a>{self.line(1, max_words, region)}</a>")
            )
        )

    def _label(self, region: str) -> str:
        return self.some(
            (0.55, lambda: self.element("h2 h3 h3 h4 div", self.line(1, 4, region)))
        )

    def _note(self, min_words: int = 5, max_words: int = 60) -> str:
        return self.element("p p div", self.line(min_words, max_words))


class _PageComposer(_BoilerplateWriter):
    """Generates an article surrounded by boilerplate, recording the article's blocks in ``main_text``."""

    def __init__(self, words: Sequence[str], seed: int):
        super().__init__(words, seed)
        self.main_text: set[str] = set()
        self._paragraph = self.pick(*_PARAGRAPHS)
        self._headline = self.text(1, 12) if self.chance(0.85) else ""

    def page(self) -> str:
        title = self.pick(
            self._headline, f"{self._headline} | {self.text(1, 2)}", self.text(2, 5), ""
        )
        body = self._body()
        if self.chance(0.25):
            body = self.wrapper(body)
        elif self.chance(0.15):
            body = self.element("div div form", body, self._misnomer())
        return f"<html><head><title>{html.escape(title)}</title></head><body>{body}</body></html>"

    def _body(self) -> str:
        if self.chance(0.2):
            above = self.some((0.3, self.advert))
            below = self.some((0.3, self.related))
            return self.menu() + above + self._article() + below + self.footer()
        top = self.some(
            (0.3, self.notice),
            (0.5, self.header),
            (0.8, self.menu),
            (0.35, self.advert),
        )
        bottom = self.some((0.15, self.form), (0.15, self.advert)) + self.some(
            (0.9, self.footer), (0.15, self.notice)
        )
        article = (
            "" if "none" not in self.markings and self.chance(0.08) else self._article()
        )
        after = self.some(
            (0.2, self.sharing),
            (0.25, self.related),
            (0.15, self.advert),
            (0.5, self.comments),
        )
        if self.chance(0.3):
            article, after = (
                self.wrapper(
                    self.some((0.2, self.menu), (0.15, self.advert)) + article + after
                ),
                "",
            )
        columns = [
            self.some((0.25, self.sidebar)),
            article,
            self.some((0.35, self.sidebar)),
        ]
        if self.chance(0.12):
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row)
                for row in ([top], columns, [after], [bottom])
            )
            return self.element("table", "".join(f"<tr>{row}</tr>" for row in rows))
        middle = "".join(columns)
        return (
            top
            + (self.wrapper(middle) if self.chance(0.3) else middle)
            + after
            + bottom
        )

    def _article(self) -> str:
        heading = self._heading()
        passages = [
            self._passage() for _ in range(self.pick(1, 1, 2, 3, 4, 6, 9, 13, 25))
        ]
        if self._headline and self.chance(0.1):
            passages[0] = self._paragraph.format(html.escape(self._headline))
        if self.chance(0.15):
            # Text placed directly in its container and separated only by line breaks is a single block.
            passages = [self._prose(self.pick(60, 300, 900))]
        elif self.chance(0.12):
            passages = [
                self.element("section", "".join(passages[i : i + 3]))
                for i in range(0, len(passages), 3)
            ]
        elif self.has_classes and len(passages) > 1 and self.chance(0.35):
            midpoint = len(passages) // 2
            container = self.region("article", "{}")
            parts = heading + "".join(passages[:midpoint]), "".join(passages[midpoint:])
            return self.advert().join(map(container.format, parts))
        elif self._paragraph == "<p>{}</p>" and self.chance(0.1):
            return heading + "".join(passages)

        body = (
            self.wrapper("".join(passages)) if self.chance(0.25) else "".join(passages)
        )
        for render_boilerplate in (
            self.sharing,
            self.related,
            self.comments,
            self.footer,
        ):
            body += render_boilerplate(marked=True) if self.chance(0.07) else ""
        if self.chance(0.06):
            return self.element(
                "article div",
                heading + body,
                f"{self.name('article')} {self._misnomer()}",
            )
        return (
            heading + self.region("article", body)
            if self.chance(0.05)
            else self.region("article", heading + body)
        )

    def _misnomer(self) -> str:
        """Return a misleading class name, such as ``with-sidebar``, for an element that is not itself that region."""
        return f"with-{self.name(self.pick(*REGION_WORDS))}"

    def _heading(self) -> str:
        self.main_text.add(self._headline)
        heading = self.pick(*_HEADLINES).format(html.escape(self._headline))
        heading += self.some(
            (0.15, lambda: self.region("byline", self.line(2, 6), marked=True))
        )
        return (
            self.element("header div", heading, self.pick("", "post-header"))
            if self.chance(0.12)
            else heading
        )

    def _passage(self) -> str:
        """Render a paragraph, optionally with a subheading before it and other content or boilerplate after it."""
        subheading = self.some((0.18, lambda: self.element("h2 h2 h3", self._prose(8))))
        render_boilerplate = self.pick(
            *[self.advert] * 4, self.related, self.form, self.notice, self.sidebar
        )
        return (
            subheading
            + self._paragraph.format(self._prose())
            + self.some(
                (
                    0.07,
                    lambda: self.element(
                        "ul ol",
                        self.several(2, 6, lambda: f"<li>{self._prose(20)}</li>"),
                    ),
                ),
                (
                    0.04,
                    lambda: self.element(
                        "blockquote", self.pick("{}", "<p>{}</p>").format(self._prose())
                    ),
                ),
                (0.02, lambda: self.element("pre", self._prose())),
                (
                    0.02,
                    lambda: f"<figure><img><figcaption>{self._prose(15)}</figcaption></figure>",
                ),
                (
                    0.02,
                    lambda: self.element("table", self.several(1, 4, self._table_row)),
                ),
                (0.12, lambda: render_boilerplate(marked=True)),
                (0.01, lambda: self.region("hidden", self.line(3, 30), marked=True)),
            )
        )

    def _table_row(self) -> str:
        return f"<tr><td>{self._prose(4)}<td>{self._prose(9)}"

    def _prose(self, max_words: int = 0) -> str:
        """Generate and record a block of main text, occasionally adding inline markup."""
        text = self.text(1, max_words or self.pick(4, 20, 60, 60, 120, 200))
        self.main_text.add(text)
        words = html.escape(text).split(" ")
        if len(words) > 5 and self.chance(0.3):
            start = self.random.randrange(len(words))
            inline_span = slice(start, start + self.random.randint(1, len(words) // 3))
            words[inline_span] = [
                self.element("a a em code", " ".join(words[inline_span]))
            ]
        return (
            self.element("b", " ".join(words)) if self.chance(0.03) else " ".join(words)
        )
