"""Build labelled training pages without manual annotation.

Pages that mark their article with semantic tags are labelled from that markup. To cover pages that do not, corpus lines
are also inserted into synthetic layouts whose sections are identified by tags, by class names only, or not at all.
"""

import random
import string
from collections.abc import Callable, Sequence
from html import escape

from partledger.llm.pages.blocks import Block, parse_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Page sections, with their semantic tags and commonly used class names.
ARTICLE_NAMES = "article post entry story content main entry-content post-body article-text main-content".split()
BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toc tags".split(),
    ),
    "header": ("header", "header masthead topbar branding logo".split()),
    "footer": ("footer", "footer copyright colophon legal contentinfo".split()),
    "sidebar": (
        "aside",
        "sidebar aside widget related recommended popular trending teaser complementary".split(),
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice banner alert popup modal".split(),
    ),
    "advert": ("div", "ad ads advert advertisement sponsor sponsored promo".split()),
    "form": ("form", "newsletter subscribe signup search login".split()),
    "sharing": ("div", "share sharing social".split()),
    "comments": (
        "section",
        "comments comment discussion replies responses reviews".split(),
    ),
}
# Typical boilerplate phrases by section.
_PHRASES = {
    "footer": (
        "© 2024 All rights reserved.",
        "Privacy policy and terms of use",
        "Impressum",
        "Powered by",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save"),
    "form": ("Subscribe to our newsletter", "Sign up", "Search", "Your email address"),
    "sidebar": ("Related articles", "Most read", "About the author", "Read more"),
    "comments": ("Comments", "Leave a reply", "3 responses", "Discussion"),
}
_WRAPPER_NAMES = "wrapper container page row col inner layout site box has-sidebar content main text body".split()
_ARTICLE_FEATURES = frozenset({"article", "main"})
_BOILERPLATE_FEATURES = frozenset(
    {"nav", "header", "footer", "aside", "dialog", "form", "button"}
    | {f".{name}" for _, names in BOILERPLATE_SECTIONS.values() for name in names}
)
# Private-use character that marks the main content of a synthetic page. It is stripped after parsing.
_MAIN_CONTENT_MARKER = "\ue000"


def labels_from_markup(blocks: list[Block]) -> list[bool]:
    """Label each block as main content if it is inside an article and outside any boilerplate section."""

    def is_main_content(block: Block) -> bool:
        path = block.container.path
        boilerplate_hints = path & _BOILERPLATE_FEATURES
        is_title = block.container.tag == "h1" and boilerplate_hints <= {
            "header",
            ".header",
        }
        return bool(path & _ARTICLE_FEATURES) and (is_title or not boilerplate_hints)

    return [is_main_content(block) for block in blocks]


def generate_synthetic_page(lines: Sequence[str], seed: int) -> LabelledPage:
    """Generate a labelled page with a random layout, using text from ``lines`` or random words if it is empty."""
    blocks = parse_blocks(_PageGenerator(lines, seed).page())
    labels = [_MAIN_CONTENT_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_MAIN_CONTENT_MARKER, "")
    return blocks, labels


class _PageGenerator:
    def __init__(self, lines: Sequence[str], seed: int) -> None:
        self._lines = lines
        self._chance = random.Random(seed)
        self._tagged, self._named = self._chance.choice(
            [(1, 0.3), (0.8, 0.9), (0.4, 0.9), (0, 1), (0, 0.7), (0, 0)]
        )

    def page(self) -> str:
        middle = [self._article() + self._some(0.45, self._comments)]
        for _ in range(self._chance.choice([0, 0, 1, 1, 2])):
            middle.insert(
                self._chance.choice([0, len(middle), len(middle)]), self._sidebar()
            )
        top = self._some(0.7, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        bottom = self._some(0.2, self._advert, self._form, self._menu) + self._some(
            0.85, self._footer
        )
        body = (
            f"<main>{''.join(middle)}</main>"
            if self._happens(0.3 * self._tagged)
            else "".join(middle)
        )
        return self._wrapped(top + self._wrapped(body) + bottom) + self._some(
            0.15, self._notice
        )

    def _article(self) -> str:
        tag = self._chance.choice(["p"] * 6 + ["div"])
        blocks = [self._paragraph(tag)]
        for _ in range(self._chance.choice([0, 1, 2, 3, 5, 8, 14])):
            boilerplate = self._some(0.04, self._advert, self._sharing) + self._some(
                0.015, self._sidebar, self._form
            )
            blocks.append(
                boilerplate
                + (self._structure() if self._happens(0.25) else "")
                + self._paragraph(tag)
            )
        heading = self._chance.choice(["h1", "h1", "h1", "h2"])
        title = (
            f"<{heading}>{_MAIN_CONTENT_MARKER}{self._words(12)}</{heading}>"
            if self._happens(0.85)
            else ""
        )
        title = (
            f"<header>{title}</header>" if self._happens(0.15 * self._tagged) else title
        )
        footer = self._some(
            0.12, self._sharing, self._menu, self._footer, self._comments
        )
        return self._element(
            "article", ARTICLE_NAMES, title + self._wrapped("".join(blocks)) + footer
        )

    def _paragraph(self, tag: str) -> str:
        link = f" {self._link(4)} {self._words(20)}" if self._happens(0.2) else ""
        return f"<{tag}>{_MAIN_CONTENT_MARKER}{self._words(150)}{link}</{tag}>"

    def _structure(self) -> str:
        def make_items(tag: str, max_words: int) -> str:
            return self._several(
                4,
                lambda: f"<{tag}>{_MAIN_CONTENT_MARKER}{self._words(max_words)}</{tag}>",
            )

        builders = {
            **dict.fromkeys(
                ("h2", "h3", "h4", "pre"), lambda: _MAIN_CONTENT_MARKER + self._words(8)
            ),
            **dict.fromkeys(
                ("ul", "ol"), lambda: make_items("li", self._chance.choice([4, 20]))
            ),
            "dl": lambda: make_items("dt", 3) + make_items("dd", 20),
            "table": lambda: f"<tr>{make_items('th', 2)}</tr><tbody><tr>{make_items('td', 4)}</tr></tbody>",
            "figure": lambda: f"<figcaption>{_MAIN_CONTENT_MARKER}{self._words(12)}</figcaption>",
            "blockquote": lambda: self._chance.choice(
                [make_items("p", 40), _MAIN_CONTENT_MARKER + self._words(40)]
            ),
        }
        tag = self._chance.choice(["h2", "ul", *builders])
        return f"<{tag}>{builders[tag]()}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sharing(self) -> str:
        return self._part("sharing", self._links(1))

    def _header(self) -> str:
        tag = self._chance.choice(["h1", "div", "div", "p"])
        tagline = f"<p>{self._words(12)}</p>" if self._happens(0.4) else ""
        site_name = self._chance.choice([self._link, self._words])(3)
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some(0.4, self._menu)}",
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.4, lambda: self._links(2)) + self._remark("footer")
        )

    def _sidebar(self) -> str:
        def make_teasers() -> str:
            return self._several(
                3,
                lambda: self._item(f"<h4>{self._link(8)}</h4><p>{self._words(30)}</p>"),
            )

        builder = self._chance.choice(
            [lambda: self._links(8), make_teasers, lambda: f"<p>{self._words(80)}</p>"]
        )
        return self._part("sidebar", self._heading("sidebar") + builder())

    def _notice(self) -> str:
        return self._part(
            "notice", self._remark("notice") + self._some(0.6, self._button)
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._remark("advert") + self._some(0.3, lambda: self._link(5))
        )

    def _form(self) -> str:
        return self._part(
            "form",
            f"{self._remark('form')}<label>{self._words(3)}</label><input>{self._button()}",
        )

    def _comments(self) -> str:
        tag = self._chance.choice(["div", "span", "h4", "cite", "b", ""])
        reply = self._some(0.4, lambda: self._link(1))

        def make_comment() -> str:
            author = f"<{tag}>{self._words(2)}</{tag}>" if tag else ""
            return self._item(f"{author}<p>{self._words(100)}</p>{reply}")

        return self._part(
            "comments", self._heading("comments") + self._several(4, make_comment)
        )

    def _links(self, max_words: int) -> str:
        if self._happens(0.35):
            return self._several(6, lambda: self._link(max_words) + " ")
        return (
            f"<ul>{self._several(6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _remark(self, section: str) -> str:
        phrase = self._chance.choice(_PHRASES[section])
        text = self._chance.choice(
            [phrase, self._words(40), self._words(40), f"{phrase} {self._words(20)}"]
        )
        return f"<p>{text}</p>" if self._happens(0.5) else text

    def _heading(self, section: str) -> str:
        tag = self._chance.choice(["h2", "h3"])
        text = self._chance.choice([*_PHRASES[section], *[self._words(3)] * 3])
        return f"<{tag}>{text}</{tag}>" if self._happens(0.6) else ""

    def _item(self, content: str) -> str:
        tag = self._chance.choice(
            ["div", "div", "li", "article" if self._tagged else "div"]
        )
        return f"<{tag}>{content}</{tag}>"

    def _button(self) -> str:
        return f"<button>{self._words(2)}</button>"

    def _link(self, max_words: int) -> str:
        return f"<a href='/'>{self._words(max_words)}</a>"

    def _words(self, max_words: int) -> str:
        words = (
            self._chance.choice(self._lines).replace(_MAIN_CONTENT_MARKER, "").split()
            if self._lines
            else []
        )
        words = words or [self._nonsense() for _ in range(self._chance.randint(1, 60))]
        return escape(
            " ".join(words[: self._chance.randint(-(-max_words // 3), max_words)])
        )

    def _nonsense(self) -> str:
        return "".join(
            self._chance.choices(string.ascii_lowercase, k=self._chance.randint(2, 8))
        )

    def _part(self, section: str, content: str) -> str:
        return self._element(*BOILERPLATE_SECTIONS[section], self._wrapped(content))

    def _element(self, semantic_tag: str, class_names: list[str], content: str) -> str:
        tag = semantic_tag if self._happens(self._tagged) else "div"
        has_class = (
            self._happens(self._named) or self._tagged and tag in ("div", "section")
        )
        return f"<{tag} class='{self._chance.choice(class_names) if has_class else ''}'>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        while self._happens(0.25):
            tag = self._chance.choice(["div"] * 6 + ["section"])
            class_name = (
                self._chance.choice(_WRAPPER_NAMES)
                if self._happens(self._named)
                else ""
            )
            content = f"<{tag} class='{class_name}'>{content}</{tag}>"
        return (
            f"<table><tr><td>{content}</td></tr></table>"
            if self._happens(0.03)
            else content
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in self._chance.sample(builders, len(builders))
            if self._happens(probability)
        )

    def _several(self, max_count: int, build: Callable[[], str]) -> str:
        return "".join(build() for _ in range(self._chance.randint(1, max_count)))

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
