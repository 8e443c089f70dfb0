"""Generate labelled synthetic training pages by placing corpus text in typical article layouts.

Crawled data covers a limited set of layouts, and only pages with descriptive markup can be labelled. Synthetic pages
fill the gap with sidebars, notices, forms and comment threads that use semantic tags, class names or neither.
"""

import html
import random
from collections.abc import Callable, Sequence

# Maps each page component to its semantic tag (if any), followed by its common class names.
_PARTS = {
    "article": (
        "article",
        "post",
        "entry-content",
        "article-body",
        "story",
        "content",
        "main",
    ),
    "region": ("main", "main", "content", "page", "container", "wrapper"),
    "header": ("header", "header", "masthead", "topbar"),
    "menu": ("nav", "menu", "navbar", "breadcrumb", "pagination"),
    "sidebar": ("aside", "sidebar", "widget", "related"),
    "footer": ("footer", "footer", "site-footer", "copyright"),
    "form": ("form", "newsletter", "search", "login"),
    "notice": (None, "cookie-banner", "notice", "consent", "popup"),
    "advert": (None, "ad", "advert", "promo", "sponsored"),
    "share": (None, "share", "social", "related"),
    "comments": (None, "comments", "comment-list", "replies"),
}
# Wrappers that make a whole page look like boilerplate.
_MISLEADING_WRAPPERS = (
    '<div class="sidebar-left">{}</div>',
    '<div class="menu-open">{}</div>',
    "<form>{}</form>",
)
# Common boilerplate phrases for each page component.
_PHRASES = {
    "menu": (
        "Home",
        "News",
        "About us",
        "Contact",
        "Log in",
        "Privacy policy",
        "Terms of use",
        "Next page",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "Popular posts",
        "You may also like",
        "Categories",
        "Archive",
    ),
    "footer": (
        "2024 All rights reserved.",
        "Copyright 2019. All rights reserved.",
        "Powered by our publisher",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Your email address",
        "Sign up",
        "Search",
        "Leave a comment",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "This site uses cookies. By continuing you accept them.",
    ),
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save",
        "Special offer, click here",
    ),
    "share": ("Share", "Share this article", "Tweet", "Print", "Read more"),
    "comments": (
        "Comments",
        "3 comments",
        "Reader comments",
        "Responses",
        "Join the discussion",
    ),
}


class LabelledPage:
    """A randomly generated page with its ``html`` and block ``labels``: 1 for article content, 0 for boilerplate."""

    def __init__(self, corpus: Sequence[str], rng: random.Random):
        self._prose, self._draw = corpus, rng
        self._styles = rng.choice(
            ["tag", "class", "tag class", "tag class plain", "plain", "plain"]
        ).split()
        self.labels: list[float] = []
        title = self._words(3, 12)
        top_html = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.55
        )
        columns = [self._some(self._sidebar, chance=0.25)]
        article = self._some(lambda: self._article(title), chance=0.95)
        columns += [
            article + self._some(self._share, self._comments, self._form, chance=0.4)
        ]
        columns += [self._some(self._sidebar, self._advert, chance=0.4)]
        if rng.random() < 0.2:
            last_row = self._some(
                lambda: "<tr>" + self._leaf("td", self._small_print()), chance=0.6
            )
            main_html = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}{last_row}</table>"
        else:
            main_html = (
                self._part("region", "".join(columns))
                if rng.random() < 0.4
                else "".join(columns)
            )
        if article and rng.random() < 0.08:
            main_html = rng.choice(_MISLEADING_WRAPPERS).format(main_html)
        body = (
            top_html
            + main_html
            + self._some(self._footer, chance=0.7 if article else 1)
        )
        body += self._some(self._notice, chance=0.2)
        self.html = (
            f"<title>{title if rng.random() < 0.6 else ''}</title>"
            + "<div>" * rng.randrange(3)
            + body
        )

    def _article(self, title: str) -> str:
        rng = self._draw
        tag = rng.choice(["p", "p", "p", "p", "div", "br"])
        body = (
            self._leaf(rng.choice(["h1", "h1", "h2"]), title, 1)
            if rng.random() < 0.85
            else ""
        )
        style = rng.choice(self._styles)
        if style == "tag" and rng.random() < 0.3:
            body = f"<header>{body}{self._some(lambda: self._leaf('p', self._words(2, 6)), chance=0.5)}</header>"
        widgets = [
            self._advert,
            self._share,
            self._sidebar,
            self._form,
            self._notice,
        ] * ("plain" not in self._styles)
        text = ""
        for _ in range(rng.choice([1, 1, 2, 3, 4, 6, 9, 14, 24])):
            text += self._leaf(
                tag, self._some(self._inline_advert, chance=0.01) + self._paragraph(), 1
            )
            text += self._some(self._structure, chance=0.12) + self._some(
                self._table, self._section, chance=0.03
            )
            text += self._some(self._inline_advert, *widgets, chance=0.02)
        body += f"<div>{text}</div>" if rng.random() < 0.3 else text
        body += self._some(self._comments, self._footer, chance=0.15 * bool(widgets))
        return self._part("article", body, style)

    def _structure(self) -> str:
        """Generate a structural article element, such as a subheading, list, quotation or table."""
        outer_tag, inner_tag, max_items = self._draw.choice(
            [
                ("section", "h2", 1),
                ("", "h2", 1),
                ("", "h3", 1),
                ("", "pre", 1),
                ("blockquote", "p", 2),
            ]
            + [
                ("ul", "li", 5),
                ("ol", "li", 5),
                ("table", "td", 6),
                ("dl", "dd", 3),
                ("figure", "figcaption", 1),
            ]
        )
        items = self._repeat(
            max_items, lambda: self._leaf(inner_tag, self._words(1, 14), 1)
        )
        return (
            f"<{outer_tag}>{'<tr>' * (inner_tag == 'td')}{items}</{outer_tag}>"
            if outer_tag
            else items
        )

    def _table(self) -> str:
        """Generate a table of short text and numeric cells, with an optional caption and header row."""
        rng = self._draw
        num_columns = self._draw.randint(2, 4)

        def build_cell(tag: str) -> str:
            number = rng.choice(["{}", "{}.5", "{}%", "${}"]).format(
                rng.randrange(10 ** rng.randint(1, 4))
            )
            return self._leaf(
                tag,
                self._words(1, 2) if tag == "th" or rng.random() < 0.4 else number,
                1,
            )

        def build_row(tag: str = "td") -> str:
            return f"<tr>{''.join(build_cell(tag) for _ in range(num_columns))}</tr>"

        caption = self._some(
            lambda: self._leaf("caption", self._words(2, 8), 1), chance=0.3
        )
        return f"<table>{caption}{self._some(lambda: build_row('th'), chance=0.7)}{self._repeat(4, build_row)}</table>"

    def _section(self) -> str:
        """Generate an article section whose id misleadingly contains a boilerplate keyword."""
        keyword = self._draw.choice(self._draw.choice(list(_PARTS.values())[2:])[1:])
        heading = self._some(lambda: self._leaf("h2", self._words(1, 6), 1), chance=0.6)
        paragraphs = self._repeat(3, lambda: self._leaf("p", self._paragraph(), 1))
        container_tag = self._draw.choice(["section", "section", "div"])
        return f'<{container_tag} id="{keyword}-{self._noise()}">{heading}{paragraphs}</{container_tag}>'

    def _inline_advert(self) -> str:
        self.labels.append(0)
        class_name = self._draw.choice(["adsbygoogle", *_PARTS["advert"][1:]])
        return f'<span class="{class_name}">{self._maybe_link(self._phrase("advert", 25))}</span>'

    def _header(self) -> str:
        site_name = self._leaf(
            self._draw.choice(["div", "h1", "p"]), self._maybe_link(self._words(1, 6))
        )
        return self._part(
            "header", site_name + self._some(self._menu, self._form, chance=0.35)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _sidebar(self) -> str:
        heading = self._some(
            lambda: self._leaf("h3", self._phrase("sidebar", 3)), chance=0.6
        )
        teasers = self._some(lambda: self._repeat(3, self._teaser), chance=0.4)
        return self._part("sidebar", heading + (teasers or self._links("sidebar", 9)))

    def _teaser(self) -> str:
        tag = self._draw.choice(["div", "div", "article"])
        link = self._some(
            lambda: self._leaf("h4", f"<a>{self._words(2, 8)}</a>"), chance=0.6
        )
        return f"<{tag}>{link}{self._leaf('p', self._words(6, 50))}</{tag}>"

    def _footer(self) -> str:
        links = self._some(lambda: self._links("menu", 2), chance=0.4)
        return self._part(
            "footer",
            links + self._leaf(self._draw.choice(["p", "br"]), self._small_print()),
        )

    def _small_print(self) -> str:
        return self._draw.choice(["", "© "]) + self._phrase("footer", 20)

    def _form(self) -> str:
        fields = self._repeat(
            2,
            lambda: self._leaf(
                self._draw.choice(["p", "br"]), self._phrase("form", 10)
            ),
        )
        return self._part(
            "form", fields + self._leaf("button", self._phrase("form", 2))
        )

    def _notice(self) -> str:
        text = self._leaf(self._draw.choice(["p", "br"]), self._phrase("notice", 30))
        return self._part(
            "notice",
            text + self._some(lambda: self._leaf("button", "Accept"), chance=0.5),
        )

    def _advert(self) -> str:
        text = self._maybe_link(self._phrase("advert", 25))
        return self._part("advert", self._leaf(self._draw.choice(["p", "br"]), text))

    def _share(self) -> str:
        return self._part("share", self._links("share", 5))

    def _comments(self) -> str:
        tag = self._draw.choice(["div", "div", "li", "article"])
        has_reply_link = self._draw.random() < 0.4
        author_tag = self._draw.choice(["div", "br", None])
        author_suffix = self._draw.choice(["", " says:"])

        def build_comment() -> str:
            author = (
                self._leaf(
                    author_tag, self._maybe_link(self._words(1, 2)) + author_suffix
                )
                if author_tag
                else ""
            )
            text = self._leaf("p", self._words(3, 90))
            return f"<{tag}>{author}{text}{self._leaf('div', '<a>Reply</a>') if has_reply_link else ''}</{tag}>"

        heading = self._some(
            lambda: self._leaf("h3", self._phrase("comments", 2)), chance=0.6
        )
        return self._part("comments", heading + self._repeat(6, build_comment))

    def _links(self, component: str, max_words: int) -> str:
        links = [
            f"<a>{self._phrase(component, max_words)}</a>"
            for _ in range(self._draw.randint(1, 6))
        ]
        if self._draw.random() < 0.3:
            return self._leaf("br", " | ".join(links))
        return f"<ul>{''.join(self._leaf('li', link) for link in links)}</ul>"

    def _part(self, component: str, content: str, style: str | None = None) -> str:
        tag, *classes = _PARTS[component]
        style = style or self._draw.choice(self._styles)
        noise = self._draw.choice(["", self._noise()])
        if style == "tag" and tag:
            return f'<{tag} class="{noise}">{content}</{tag}>'
        container_tag = self._draw.choice(["div", "div", "div", "section"])
        separator = "-" if self._draw.random() < 0.2 else " "
        class_name = "" if style == "plain" else self._draw.choice(classes)
        return f'<{container_tag} class="{class_name}{separator}{noise}">{content}</{container_tag}>'

    def _noise(self) -> str:
        return "".join(self._draw.choices("bcdfghjklmpqrstvwxz", k=4))

    def _leaf(self, tag: str, text: str, label: float = 0) -> str:
        self.labels.append(label)
        return f"<br>{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(
            builder() for builder in builders if self._draw.random() < chance
        )

    def _repeat(self, max_repeats: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._draw.randint(1, max_repeats)))

    def _paragraph(self) -> str:
        text = html.escape(self._draw.choice(self._prose))
        return (
            f"{text} <a>{self._words(1, 4)}</a> {self._words(5, 30)}"
            if self._draw.random() < 0.15
            else text
        )

    def _phrase(self, component: str, max_words: int) -> str:
        return (
            self._draw.choice(_PHRASES[component])
            if self._draw.random() < 0.5
            else self._words(1, max_words)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._draw.randint(min_words, max_words)
        return html.escape(
            " ".join(self._draw.choice(self._prose).split(" ", count)[:count])
        )

    def _maybe_link(self, text: str) -> str:
        return f"<a>{text}</a>" if self._draw.random() < 0.5 else text
