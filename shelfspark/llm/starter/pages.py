"""Synthetic web pages in varied layouts, each labelled with its main article text."""

import re
from random import Random

from shelfspark.llm.dom import TOPIC_WORDS
from shelfspark.llm.starter import prose

SCHEMA = "html string, main_text string"

# Maps each page section to its semantic HTML tag and commonly used class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "header": ("header", "header site-header masthead topbar"),
    "footer": ("footer", "footer page-footer colophon"),
    "sidebar": ("aside", "sidebar widget related-posts trending"),
    "notice": ("div", "cookie-notice consent alert modal-content"),
    "advert": ("div", "ad ads advert sponsored-content promo"),
    "form": ("form", "newsletter signup search"),
    "share": ("div", "share social tags"),
    "comments": ("section", "comments discussion responses"),
    "comment": ("article", "comment comment-body reply item"),
    "main": ("main", "main content"),
    "article": ("article", "article post entry story"),
    "body": ("div", "post-body entry-content article-text"),
}


def generate_labelled_pages(count: int = 800, seed: int = 1) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, a fifth of them without an article container.

    Sections are identified by semantic tags, class names, a mix of both, or neither.
    """
    random, bare_count = Random(seed), count // 5
    return [
        generator_cls(random).labelled()
        for generator_cls in [_PageGenerator] * (count - bare_count)
        + [_BarePageGenerator] * bare_count
    ]


class _PageGenerator:
    def __init__(self, random: Random):
        self._random = random
        self._naming = random.choice(["tags", "classes", "mixed", "none"])
        self._generated_names = self._chance(0.5)
        self._article_blocks = []

    def labelled(self) -> tuple[str, str]:
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        columns = (
            self._some(0.2, self._menu, self._sidebar, self._advert),
            self._article() if self._naming == "none" or self._chance(0.95) else "",
            self._some(0.35, self._share, self._comments, self._sidebar, self._form),
        )
        bottom = self._some(0.2, self._sidebar, self._advert, self._notice)
        bottom += self._some(0.9, self._footer)
        if self._chance(0.12):
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row)
                for row in ([top], columns, [bottom])
            )
            body = f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        else:
            middle = "".join(columns)
            body = (
                top
                + (self._part("main", middle) if self._chance(0.5) else middle)
                + bottom
            )
        for _ in range(self._random.choice([0, 0, 1, 2])):
            tag = self._random.choice(["div"] * 6 + ["form"])
            class_name = self._random.choice(
                ["page", "wrap", "row", "sidebar-left", "site-content"]
            )
            body = f'<{tag} class="{class_name}">{body}</{tag}>'
        page = f"<html><head><title>{self._title()}</title></head><body>{body}</body></html>"
        return page, "\n".join(self._article_blocks)

    def _article(self) -> str:
        heading = self._kept("h1", self._title()) if self._chance(0.85) else ""
        if heading and self._chance(0.3):
            heading += self._kept("p", self._title()) if self._chance(0.5) else ""
            tag = "header" if self._naming in ("tags", "mixed") else "div"
            heading = f"<{tag}>{heading}</{tag}>"
        tag = self._random.choice(["p"] * 5 + ["div"])
        if self._chance(0.3):
            container = self._random.choice(["section", 'div class="part"'])
            body = self._flow(tag) if self._chance(0.5) else ""
            body += self._repeat(1, 4, lambda: self._section(container, tag))
        else:
            body = self._flow(tag)
        if self._chance(0.35):
            body = self._part("body", body)
        boilerplate = self._some(0.15, self._share)
        if self._naming != "none":
            boilerplate += self._some(0.15, self._footer, self._comments)
        return self._part("article", heading + body + boilerplate)

    def _section(self, container: str, tag: str) -> str:
        """Generate an article section whose id may resemble that of a boilerplate element."""
        topic = self._random.choice([*sorted(TOPIC_WORDS), *["about"] * 10])
        content = self._kept("h2", self._title()) + self._flow(tag)
        return f'<{container} id="{topic}-{prose.word(self._random)}">{content}</{container.split()[0]}>'

    def _flow(self, tag: str) -> str:
        """Generate paragraphs interleaved with lists, tables, quotes and boilerplate."""
        boilerplate_builders = [self._share, self._form]
        if self._naming != "none":
            boilerplate_builders += (
                self._advert,
                self._inline_advert,
                self._sidebar,
                self._notice,
            )
        blocks = []
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 14])):
            blocks.append(self._kept(tag, self._paragraph()))
            blocks.append(self._some(0.05, self._linked_paragraph))
            blocks.append(
                self._some(0.05, self._subheading, self._list, self._table, self._quote)
            )
            blocks.append(self._some(0.025, *boilerplate_builders))
        return "".join(blocks)

    def _paragraph(self) -> str:
        if self._chance(0.15):
            return prose.phrase(self._random, 1, 2).capitalize() + "!"
        text = prose.generate_sentences(
            self._random, 1, self._random.choice([1, 3, 6, 12])
        )
        if self._chance(0.05):
            text += self._random.choice(
                [" All rights reserved.", " No comment.", " Bake cookies."]
            )
        if self._chance(0.08):
            text += self._inline_advert() + self._some(
                0.6, lambda: f" {self._title()}."
            )
        return (
            f"{text} {self._link()} <b>{self._title()}</b>"
            if self._chance(0.2)
            else text
        )

    def _linked_paragraph(self) -> str:
        return self._kept(
            "p", f'<a href="/">{prose.generate_sentences(self._random, 1, 1)}</a>'
        )

    def _inline_advert(self) -> str:
        class_name = self._random.choice(_PAGE_SECTIONS["advert"][1].split())
        return f'<ins class="{class_name}">{self._random.choice([self._title, self._link])()}</ins>'

    def _subheading(self) -> str:
        return self._kept(
            self._random.choice(["h2", "h3", "pre", "figcaption"]), self._title()
        )

    def _list(self) -> str:
        return f"<ul>{self._repeat(2, 6, lambda: self._kept('li', self._title()))}</ul>"

    def _table(self) -> str:
        def build_row() -> str:
            return f"<tr>{self._repeat(2, 3, lambda: self._kept('td', self._title()))}</tr>"

        return f"<table>{self._repeat(1, 3, build_row)}</table>"

    def _quote(self) -> str:
        return f"<blockquote>{self._kept('p', self._paragraph())}</blockquote>"

    def _kept(self, tag: str, content: str) -> str:
        self._article_blocks.append(re.sub("<ins.*?</ins>|<[^>]*>", "", content))
        return f"<{tag}>{content}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = self._random.choice([self._link(), self._title()])
        tag = self._random.choice(["h1", "div", "p"])
        extras = self._some(0.4, self._blurb, self._menu, self._form)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _footer(self) -> str:
        copyright_notice = self._small_print("&copy; 2020", "All rights reserved.")
        return self._part(
            "footer", self._some(0.4, self._links, self._blurb) + copyright_notice
        )

    def _sidebar(self) -> str:
        content = self._repeat(
            1, 3, lambda: self._random.choice([self._links, self._blurb])()
        )
        return self._part("sidebar", f"<h3>{self._title()}</h3>{content}")

    def _notice(self) -> str:
        button = "<button>OK</button>" if self._chance(0.5) else ""
        return self._part("notice", self._small_print("We use cookies.") + button)

    def _advert(self) -> str:
        text = self._small_print("Advertisement", "Sponsored:")
        return self._part("advert", text + self._some(0.4, self._link))

    def _form(self) -> str:
        fields = f"<label>{self._title()}</label><input name=q><button>Go</button>"
        return self._part("form", self._some(0.5, self._blurb) + fields)

    def _share(self) -> str:
        return self._part("share", self._links())

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._random.choice([self._link(), self._title()])
            content = f"<div>{author}</div>" * self._chance(0.8) + self._repeat(
                1, 2, self._blurb
            )
            return self._part("comment", content)

        heading = "<h3>Comments</h3>" * self._chance(0.6)
        return self._part("comments", heading + self._repeat(1, 7, build_comment))

    def _small_print(self, *prefixes: str) -> str:
        text = f"{self._random.choice(['', *prefixes])} {prose.generate_sentences(self._random, 1, 3)}"
        return self._random.choice([text, f"<p>{text}</p>"])

    def _blurb(self) -> str:
        return f"<p>{prose.generate_sentences(self._random, 1, self._random.choice([2, 6]))}</p>"

    def _links(self) -> str:
        if self._chance(0.3):
            return f"<div>{self._repeat(2, 6, lambda: self._link() + ' | ')}</div>"
        return f"<ul>{self._repeat(2, 6, lambda: f'<li>{self._link()}</li>')}</ul>"

    def _link(self) -> str:
        return f'<a href="/">{prose.phrase(self._random, 1, 4)}</a>'

    def _title(self) -> str:
        return f"{prose.word(self._random).capitalize()} {prose.phrase(self._random, 0, 7)}".strip()

    def _part(self, section: str, content: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        name = self._random.choice(class_names.split())
        if self._naming == "none":
            tag = "form" if tag == "form" else "div"
            name = f"x{self._random.randrange(999)}" if self._generated_names else ""
        elif self._naming == "classes" or self._naming == "mixed" and self._chance(0.5):
            tag = "div"
        elif tag not in ("div", "section"):
            name = ""
        attribute = "id" if self._chance(0.3) else "class"
        return f'<{tag} {attribute}="{name}">{content}</{tag}>'

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _repeat(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )


class _BarePageGenerator(_PageGenerator):
    """Generates a page with the article directly in a table cell or the body, with no container."""

    def labelled(self) -> tuple[str, str]:
        self._naming = "none"
        article = self._kept(
            self._random.choice(["h1", "h2"]), self._title()
        ) + self._flow("p")
        menu = self._repeat(2, 6, lambda: self._link() + "<br>")
        layouts = (
            f"<table><tr><td>{menu}<td>{article}</table>",
            f"<div>{menu}</div>{article}",
        )
        body = self._random.choice([*layouts, article]) + self._some(0.5, self._footer)
        return f"<html><body>{body}</body></html>", "\n".join(self._article_blocks)
