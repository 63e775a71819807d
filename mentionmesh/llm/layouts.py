"""Generate synthetic labelled pages by rendering corpus text in random HTML layouts, avoiding manual labelling."""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape

from mentionmesh.llm.dom import ATTRIBUTE_TOKENS, LABEL_ATTRIBUTE

# The semantic HTML element for each page role that has one.
_LANDMARKS = {
    "content": "article",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_PARAGRAPH_FORMS = ["<p>{}</p>", "<p><b>{}</b></p>", "{}<br>", "<div>{}</div>"]


def generate_labelled_layouts(
    paragraphs: Sequence[str], num_pages: int, seed: int = 0
) -> list[str]:
    """Generate ``num_pages`` pages with labelled main content. Content and boilerplate use the same source text."""
    tokenized_paragraphs = [
        words for paragraph in paragraphs if (words := paragraph.split())
    ] or [["text"] * 40]
    return [
        _LayoutGenerator(tokenized_paragraphs, random.Random(f"{seed} {index}")).page()
        for index in range(num_pages)
    ]


class _LayoutGenerator:
    """Generate pages in one random site style, with sections identified by landmark elements, classes, or neither."""

    def __init__(self, tokenized_paragraphs: list[list[str]], rng: random.Random):
        self._prose, self._rng = tokenized_paragraphs, rng
        self._naming = rng.choice(
            ["landmarks", "landmarks", "classes", "classes", "none"]
        )
        self._paragraph_habit = rng.choices(
            [(16, 2, 1, 1), (1, 0, 8, 0), (0, 0, 0, 1)], [8, 1, 2]
        )[0]
        self._uses_tables = self._naming == "none" and rng.random() < 0.3

    def page(self) -> str:
        rng = self._rng
        main_html = (
            self._some(self._menu, self._advert, self._sidebar, chance=0.2)
            + self._article()
        )
        main_html += self._some(
            self._comments, self._sidebar, self._advert, self._form, chance=0.4
        )
        main_html += self._some(self._teasers, chance=0.15)
        if rng.random() < 0.5:
            main_html = (
                f"<main>{main_html}</main>"
                if self._naming == "landmarks"
                else self._box("content", main_html)
            )
        body = (
            self._some(self._notice, self._header, self._menu, self._advert, chance=0.6)
            + main_html
        )
        body += self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            body = f"<div>{body}</div>"
        return (
            f"<body><form>{body}</form></body>"
            if rng.random() < 0.04
            else f"<body>{body}</body>"
        )

    def _article(self) -> str:
        rng = self._rng
        fragments = [
            self._paragraph() for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 16]))
        ]
        content_builders = [
            self._subheading,
            self._list,
            self._table,
            self._quote,
            self._section,
        ]
        boilerplate_builders = [self._form, self._menu]
        if self._naming != "none":
            boilerplate_builders += [self._advert, self._sidebar, self._notice]
        for builder in content_builders + boilerplate_builders:
            if rng.random() < 0.2:
                fragments.insert(rng.randint(1, len(fragments)), builder())
        body = "".join(fragments)
        if rng.random() < 0.25:
            body = self._box(rng.choice(["content", ""]), body)
        level = rng.choice([1] * 9 + [2])
        title = (
            f"<h{level}>{self._words(1, 12)}</h{level}>" if rng.random() < 0.9 else ""
        )
        if self._naming != "none" and rng.random() < 0.2:
            title = (
                f"<header>{title}</header>"
                if self._naming == "landmarks"
                else self._box("header", title)
            )
        trailing_html = (
            self._some(self._footer, self._comments, chance=0.2)
            if self._naming != "none"
            else ""
        )
        return self._part("content", title + body + trailing_html, label="yes")

    def _paragraph(self) -> str:
        rng = self._rng
        text = (
            self._words(1, 6)
            if rng.random() < 0.15
            else escape(" ".join(rng.choice(self._prose)))
        )
        if rng.random() < 0.3:
            tag = rng.choice(["a", "a", "b", "em"])
            text += f" <{tag}>{self._words(1, 4)}</{tag}> {self._words(1, 20)}"
        return rng.choices(_PARAGRAPH_FORMS, self._paragraph_habit)[0].format(text)

    def _subheading(self) -> str:
        return f"<h2>{self._words(1, 8)}</h2>"

    def _section(self) -> str:
        return f"<section>{self._subheading()}{self._several(self._paragraph, 1, 3)}</section>"

    def _list(self) -> str:
        return (
            f"<ul>{self._several(lambda: f'<li>{self._words(1, 20)}</li>', 2, 4)}</ul>"
        )

    def _table(self) -> str:
        return f"<table>{self._several(lambda: f'<tr><td>{self._words(1, 3)}<td>{self._words(1, 9)}', 1, 3)}</table>"

    def _quote(self) -> str:
        return f"<blockquote>{self._paragraph()}</blockquote>"

    def _links(self, max_words: int) -> str:
        if self._rng.random() < 0.3:
            return self._several(lambda: f"<a>{self._words(1, max_words)}</a> | ", 1, 6)
        return f"<ul>{self._several(lambda: f'<li><a>{self._words(1, max_words)}</a></li>', 1, 6)}</ul>"

    def _blurb(self) -> str:
        text = self._words(1, self._rng.choice([8, 20, 80]))
        return self._rng.choice([text, f"<p>{text}</p>"])

    def _menu(self) -> str:
        return self._part("navigation", self._links(2))

    def _header(self) -> str:
        site_name = self._rng.choice(
            ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "{}"]
        ).format(self._words(1, 3))
        return self._part(
            "header", site_name + self._some(self._blurb, self._menu, chance=0.4)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._blurb() + self._some(lambda: self._links(2), chance=0.4)
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._rng.choice(["{}", "{}", "<a>{}</a>"]).format(self._blurb())
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb() + self._some(self._button, chance=0.6)
        )

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            self._some(
                self._subheading, self._blurb, lambda: self._links(9), chance=0.7
            ),
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            text = f"<h3><a>{self._words(2, 9)}</a></h3>{self._paragraph()}"
            return (
                f"<article>{text}</article>"
                if self._naming == "landmarks"
                else self._box("content", text)
            )

        return self._part(
            self._rng.choice(["sidebar", ""]), self._several(build_teaser, 1, 4)
        )

    def _button(self) -> str:
        return f"<button>{self._words(1, 2)}</button>"

    def _form(self) -> str:
        fields = f"{self._some(self._blurb, chance=0.6)}<label>{self._words(1, 4)}</label><input>{self._button()}"
        return f'<form {LABEL_ATTRIBUTE}="no">{fields}</form>'

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._some(
                lambda: f"<div><a>{self._words(1, 2)}</a> {self._words(1, 3)}</div>",
                chance=0.7,
            )
            text = author + self._several(self._paragraph, 1, 2)
            if self._naming == "landmarks" and self._rng.random() < 0.3:
                return f"<article>{text}</article>"
            return self._box(
                self._rng.choice(["comment", "comment", "content", ""]), text
            )

        return self._part(
            "comment",
            self._some(self._subheading, chance=0.6)
            + self._several(build_comment, 1, 4),
        )

    def _part(self, role: str, content: str, label: str = "no") -> str:
        label_attr = f'{LABEL_ATTRIBUTE}="{label}"'
        if (
            self._naming == "landmarks"
            and role in _LANDMARKS
            and self._rng.random() < 0.9
        ):
            return f"<{_LANDMARKS[role]} {label_attr}>{content}</{_LANDMARKS[role]}>"
        if self._uses_tables:
            return f"<table><tr><td {label_attr}>{content}</td></tr></table>"
        return self._box(role, content, label_attr)

    def _box(self, role: str, content: str, label_attr: str = "") -> str:
        css_class = (
            self._rng.choice(ATTRIBUTE_TOKENS[role].split())
            if role and self._naming != "none"
            else ""
        )
        return f'<div class="{css_class}" {label_attr}>{content}</div>'

    def _words(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._rng.choices(
                    self._rng.choice(self._prose),
                    k=self._rng.randint(min_words, max_words),
                )
            )
        )

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _some(self, *builders, chance: float) -> str:
        return "".join(builder() for builder in builders if self._rng.random() < chance)
