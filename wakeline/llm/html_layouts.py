"""Synthetic training data for the block classifier: corpus text in random page layouts with labelled main content.

Real pages only provide labels when they mark up their article explicitly, and those pages need a model least.
These layouts cover the remaining cases: sections identified only by class names, or by structure alone.
"""

import html
import random
from collections.abc import Sequence

from wakeline.llm.html_leaves import get_role_class_names

# (HTML fragment, is main content) pairs.
Parts = list[tuple[str, bool]]

_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
}
_TAGS |= {"sidebar": "aside", "form": "form"}


class Layout:
    """Generator for one random page. All page text is sampled from the running text in ``words``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._uses_tags, self._uses_names = self._random.choice(
            [(0.95, 0.9), (0.5, 0.8), (0, 0.95), (0, 0), (0, 0.3)]
        )
        self._has_classes = self._chance(0.75)

    def page(self) -> Parts:
        """Generate the page's labelled HTML fragments in document order."""
        content = self._some(self._menu, self._advert, share=0.15) + self._article()
        content += self._some(
            self._comments,
            self._comments,
            self._sidebar,
            self._advert,
            self._form,
            share=0.25,
        )
        if self._chance(0.5):
            content = self._wrap("main", content)
        content = (
            self._some(self._sidebar, share=0.25)
            + content
            + self._some(self._comments, self._sidebar, share=0.3)
        )
        if self._chance(0.3):
            content = self._wrap(self._random.choice(["main", None]), content)
        top = self._some(
            self._notice, self._header, self._menu, self._advert, share=0.55
        )
        body = (
            top
            + content
            + self._some(self._advert, self._form, self._notice, share=0.15)
        )
        body += self._some(self._footer, share=0.9)
        if self._chance(0.25):
            body = self._wrap("form" if self._chance(0.1) else None, body)
        return [("<html><body>", False), *body]

    def _chance(self, share: float) -> bool:
        return self._random.random() < share

    def _some(self, *builders, share: float) -> Parts:
        selected = [
            builder
            for builder in dict.fromkeys(builders)
            if self._chance(share * builders.count(builder))
        ]
        self._random.shuffle(selected)
        return [part for builder in selected for part in builder()]

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(max(len(self._words) - n_words, 1))
        return html.escape(" ".join(self._words[start : start + n_words]))

    def _wrap(
        self, role: str | None, parts: Parts, start_tag: str | None = None
    ) -> Parts:
        start_tag = start_tag or self._opening(role)
        return [
            (f"<{start_tag}>", False),
            *parts,
            (f"</{start_tag.split()[0]}>", False),
        ]

    def _opening(self, role: str | None) -> str:
        if role in _TAGS and self._chance(0.8 if role == "form" else self._uses_tags):
            return _TAGS[role]
        if role and self._chance(self._uses_names):
            return f'div class="{self._random.choice(get_role_class_names(role))}"'
        return (
            f'div class="x{"".join(self._random.choices("bcdfghjk", k=4))}"'
            if self._has_classes
            else "div"
        )

    def _furniture(self, role: str | None, *markup: str) -> Parts:
        return self._wrap(role, [("".join(markup), False)])

    def _line(self, min_words: int, max_words: int) -> str:
        tag = self._random.choice(["p", "p", "span", "span", "div"])
        return f"<{tag}>{self._text(min_words, max_words)}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(1, 6))]
        if self._chance(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return self._random.choice(["", "| "]).join(links)

    def _heading(self, share: float) -> str:
        return f"<h3>{self._text(1, 5)}</h3>" * self._chance(share)

    def _menu(self) -> Parts:
        return self._furniture("menu", self._links(2))

    def _header(self) -> Parts:
        tag = self._random.choice(["h1", "a", "div", "div", "span"])
        branding = f"<{tag}>{self._text(1, 4)}</{tag}>" + self._line(
            3, 15
        ) * self._chance(0.4)
        return self._wrap(
            "header",
            [
                (branding, False),
                *self._some(self._menu, self._menu, self._form, share=0.25),
            ],
        )

    def _notice(self) -> Parts:
        action = self._random.choice(
            [f"<button>{self._text(1, 2)}</button>", self._link(), ""]
        )
        return self._furniture("notice", self._line(6, 50), action)

    def _advert(self) -> Parts:
        return self._furniture(
            "advert",
            self._random.choice([self._line(2, 40), self._link(15), self._text(2, 40)]),
        )

    def _form(self) -> Parts:
        fields = f"<label>{self._text(1, 6)}</label><input><button>{self._text(1, 2)}</button>"
        return self._furniture(
            "form", self._heading(0.3), self._line(4, 25) * self._chance(0.5), fields
        )

    def _sidebar(self) -> Parts:
        if self._chance(0.6):
            return self._furniture(
                "sidebar",
                self._heading(0.7),
                self._line(8, 70) * self._chance(0.4),
                self._links(9),
            )
        start_tag = self._opening(self._random.choice(["article", None]))
        teasers = [
            f"<h3>{self._link(9)}</h3>{self._line(8, 40)}"
            for _ in range(self._random.randint(1, 3))
        ]
        return self._wrap(
            "sidebar",
            [
                part
                for teaser in teasers
                for part in self._wrap(None, [(teaser, False)], start_tag)
            ],
        )

    def _comments(self) -> Parts:
        start_tag = self._opening(self._random.choice(["comments", "article", None]))
        parts = [(self._heading(0.6), False)]
        author_tag = self._random.choice(["a", "b", "span", "h4", "div", ""])
        is_nested = self._chance(0.25)
        for _ in range(self._random.randint(1, 5)):
            body = [(f"<p>{self._text(4, 150)}</p>", False)]
            byline = (
                [(f"<{author_tag}>{self._text(1, 3)}</{author_tag}>", False)]
                if author_tag
                else []
            )
            parts += self._wrap(
                None,
                byline + (self._wrap("main", body) if is_nested else body),
                start_tag,
            )
        return self._wrap("comments", parts)

    def _footer(self) -> Parts:
        legal_notice = self._random.choice(
            [self._line(3, 40), f"&copy; {self._text(3, 40)}"]
        )
        return self._furniture(
            "footer", self._links(3) * self._chance(0.4), legal_notice
        )

    def _article(self) -> Parts:
        parts = [(f"<h1>{self._text(1, 14)}</h1>", True)] * self._chance(0.85)
        if self._uses_tags and self._chance(0.2):
            parts = self._wrap(None, parts, "header")
        template = self._random.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", '<p class="x">{}</p>', "{}<br><br>"]
        )
        body = []
        for paragraph_idx in range(round(16 ** self._random.random())):
            body += self._paragraph(template)
            if paragraph_idx and self._chance(0.25):
                body.append((self._insert(), True))
            if self._chance(0.08):
                body += self._random.choice(
                    [
                        self._advert,
                        self._advert,
                        self._sidebar,
                        self._form,
                        self._notice,
                    ]
                )()
        if self._chance(0.25):
            body = self._wrap(self._random.choice(["main", None]), body)
        trailing_parts = self._some(
            self._menu,
            self._comments,
            *[self._footer] * bool(self._uses_tags),
            share=0.1,
        )
        return self._wrap(
            self._random.choice(["article", "article", "main"]),
            parts + body + trailing_parts,
        )

    def _paragraph(self, template: str) -> Parts:
        text = self._text(1, 30) if self._chance(0.25) else self._text(15, 300)
        if self._chance(0.25):
            tag = self._random.choice(["a", "a", "b", "em", "span"])
            text += f" <{tag}>{self._text(1, 5)}</{tag}> {self._text(1, 40)}"
        prefix, suffix = template.split("{}")
        parts = [(prefix + (f"<b>{text}</b>" if self._chance(0.1) else text), True)]
        if self._chance(0.08 * self._uses_names):
            parts += [
                (self._inset(), False),
                (f" {self._text(1, 40)}" * self._chance(0.5), True),
            ]
        return [*parts, (suffix, True)]

    def _inset(self) -> str:
        ad_class = f'class="{self._random.choice(get_role_class_names("advert"))}"'
        tag, attr = self._random.choice(
            [
                ("span", ad_class),
                ("span", ad_class),
                ("a", ad_class),
                ("span", "hidden"),
            ]
        )
        return f"<{tag} {attr}> {self._text(1, 15)}</{tag}>"

    def _insert(self) -> str:
        items = [self._text(1, 25) for _ in range(self._random.randint(2, 4))]
        fragments = [
            f"<h2>{self._text(1, 9)}</h2>",
            f"<section><h2>{self._text(1, 9)}</h2><p>{self._text(10, 200)}</p></section>",
            f"<ul><li>{'</li><li>'.join(items)}</li></ul>",
            f"<table><tr><td>{'</td><td>'.join(items)}</td></tr></table>",
            f"<blockquote>{self._line(5, 80)}</blockquote>",
        ]
        return self._random.choice(fragments)
