"""Training data augmentation: fill synthetic layouts with a page's words, so the main text is known by construction.

Pages with explicit article markup can be labelled from that markup, but a model trained only on those would not
generalize. These layouts also use plain ``div`` elements and tables; descriptive, random and misleading class and id
names; and boilerplate inside the article. This forces the model to use text and position features as well.
"""

from collections.abc import Callable
from html import escape
from random import Random

from arborline.llm.html_features import SECTION_KEYWORDS

# Semantic HTML tags and typical boilerplate phrases, by page section.
SECTION_TAGS = {
    "content": "article main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
BOILERPLATE_PHRASES = {
    "footer": ("© ", "All rights reserved. ", "Privacy and terms of use "),
    "notice": ("We use cookies. ", "Please enable JavaScript. "),
    "advert": ("Advertisement ", "Sponsored: "),
    "form": ("Subscribe to our newsletter ", "Sign in "),
    "byline": ("Posted by ", "Share this ", "2 days ago "),
}


class SyntheticLayout:
    """A randomly generated page. ``html`` holds its markup, and ``main_blocks`` the block texts of its article."""

    def __init__(self, words: list[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._is_semantic, self._is_named = self._maybe(0.45), self._maybe(0.6)
        self._is_bare = self._maybe(0.1)
        # Without descriptive class names, a very short or missing article is indistinguishable from boilerplate.
        self._is_slight = self._maybe(0.5 if self._is_bare else 0.2 * self._is_named)
        self.main_blocks: list[str] = []
        self.html = self._page()

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _one_of(self, *choices: str) -> str:
        return self._random.choice(choices)

    def _any_of(self, *fragments: str) -> str:
        return "".join(
            self._random.sample(fragments, self._random.randint(0, len(fragments)))
        )

    def _some(
        self, make_fragment: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, max_words: int, section: str = "", stop: float = 0.85) -> str:
        n_words = self._random.randint(max(1, max_words - 80), max_words)
        words = (
            " ".join(self._random.choices(self._words, k=n_words)).rstrip(".,") or "a"
        )
        phrase = (
            self._random.choice(BOILERPLATE_PHRASES[section])
            if section in BOILERPLATE_PHRASES and self._maybe(0.5)
            else ""
        )
        return phrase + words + "." * self._maybe(stop)

    def _box(self, section: str, inner_html: str, tag: str = "div") -> str:
        if self._is_semantic and self._maybe(0.85):
            tag = self._random.choice(
                SECTION_TAGS.get(
                    section, f"{tag} {tag} section" if tag == "div" else tag
                ).split()
            )
        use_keyword = (
            section in SECTION_KEYWORDS
            and self._is_named
            and (self._is_slight or self._maybe(0.9))
        )
        name = (
            self._random.choice(SECTION_KEYWORDS[section].split())
            if use_keyword
            else "".join(self._random.choices("kqxz", k=5))
        )
        if (
            use_keyword
            and section in ("menu", "footer", "comments")
            and self._maybe(0.15)
        ):
            return f'<{tag} id="{name}-kqx">{inner_html}</{tag}>'
        return (
            f'<{tag} class="{name}">{inner_html}</{tag}>'
            if use_keyword or self._maybe(0.8)
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _misleading(self, inner_html: str) -> str:
        """Wrap article content in an element whose id may suggest boilerplate, such as 'social-impact'."""
        keyword = self._one_of(*" ".join(SECTION_KEYWORDS.values()).split())
        tag = self._one_of("section", "section", "div")
        return f'<{tag} id="{keyword}-kqx">{inner_html}</{tag}>'

    def _tag(
        self, tag: str, max_words: int, section: str = "", stop: float = 0.85
    ) -> str:
        return f"<{tag}>{escape(self._text(max_words, section, stop))}</{tag}>"

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{escape(self._text(max_words, stop=0.15))}</a>'

    def _links(self, max_words: int = 2) -> str:
        item_template = self._one_of("<li>{}</li>", "<li>{}", "{} | ", "<p>{}</p>")
        links = self._some(lambda: item_template.format(self._link(max_words)), 2, 7)
        return f"<ul>{links}</ul>" if item_template.startswith("<li>") else links

    def _aside(self, section: str, max_words: int = 25) -> str:
        text = escape(
            self._text(max_words, section)
        ) + f" {self._link()}" * self._maybe(0.3)
        return self._box(section, f"<p>{text}</p>" if self._maybe(0.5) else text)

    def _heading(self, *titles: str) -> str:
        tag = self._one_of("h2", "h3", "h4")
        return self._one_of(
            f"<{tag}>{self._one_of(*titles)}</{tag}>", self._tag(tag, 3, stop=0), ""
        )

    def _sidebar(self) -> str:
        teasers = self._some(
            lambda: f"<div><h4>{self._link(6)}</h4>{self._tag('p', 30)}</div>", 1, 3
        )
        inner_html = self._one_of(
            self._links(8), self._links(8), teasers, self._tag("p", 60)
        )
        return self._box(
            "sidebar", self._heading("Related articles", "Most popular") + inner_html
        )

    def _form(self) -> str:
        fields = (
            f"{self._tag('label', 3, stop=0)}<input>{self._tag('button', 2, stop=0)}"
        )
        options = self._some(lambda: self._tag("option", 2), 0, 2)
        return self._box(
            "form",
            f"{self._tag('p', 20, 'form')}{fields}<select>{options}</select>",
            "form",
        )

    def _comments(self) -> str:
        author_template = self._one_of(
            "<div>{}</div>",
            "<b>{}</b> ",
            "<h4>{} says:</h4>",
            '<p><a href="/">{}</a></p>',
            "",
        )
        comment_template = self._box(
            "comments", "{}", self._one_of("div", "div", "li", "article")
        )

        def make_comment() -> str:
            return comment_template.format(
                author_template.format(escape(self._text(2, stop=0)))
                + self._tag("p", 60)
            )

        return self._box(
            "comments",
            self._heading("Comments", "3 responses") + self._some(make_comment, 1, 6),
        )

    def _main(self, template: str, max_words: int, stop: float = 0.85) -> str:
        # Real article text can mention cookies or copyright, and a link can cover most of a line.
        text = self._text(
            max_words,
            self._one_of(*BOILERPLATE_PHRASES) if self._maybe(0.1) else "",
            stop,
        )
        self.main_blocks.append(text)
        link_end = self._random.randint(0, 40) * self._maybe(0.2)
        return template.format(
            f'<a href="/">{escape(text[:link_end])}</a>{escape(text[link_end:])}'
        )

    def _passage(self, paragraph_template: str) -> str:
        match self._random.randrange(36):
            case 0 | 1:
                tag = self._one_of("h2", "h2", "h3", "h3", "h4", "h5", "h6")
                return self._main(f"<{tag}>{{}}</{tag}>", 8, 0.2)
            case 2:
                items = self._some(lambda: self._main("<li>{}", 20, 0.5), 1, 5)
                return self._one_of("<ul>{}</ul>", "<ol>{}</ol>").format(items)
            case 3:
                return self._main(
                    self._one_of("<blockquote><p>{}</blockquote>", "<pre>{}</pre>"), 40
                )
            case 4:
                rows = self._some(
                    lambda: self._main("<tr><th>{}", 3, 0.1)
                    + self._main("<td>{}", 8, 0.2),
                    1,
                    3,
                )
                return f"<table>{rows}</table>"
            case 5:
                return self._main("<dl><dt>{}", 3, 0) + self._main("<dd>{}</dl>", 20)
            case 6:
                return self._main(
                    "<figure><img><figcaption>{}</figcaption></figure>", 12
                )
            case 7 | 8 if self._is_named:
                return self._aside(
                    self._one_of("advert", "advert", "notice", "sidebar")
                )
            case 9 if self._is_named:
                return self._one_of(
                    self._sidebar(),
                    self._form(),
                    f"<p hidden>{escape(self._text(30))}</p>",
                )
            case 10 if self._maybe(0.5):
                return self._links(6)
            case 11 if self._is_named:
                tag = self._one_of("ins", "span")
                class_name = self._one_of(*SECTION_KEYWORDS["advert"].split())
                return f'<{tag} class="{class_name}">{escape(self._text(25, "advert"))}</{tag}>'
            case 12:
                heading = self._main("<h2>{}</h2>", 4, 0) if self._maybe(0.7) else ""
                return self._misleading(
                    heading + self._some(lambda: self._main("<p>{}</p>", 60), 1, 2)
                )
            case 13 | 14:
                paragraph_template = self._box(
                    "",
                    self._one_of("{}", "<p>{}</p>"),
                    self._one_of("div", "div", "blockquote"),
                )
        return self._main(paragraph_template, self._random.choice([6, 40, 90, 120]))

    def _article(self) -> str:
        paragraph_template = self._one_of(
            *["<p>{}</p>"] * 5, "<p>{}", "<div>{}</div>", "{}<hr>"
        )
        has_headline = self._maybe(0.4 if self._is_bare else 0.85)
        header = (
            self._main("<h1>{}</h1>" if self._maybe(0.85) else "<h2>{}</h2>", 12, 0.3)
            if has_headline
            else ""
        )
        header += (
            self._aside("byline", 5) if self._is_named and self._maybe(0.3) else ""
        )
        header = self._box("header", header) if self._maybe(0.2) else header
        header += self._main('<p class="lead">{}</p>', 40) if self._maybe(0.15) else ""
        if self._is_slight:
            return header + self._main(paragraph_template, self._random.choice([2, 20]))
        max_passages = self._random.choice([0, 3, 8, 14])
        section_template = self._one_of(
            "{}", "{}", "<section>{}</section>", self._box("", "{}"), ""
        )

        def make_section() -> str:
            intro = self._some(
                lambda: self._main(paragraph_template, 30), 0, 1
            ) + self._main(paragraph_template, 120)
            passages = self._some(
                lambda: self._passage(paragraph_template), 0, max_passages
            )
            wrapper = (
                self._misleading("{}")
                if self._maybe(0.1)
                else section_template or self._box("", "{}")
            )
            return wrapper.format(intro + passages)

        return header + self._some(make_section, 1, 1 + 2 * self._maybe(0.3))

    def _page(self) -> str:
        if self._is_bare:
            return self._one_of("{}", self._box("content", "{}")).format(
                self._article()
            )
        menu = self._box("menu", self._links())
        site_name = (
            self._link(3) if self._maybe(0.5) else escape(self._text(8, stop=0.3))
        )
        site_title = self._one_of("<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>").format(
            site_name
        )
        header = self._box("header", site_title + self._any_of(menu))
        top = self._any_of(
            self._aside("notice", 40), header, menu, self._aside("advert")
        )
        footer = self._box(
            "footer", self._any_of(self._links()) + self._tag("p", 30, "footer")
        )
        bottom = self._any_of(
            self._one_of(footer, self._aside("footer")), self._aside("notice", 40)
        )

        middle = self._any_of(
            self._comments(),
            self._sidebar(),
            self._box("byline", self._links()),
            self._form(),
        )
        if not (self._is_slight and self._maybe(0.3)):
            nest_boilerplate = self._maybe(0.3 if self._is_named else 0.05)
            content_template = self._box("content", "{}") if self._maybe(0.9) else "{}"
            continuation = ""
            article = content_template.format(
                self._article() + middle * nest_boilerplate
            )
            if self._is_named and not self._is_semantic and self._maybe(0.1):
                continuation = self._aside("advert") + content_template.format(
                    self._some(lambda: self._main("<p>{}</p>", 60), 1, 3)
                )
            middle = article + continuation + middle * (not nest_boilerplate)
        middle = (
            self._box(self._one_of("content", ""), middle)
            if self._maybe(0.4)
            else middle
        )
        left = self._sidebar() * self._maybe(0.25)
        right = self._any_of(self._sidebar(), self._aside("advert"))
        grid = (
            "<table><tr><td>{}<tr><td>{}<td>{}<td>{}<tr><td>{}</table>"
            if self._maybe(0.15)
            else "{}" * 5
        )
        wrapper = self._one_of(
            *["{}"] * 6,
            *["<div>{}</div>"] * 3,
            "<form>{}</form>",
            '<div id="no-sidebar">{}</div>',
        )
        return wrapper.format(grid.format(top, left, middle, right, bottom))
