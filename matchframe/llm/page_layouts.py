"""Synthetic training pages for the block classifier: randomized common layouts filled with random words.

Crawled pages can only be labeled when their markup identifies the article. Synthetic pages have
ground-truth labels regardless of markup, so the model learns to recognize page regions without
semantic tags or class names.
"""

import random
import string

from matchframe.llm.html_blocks import ARTICLE, CONTENT, PAGE_REGIONS


class SyntheticPage:
    """A generated page. `html` holds its markup and `article` holds the text of each article block."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._words = [
            "".join(self._random.choices(string.ascii_lowercase, k=2 + i % 7))
            for i in range(120)
        ]
        # Probabilities that a region gets a semantic tag or, failing that, a descriptive class name.
        markup_styles = [(1, 1), (0.5, 1), (0, 1), (0.4, 0.6), (0.7, 0), (0, 0), (0, 0)]
        self._tagged, self._named = self._random.choice(markup_styles)
        self._texts = 0
        self.article: set[str] = set()

        before = self._some(
            (self._notice, 0.3),
            (self._header, 0.6),
            (self._menu, 0.8),
            (self._advert, 0.4),
        )
        after = self._some(
            (self._advert, 0.2),
            (self._sidebar, 0.3),
            (self._comments, 0.5),
            (self._form, 0.3),
        )
        article_html = self._story() if self._chance(0.95) else ""
        columns = [self._framed(article_html + after), self._some((self._sidebar, 0.5))]
        main_html = self._framed("".join(columns[:: self._random.choice([1, 1, -1])]))
        body_html = (
            before + main_html + self._some((self._footer, 0.9), (self._notice, 0.2))
        )
        self.html = f"<html><body>{article_html if article_html and self._chance(0.08) else self._wrapped(body_html)}</body></html>"

    def _story(self) -> str:
        tag = self._random.choice(["p"] * 6 + ["div"])
        max_words = self._random.choice([12, 40, 90, 150])
        blocks = [f"<{tag}>{self._prose(max_words)}</{tag}>"]
        for _ in range(self._random.choice([0, 1, 2, 3, 5, 8, 14])):
            blocks.append(
                self._some(
                    (self._insert, 0.2), (self._advert, 0.06), (self._sidebar, 0.02)
                )
            )
            blocks.append(f"<{tag}>{self._prose(max_words)}</{tag}>")
        if len(blocks) == 1 and self._chance(0.3):
            blocks = [self._prose(max_words)]
        level = self._random.choice("1112")
        headline = (
            f"<h{level}>{self._kept(self._text(1, 12))}</h{level}>"
            if self._chance(0.85)
            else ""
        )
        extras = [
            (self._footer, 0.15),
            (self._comments, 0.15),
            (self._form, 0.1),
            (self._notice, 0.05),
        ]
        body = self._framed("".join(blocks) + self._some((self._insert, 0.1)))
        prefix, suffix = (
            (self._some((self._byline, 0.2)), self._some(*extras))
            if self._named == 1
            else ("", "")
        )
        return self._part(
            self._random.choice([ARTICLE] * 3 + [CONTENT]),
            prefix + headline + body + suffix,
        )

    def _prose(self, max_words: int) -> str:
        words = self._kept(self._text(1, max_words, stop=0.85)).split()
        if self._chance(0.3):
            index = self._random.randrange(len(words))
            tag = self._random.choice(["a", "b", "em", "i", "span", "code"])
            words[index] = f"<{tag}>{words[index]}</{tag}>"
        tag = self._random.choice(["b", "strong", "em", "span"])
        return (
            f"<{tag}>{' '.join(words)}</{tag}>"
            if self._chance(0.1)
            else " ".join(words)
        )

    def _insert(self) -> str:
        """Generate a subheading, quotation, code block, list, table or figure for the article."""
        outer_tag, inner_tag, max_items = self._random.choice(
            [
                ("", "h2", 1),
                ("", "h2", 1),
                ("", "h3", 1),
                ("", "h4", 1),
                ("", "pre", 1),
                ("", "blockquote", 1),
                ("blockquote", "p", 2),
                ("ul", "li", 5),
                ("ol", "li", 4),
                ("dl", "dt", 2),
                ("dl", "dd", 2),
                ("table", "td", 6),
                ("figure", "figcaption", 1),
            ]
        )
        items = "".join(
            f"<{inner_tag}>{self._kept(self._text(1, 16))}</{inner_tag}>"
            for _ in self._times(1, max_items)
        )
        items = f"<tr>{items}</tr>" if outer_tag == "table" else items
        return f"<{outer_tag}>{items}</{outer_tag}>" if outer_tag else items

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        return self._part(
            "header",
            self._line(5, "h1 div a p")
            + self._some((self._line, 0.4), (self._menu, 0.4)),
        )

    def _byline(self) -> str:
        return self._part(self._random.choice(["header", "menu"]), self._line(6))

    def _footer(self) -> str:
        return self._part(
            "footer", self._some((self._links, 0.4), (self._line, 0.3)) + self._line(25)
        )

    def _sidebar(self) -> str:
        teasers = (
            self._links(9)
            if self._chance(0.7)
            else "".join(self._line(35) for _ in self._times(1, 3))
        )
        return self._part(
            "sidebar", self._some((self._title, 0.6), (self._line, 0.2)) + teasers
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._line(35) + (self._line(2, "a button") if self._chance(0.6) else ""),
        )

    def _advert(self) -> str:
        return self._part("advert", self._line(25, "a p span"))

    def _form(self) -> str:
        return self._part(
            "form",
            self._some((self._title, 0.4), (self._line, 0.5))
            + self._line(2, "button label"),
        )

    def _comments(self) -> str:
        has_author = self._chance(0.7)
        has_reply_link = self._chance(0.4)
        tag = self._random.choice(["div", "div", "li"])
        comments = (
            (self._line(4, "b span div a h4") if has_author else "")
            + self._line(50, "p")
            + (self._line(1, "a") if has_reply_link else "")
            for _ in self._times(1, 5)
        )
        # Comments often use the same tags and class names as the article.
        use_article_markup = self._named == 1 and self._chance(0.3)
        comments_html = "".join(
            (
                self._part(ARTICLE, comment)
                if use_article_markup
                else f"<{tag}>{comment}</{tag}>"
            )
            for comment in comments
        )
        thread = f"<ol>{comments_html}</ol>" if tag == "li" else comments_html
        return self._part("comments", self._some((self._title, 0.7)) + thread)

    def _title(self) -> str:
        return self._line(3, "h2 h3 h4")

    def _links(self, max_words: int = 3) -> str:
        links = [
            f"<a>{self._text(1, max_words, stop=0.1)}</a>" for _ in self._times(2, 7)
        ]
        if self._chance(0.3):
            return self._random.choice([" ", " | "]).join(links)
        outer_tag, inner_tag = self._random.choice(
            [("ul", "li"), ("ul", "li"), ("div", "div"), ("div", "p")]
        )
        return f"<{outer_tag}>{''.join(f'<{inner_tag}>{link}</{inner_tag}>' for link in links)}</{outer_tag}>"

    def _line(self, max_words: int = 14, tags: str = "p p div span small") -> str:
        tag = self._random.choice(tags.split())
        text = self._text(1, max_words, stop=0.7 if max_words > 5 else 0.1)
        return (
            f" {text} "
            if self._chance(0.25) and "span" in tags
            else f" <{tag}>{text}</{tag}> "
        )

    def _part(self, region: str, inner_html: str) -> str:
        tags, class_names = map(str.split, PAGE_REGIONS[region])
        if tags and self._chance(self._tagged):
            return f"<{tags[0]}>{inner_html}</{tags[0]}>"
        class_name = (
            self._random.choice(class_names) if self._chance(self._named) else ""
        )
        tag = self._random.choice(["div"] * 4 + ["section"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _framed(self, inner_html: str) -> str:
        return (
            self._part(CONTENT, inner_html)
            if self._chance(0.2)
            else self._wrapped(inner_html)
        )

    def _wrapped(self, inner_html: str) -> str:
        templates = (
            ["{}"] * 8
            + ["<div>{}</div>"] * 4
            + ["<section>{}</section>", "<table><tr><td>{}</td></tr></table>"]
        )
        return self._random.choice(templates).format(inner_html)

    def _text(self, min_words: int, max_words: int, stop: float = 0.4) -> str:
        """Generate random text, prefixed with a serial number to make it unique within the page."""
        self._texts += 1
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words) - 1
        )
        return " ".join([f"n{self._texts}", *words]) + "." * self._chance(stop)

    def _kept(self, text: str) -> str:
        self.article.add(text)
        return text

    def _some(self, *choices: tuple) -> str:
        return "".join(
            generate() for generate, probability in choices if self._chance(probability)
        )

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
