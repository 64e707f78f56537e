"""The main text of web pages.

The page becomes a tree of elements. Each paragraph has points for its length
and its commas and passes them to the elements around it, less to further ones;
an element's points are discounted by the share of its text that is links. The
element with most points holds the article. What stands beside it and reads
like text belongs to the article too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridiron.llm.per_text import with_results

#: Elements that start a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the text of an article.
_OTHER = frozenset(
    "aside audio button canvas dialog datalist footer head iframe math menu nav noscript object script select style "
    "svg template textarea title video".split())
#: Open elements that the start of another one ends, and those beyond which it ends none.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
         "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Words in classes, ids and roles of elements that are not part of an article.
_MARKS = frozenset(
    "ad ads adsense advert advertisement advertising advertorial adverts alert alertdialog banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies dialog discussion "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification outbrain pager "
    "pagination paywall popup promo promoted promotion related recommended recommendations replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar widget".split())
_WITH = frozenset("has have no with without".split())
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_COMMAS = re.compile("[,،，、]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Element:
    """An element, with the characters in it and in its links."""

    __slots__ = ("tag", "names", "parent", "inner", "chars", "linked", "links", "points", "other", "titled")

    def __init__(self, tag: str, parent: _Element | None, attributes: dict[str, str | None]):
        self.tag, self.parent, self.inner = tag, parent, []
        self.chars = self.linked = self.links = 0
        self.points, self.titled = 0.0, tag in ("h1", "main")
        self.names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
        words = [w.lower() for w in _NAMES.findall(self.names)]
        self.other = ("hidden" in attributes or attributes.get("aria-hidden") == "true"
                      or bool(_HIDDEN.search(attributes.get("style") or ""))
                      or any(w in _MARKS and (not i or words[i - 1] not in _WITH) for i, w in enumerate(words)))

    def density(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def outward(self) -> Iterator[_Element]:
        one = self
        while one is not None:
            yield one
            one = one.parent


class _Page(HTMLParser):
    """Builds the tree. Elements that are no part of an article leave it as
    soon as they end."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Element("html", None, {})
        self.skipped = 0  # open elements within one that is left out for its tag
        self.skip = ""

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skip:
            self.skipped += tag == self.skip
        elif tag == "br":
            self.open.inner.append(" ")
        elif tag in _OTHER:
            self.skip, self.skipped = tag, 1
        elif tag in ("html", "body"):
            pass  # one root is enough
        else:
            if tag in _BLOCKS:
                self._end({"p"}, _BLOCKS - {"p"})
            if tag in _ENDS:
                self._end(*_ENDS[tag])
            one = _Element(tag, self.open, dict(attrs))
            self.open.inner.append(one)
            if tag not in _VOID:
                self.open = one

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID or tag not in _OTHER:
            self.handle_starttag(tag, attrs)  # a slash ends void elements only

    def handle_endtag(self, tag: str) -> None:
        if self.skip:
            self.skipped -= tag == self.skip
            if not self.skipped:
                self.skip = ""
        elif tag in _BLOCKS:
            self._end({tag}, set())
        else:
            self._end({tag}, _BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.skip:
            self.open.inner.append(data)
            self.open.chars += len(data) - data.count(" ")

    def _end(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        """End the outermost open element of ``tags`` inside ``within``."""
        last = None
        for one in self.open.outward():
            if one.tag in tags:
                last = one
                if not within:
                    break
            elif one.tag in within:
                break
        if last is not None and last.parent is not None:
            while self.open is not last.parent:
                self._close()

    def _close(self) -> None:
        one, around = self.open, self.open.parent
        self.open = around
        if one.tag == "a":
            one.linked, one.links = one.chars, 1
        if one.tag == "header" and around.parent is not None:
            one.inner = _headings(one)
            one.chars = sum(h.chars for h in one.inner)
        elif (one.tag == "header" or one.other and not (one.titled and one.tag not in _HEADINGS)
              or one.tag == "form" and not one.titled or one.tag in ("ul", "ol", "div", "section", "table")
              and one.links > 2 and one.density() > 0.8):
            around.inner.remove(one) if around.inner[-1] is not one else around.inner.pop()
            around.inner.append(_Element("hr", around, {}))
            return
        around.chars += one.chars
        around.linked += one.linked
        around.links += one.links
        around.titled |= one.titled

    def tree(self, html: str) -> _Element:
        start = html.rfind("<!--")
        if start >= 0 and "-->" not in html[start:] and "</script" not in html[start:].lower():
            html = html[:start]  # a comment that never ends
        self.feed(html)
        self.close()
        while self.open is not self.root:
            self._close()
        return self.root


def _headings(element: _Element) -> list[_Element]:
    found, todo = [], [element]
    while todo:
        one = todo.pop()
        if one.tag in _HEADINGS:
            found.append(one)
        else:
            todo += [x for x in reversed(one.inner) if isinstance(x, _Element)]
    return found


def _blocks(element: _Element) -> Iterator[tuple[_Element, str]]:
    """The blocks of text in an element, each with the element it lies in."""
    todo: list[tuple[_Element, Iterator[_Element | str]]] = [(element, iter(element.inner))]
    text: list[str] = []
    while todo:
        owner, rest = todo[-1]
        one = next(rest, None)
        if isinstance(one, str):
            text.append(one)
            continue
        if one is None:
            todo.pop()
        if (owner if one is None else one).tag in _BLOCKS or not todo:
            # Text that belongs to an element outside of inline ones around it.
            if block := " ".join("".join(text).split()):
                yield next((x for x in owner.outward() if x.tag in _BLOCKS), element), block
            text = []
        if one is not None:
            todo.append((one, iter(one.inner)))


def _beside(one: _Element, best: _Element) -> bool:
    """Whether an element next to the best one belongs to the article."""
    if one.tag in _HEADINGS or one.titled and one.tag != "header" and one.density() < 0.25:
        return True
    if one.tag in ("p", "pre", "blockquote", "ul", "ol", "dl", "table", "figure"):
        return one.density() < 0.25
    return one.tag != "header" and (one.points * (1 - one.density()) >= 0.2 * best.points
                                    or bool(one.names) and one.names == best.names and one.density() < 0.5)


def main_text(html: str) -> str:
    """The article of a page, one line for each block of text."""
    root = _Page().tree(html)
    scored = {}
    for owner, text in _blocks(root):
        points = min(1.0, len(text) / 25) + len(_COMMAS.findall(text)) + min(3.0, len(text) / 100)
        paragraph = owner.parent is not None and not any(
            isinstance(x, _Element) and x.tag in _BLOCKS for x in owner.inner)
        for distance, one in enumerate((owner.parent if paragraph else owner).outward()):
            if distance > 5:
                break
            one.points += points / (1, 2, 6, 9, 12, 15)[distance]
            scored[id(one)] = one
    if not scored:
        return ""
    best = max(scored.values(), key=lambda one: one.points * (1 - one.density()))
    whole = next((x for x in best.outward() if x.tag in ("article", "main")), None)
    if whole is not None:
        kept = [whole]
    elif best.parent is None:
        kept = [best]
    else:
        kept = [x for x in best.parent.inner if isinstance(x, _Element) and (x is best or _beside(x, best))]
    return "\n".join(text for one in kept for _, text in _blocks(one))


def with_main_text(pages: DataFrame, keep: Sequence[str], html_column: str = "html") -> DataFrame:
    """``keep`` and the ``text`` of each page's article: without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and readers'
    comments.

    Each block of text is a line. White space within it is one blank, character
    references are decoded. Null and empty pages, and pages without text, have
    an empty text. Equal rows give equal results. A column of ``keep`` named
    text is replaced.
    """
    return with_results(pages, keep, html_column, T.StructType.fromDDL("text string"), [pa.string()],
                        lambda html: (main_text(html),))
