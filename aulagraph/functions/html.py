"""A small HTML tree for selecting elements of crawled pages.

Built on the standard library tokenizer (`html.parser`), it keeps what the
page extractors need: tag names, classes and attributes, the parent chain,
each element's text, its direct children, and the exact source span from the
start tag to the end tag (or to where the parser closes the element).

Tree rules: an end tag closes the most recent open element of that name and
every element opened after it; an end tag with no open element of its name
is ignored; void elements (`br`, `img`, …) close at once; elements still open
at the end of the page close there.  Script and style content is text,
character references are decoded, comments are ignored.

This runs inside Spark tasks (`mapInArrow`), one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex keygen link "
    "menuitem meta nextid param source spacer track wbr".split()
)


class Element:
    __slots__ = ("index", "tag", "attrs", "classes", "parent", "start", "end", "last", "text_from", "text_to", "kids")

    def __init__(self, index: int, tag: str, attrs: dict, parent: int, start: int) -> None:
        self.index = index
        self.tag = tag
        self.attrs = attrs
        self.classes = tuple((attrs.get("class") or "").split())
        self.parent = parent
        self.start = start
        self.end = -1
        self.last = index
        self.text_from = 0
        self.text_to = 0
        self.kids: list = []


class Page(HTMLParser):
    """Parse `source` at construction; elements are in order of their start tags."""

    def __init__(self, source: str) -> None:
        super().__init__(convert_charrefs=True)
        self.source = source
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self._open: list[Element] = []
        self._tag_at = 0
        self._closed_by_end: list[Element] = []
        self.feed(source)
        self.close()
        self._flush_text()
        for el in reversed(self._open):
            self._finish(el, len(source))
        self._open = []

    # -- tokenizer hooks -------------------------------------------------
    def parse_starttag(self, i):
        self._tag_at = i
        return super().parse_starttag(i)

    def parse_endtag(self, i):
        self._tag_at = i
        self._closed_by_end = []
        j = super().parse_endtag(i)
        if j >= 0:
            for el in self._closed_by_end:
                el.end = j
        self._closed_by_end = []
        return j

    def handle_starttag(self, tag, attrs):
        el = self._open_element(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._finish(el, self._tag_at + len(self.get_starttag_text() or ""))
            self._open.pop()

    def handle_startendtag(self, tag, attrs):
        el = self._open_element(tag, attrs)
        self._finish(el, self._tag_at + len(self.get_starttag_text() or ""))
        self._open.pop()

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS or not any(el.tag == tag for el in self._open):
            return
        self._flush_text()
        while self._open:
            el = self._open.pop()
            if el.tag == tag:
                self._finish(el, -1)
                self._closed_by_end.append(el)
                break
            self._finish(el, self._tag_at)

    def handle_data(self, data):
        if data:
            self._pending.append(data)

    # -- tree building ---------------------------------------------------
    _pending: list

    def reset(self):
        super().reset()
        self._pending = []

    def _flush_text(self):
        if self._pending:
            text = "".join(self._pending)
            self._pending = []
            self.texts.append(text)
            if self._open:
                kids = self._open[-1].kids
                if kids and isinstance(kids[-1], str):
                    kids[-1] += text
                else:
                    kids.append(text)

    def _open_element(self, tag, attrs) -> Element:
        self._flush_text()
        values = {k: ("" if v is None else v) for k, v in attrs}
        parent = self._open[-1].index if self._open else -1
        el = Element(len(self.elements), tag, values, parent, self._tag_at)
        el.text_from = len(self.texts)
        if self._open:
            self._open[-1].kids.append(el.index)
        self.elements.append(el)
        self._open.append(el)
        return el

    def _finish(self, el: Element, end: int) -> None:
        self._flush_text()
        el.end = end
        el.last = len(self.elements) - 1
        el.text_to = len(self.texts)

    # -- selection -------------------------------------------------------
    def find_all(self, tag: str, css_class: str | None = None, within: Element | None = None) -> list[Element]:
        """Matching elements at any depth (inside `within` if given), in document order."""
        tag = tag.lower()
        lo, hi = (within.index + 1, within.last + 1) if within is not None else (0, len(self.elements))
        return [
            el
            for el in self.elements[lo:hi]
            if el.tag == tag and (css_class is None or css_class in el.classes)
        ]

    def find(self, tag: str, css_class: str | None = None, within: Element | None = None) -> Element | None:
        tag = tag.lower()
        lo, hi = (within.index + 1, within.last + 1) if within is not None else (0, len(self.elements))
        for el in self.elements[lo:hi]:
            if el.tag == tag and (css_class is None or css_class in el.classes):
                return el
        return None

    def text(self, el: Element) -> str:
        """All descendant text."""
        return "".join(self.texts[el.text_from : el.text_to])

    def outer_html(self, el: Element) -> str:
        return self.source[el.start : el.end]

    def single_string(self, el: Element) -> str | None:
        """The element's only string: it has one child, recursively ending in text."""
        while True:
            if len(el.kids) != 1:
                return None
            kid = el.kids[0]
            if isinstance(kid, str):
                return kid
            el = self.elements[kid]


def strip(text: str | None) -> str | None:
    """Strip Unicode white space at both ends."""
    return None if text is None else text.strip()


_PROFESSOR_REF = re.compile(r"fitxaProf\('(\d+)'\)")


def professor_ref(href: str | None) -> str | None:
    """The digits of the first fitxaProf('…') call in a link, or None."""
    if href is None:
        return None
    m = _PROFESSOR_REF.search(href)
    return m.group(1) if m else None


# -- page readers: one call per page, plain Python values out ---------------

def select_elements(source: str, tag: str, css_class: str | None = None) -> list[tuple[int, str, str]]:
    """(pos, text, outer_html) of every matching element."""
    page = Page(source)
    return [(i, page.text(el), page.outer_html(el)) for i, el in enumerate(page.find_all(tag, css_class))]


def select(
    source: str,
    tag: str,
    css_class: str | None = None,
    attr_prefix: tuple[str, str] | None = None,
    within: tuple[str, str | None] | None = None,
) -> list[dict]:
    """Matching elements with text, single string, attributes and source, in document order.

    `attr_prefix=(name, prefix)` keeps elements whose attribute starts with the
    prefix (as `a[href^=mailto]`); `within=(tag, class)` searches inside each
    such container, in container order (an element inside two nested
    containers is listed once per container).
    """
    page = Page(source)
    scopes = [None] if within is None else page.find_all(within[0], within[1])
    out = []
    for scope in scopes:
        for el in page.find_all(tag, css_class, scope):
            if attr_prefix is not None and not el.attrs.get(attr_prefix[0], "").startswith(attr_prefix[1]):
                continue
            out.append({
                "pos": len(out), "text": page.text(el), "string": page.single_string(el),
                "attrs": dict(el.attrs), "outer_html": page.outer_html(el),
            })
    return out


def read_subject_list(source: str) -> tuple[bool, str | None, list[tuple[int, str, str, str]]]:
    """Degree title cell (present?, stripped text) and the subject rows (pos, code, name, credits)."""
    page = Page(source)
    title = page.find("td", "titol_pagina")
    rows = []
    for tr in page.find_all("tr"):
        cells = [page.find("td", c, tr) for c in ("ioAssigCodi", "ioAssigDesc", "ioAssigCredits")]
        if all(c is not None for c in cells):
            rows.append((len(rows), *[page.text(c).strip() for c in cells]))
    return title is not None, (page.text(title).strip() if title is not None else None), rows


def read_competence_texts(source: str) -> list[str]:
    """Single-string spans inside competence tables, in document order, unstripped."""
    page = Page(source)
    out = []
    for table in page.find_all("table", "taulaCompetencies"):
        for span in page.find_all("span", within=table):
            s = page.single_string(span)
            if s is not None:
                out.append(s)
    return out


def read_schedule(source: str) -> list[dict]:
    """Class-group blocks: group cell text, timetable source, room, language and professor anchors."""
    page = Page(source)
    blocks = []
    for div in page.find_all("div", "faGrup"):
        table = page.find("table", "faPlanifGrup", div)
        if table is None:
            continue
        group = page.find("td", "faDDGrup", table)
        timetable = page.find("table", "idh", table)
        room = page.find("td", "cPlanif_Local_M1", table)
        language = page.find("td", "faDDIdioma", table)
        profs = page.find("td", "cPlanif_Prof_M1", table)
        anchors = []
        if profs is not None:
            for a in page.find_all("a", within=profs):
                anchors.append(professor_ref(a.attrs.get("href")))
        blocks.append(
            {
                "block": len(blocks),
                "group": strip(page.text(group)) if group is not None else None,
                "schedule": page.outer_html(timetable) if timetable is not None else None,
                "room": strip(page.text(room)) if room is not None else None,
                "language": strip(page.text(language)) if language is not None else None,
                "refs": anchors,
            }
        )
    return blocks


def read_profile(source: str) -> tuple[str, str | None, str | None] | None:
    """(raw name text, department, email) of a profile page; None without a name cell."""
    page = Page(source)
    name = page.find("td", "titol_paginaPDI")
    if name is None:
        return None
    dept = page.find("td", "titoltext3")
    email = next((a for a in page.find_all("a") if a.attrs.get("href", "").startswith("mailto")), None)
    return (
        page.text(name),
        strip(page.text(dept)) if dept is not None else None,
        strip(page.text(email)) if email is not None else None,
    )


def read_timetable(source: str) -> list[tuple[str, str]]:
    """Stripped weekday and hours texts of every timetable row that has both cells."""
    page = Page(source)
    cells = [(page.find("td", "dia", tr), page.find("td", "hora", tr)) for tr in page.find_all("tr")]
    return [(page.text(day).strip(), page.text(hours).strip()) for day, hours in cells if day and hours]
