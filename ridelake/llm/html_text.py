"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of the page is a line. Parts that hold no article text, such as menus and
footers, are left out, and lines that are nothing but links count as empty. Text lengths are summed over sliding windows
of lines: where the sum surges the main text begins, and where it dives for the last time the text ends.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines in a window.
WINDOW = 3
#: Characters in a window from which text surges as main text does, about a printed line.
SURGE = 80
#: Elements whose content is never article text.
BOILERPLATE = frozenset(
    "nav header footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu head title video audio".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe".split())
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header menu nav navbar navigation "
    "newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored subscribe".split()
)
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
#: Words that make a class name speak of the layout around an element, as in ``no-sidebar``.
LAYOUT = frozenset("no not has have with without".split())
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)


def _is_marked(element: str, attributes: str) -> bool:
    """Whether an element's attributes say that it holds no article text.

    The page itself is never marked, and ``main`` only by being hidden, not by a class name.
    """
    if not attributes.strip() or element in ("html", "body"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and _UNSEEN.search(value):
            return True
        if name in ("class", "id", "role") and element != "main":
            for word in value.split():
                parts = re.split(r"[^a-z0-9]+", word)
                if word == "hidden" or not MARKS.isdisjoint(parts) and LAYOUT.isdisjoint(parts):
                    return True
    return False


def lines_of(html: str) -> list[tuple[str, bool, bool, bool]]:
    """Every block's text, whether it can be article text, whether it lies in an ``article`` or ``main`` element, and
    whether it is nothing but links. A heading that is a link is text."""
    lines: list[tuple[str, bool, bool, bool]] = []
    part: list[str] = []
    plain = False
    open_: list[tuple[str, bool, bool, str]] = [("", False, False, "")]
    at = 0

    def end_block() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(part)).split())
        if text:
            lines.append((text, not open_[-1][1], open_[-1][2], not plain))
        part.clear()
        plain = False

    while at < len(html):
        found = _TOKEN.search(html, at)
        part.append(html[at : found.start()] if found else html[at:])
        plain = plain or open_[-1][3] != "a" and any(c.isalnum() for c in part[-1])
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name == "br":
            part.append(" ")
        if name in VOID and name in INLINE:
            continue
        if found[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                if name not in INLINE or open_[depth][1] != open_[depth - 1][1]:
                    end_block()
                del open_[depth:]
            continue
        skipped = open_[-1][1] or name in BOILERPLATE or _is_marked(name, found[3])
        if name not in INLINE or skipped != open_[-1][1]:
            end_block()
        if name in VOID or found[3].endswith("/") and name not in RAW:
            continue
        if name in ("p", "li") and open_[-1][0] == name:
            open_.pop()
            skipped = open_[-1][1] or _is_marked(name, found[3])
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        kind = "a" if name == "a" and "href" in found[3].lower() else "h" if name in HEADINGS else ""
        open_.append((name, skipped, open_[-1][2] or name in ("article", "main"), open_[-1][3] or kind))
    end_block()
    return lines


def main_text(html: str | None) -> str:
    """The article of a page, one line for each of its blocks; empty if there is none.

    Where a page marks its article, all of it is kept and nothing else. Between the first surge and the last dive
    nothing is dropped, however short.
    """
    lines = [line for line in lines_of(html or "") if line[1]]
    marked = [text for text, _, inside, _ in lines if inside]
    return "\n".join(marked or _between_surges([text for text, *_ in lines], [0 if links else len(text) for text, *_, links in lines]))


def _between_surges(texts: list[str], sizes: list[int]) -> list[str]:
    """The texts from the first to the last run that surges as main text does; all if there are only links.

    A window of empty lines ends a run. Fewer empty lines belong to the run beside them.
    """
    runs: list[tuple[int, int, int]] = []
    start = 0
    empty = [i for i in range(len(sizes) - WINDOW + 1) if not any(sizes[i : i + WINDOW])]
    for i in [*empty, len(sizes)]:
        if i > start:
            runs.append((max(sum(sizes[k : min(k + WINDOW, i)]) for k in range(start, i)), start, i))
        start = max(start, i + WINDOW)
    least = min(SURGE, max((peak for peak, *_ in runs), default=0))
    main = [run for run in runs if run[0] >= least]
    return texts[main[0][1] : main[-1][2]] if least else texts


@F.arrow_udf(T.StringType())
def extract_text(html: pa.Array) -> pa.Array:
    """``main_text`` of every page; null pages have an empty text."""
    return pa.array([main_text(page.as_py()) for page in html], pa.string())
