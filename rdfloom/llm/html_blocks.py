"""Read a web page into text blocks and the containers that hold them, in one pass.

Reads what browsers read: unclosed elements, raw script text, comments and truncated pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z/][^>]*\Z""", re.S)
_CLASS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that browsers read as raw text up to their closing tag; none of it is text of the page.
RAW = frozenset("script style title textarea noscript iframe".split())
#: Elements with markup of their own that is not text of the page either.
LEFT_OUT = frozenset("template svg foreignobject object select annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold blocks; the main text is looked for among them.
CONTAINERS = frozenset("body article main section div td center".split())
#: Elements that are never part of an article's text.
ASIDE = frozenset("nav footer aside button dialog menu".split())
#: Elements that begin a new block of text.
BLOCKS = CONTAINERS | ASIDE | frozenset(
    "html head header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr th caption "
    "figure figcaption address details summary fieldset form hr hgroup".split())
#: Parts of class names, ids and roles that mark what surrounds an article, or a wrapper of the article itself.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar "
    "navigation menu breadcrumb breadcrumbs footer masthead cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe signup login search share sharing social related recommended comment comments respond "
    "reply replies disqus widget toolbar pagination pager contentinfo complementary".split())
#: Those of them that mark readers' replies, which are often longer than the article.
REPLIES = frozenset("comment comments respond reply replies disqus".split())
#: Marked elements of one kind are left out up to this share of the page's running text; replies up to the second.
SMALL_SHARE, REPLIES_SHARE = 0.5, 0.9
#: Marked elements beside an article are also left out if they have fewer characters: notices on short pages.
NOTICE_CHARS = 200
LONG_PATH = 300
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = frozenset("table ul ol dl body article section div main".split())


@dataclass
class Page:
    """Containers by number (0 is the page) and ``(container, text, characters in links)`` blocks."""

    paths: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _surrounds(tag: str, attributes: str, in_article: bool) -> tuple[bool, str, str]:
    """Whether an element is no article text, its kind if it is marked as surroundings, and its name in paths.

    The name is the tag and the first class without digits.
    """
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _CLASS.finditer(attributes)}
    parts = {p.lower() for value in names.values() for p in _PART.findall(value)}
    first = re.sub(r"\d+", "", (names.get("class", "").split() or [""])[0])
    name = f"{tag}.{first}" if first else tag
    skip = tag in ASIDE or (tag == "header" and not in_article) or bool(_HIDDEN.search(attributes))
    if tag in ("body", "html", "main"):
        marks = set()
    else:
        marks = parts & (REPLIES if tag == "article" else AROUND)
    if not marks and tag != "form":
        return skip, "", name
    return skip, " ".join([">" if marks & REPLIES else "", name, *sorted(marks)]), name


def _article_kinds(blocks: list[tuple[int, str, int, frozenset[str], int]], articles: list[tuple[int, frozenset[str]]]) -> set[str]:
    """The kinds of marked elements that hold an article, or too much of the page's running text to be its surroundings."""
    total, by_kind, held, within = 0, {}, [0] * len(articles), set()
    for _, text, linked, kinds, article in blocks:
        value = max(0, len(text) - 2 * linked)
        total += value
        held[article] += value
        if article:
            within |= kinds
        for kind in kinds:
            by_kind[kind] = by_kind.get(kind, 0) + value
    beside = any(value and not kinds for value, (_, kinds) in zip(held[1:], articles[1:], strict=True))
    found = {k for k, value in by_kind.items() if value > total * (REPLIES_SHARE if k[0] == ">" else SMALL_SHARE)
             and (not beside or k in within or value >= NOTICE_CHARS)}
    for i in range(len(articles) - 1, 0, -1):
        held[articles[i][0]] += held[i]
    longest = max(held[1:], default=0)
    for value, (_, kinds) in zip(held[1:], articles[1:], strict=True):
        if 2 * value >= longest:  # much shorter ones are teasers of other articles
            found |= kinds
    return found


def read_page(html: str) -> Page:
    page, at, end = Page(), 0, len(html)
    # Tag, container, whether text is left out, kinds of the marked elements around, innermost article.
    stack: list[tuple[str, int, bool, frozenset[str], int]] = [("", 0, False, frozenset(), 0)]
    blocks: list[tuple[int, str, int, frozenset[str], int]] = []
    inner: list[tuple[int, frozenset[str]]] = [(0, frozenset())]  # the article around each article, and kinds around it
    text: list[str] = []
    links, linked, articles = 0, 0, 0
    ends: dict[str, int] = {}  # where each element of LEFT_OUT is closed next

    def closed_after(tag: str, place: int) -> bool:
        if ends.get(tag, -1) < place:
            found = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, place)
            ends[tag] = found.start() if found else end
        return ends[tag] < end

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                blocks.append((stack[-1][1], joined, linked, *stack[-1][3:]))
            text.clear()
        linked = 0

    def close(down_to: int) -> None:
        nonlocal articles
        articles -= sum(tag in ("article", "main") for tag, *_ in stack[down_to:])
        del stack[down_to:]

    while at < end:
        token = _TOKEN.search(html, at)
        stop = token.start() if token else end
        if stop > at and not stack[-1][2]:
            text.append(html[at:stop])
            linked += (stop - at) if links else 0
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, closing, empty = token[2].lower(), bool(token[1]), token[3].endswith("/")
        if tag in RAW and not closing:
            if empty and stack[-1][0] == "svg":
                continue
            over = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = over.end() if over else end
        elif tag in LEFT_OUT:
            if not closing:
                if not empty and closed_after(tag, at):
                    stack.append((tag, stack[-1][1], True, *stack[-1][3:]))
                continue
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            if not closing and stack[-1][0] in ("svg", "select") and tag not in VOID and tag != "button":
                close(len(stack) - 1)  # a new block ends these where they were not closed
            if closing:
                opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if not stack[opened][2]:
                    flush()
                if opened:
                    close(opened)
                continue
            if not stack[-1][2]:
                flush()
            if stack[-1][0] == "p":
                close(len(stack) - 1)
            if tag in _CLOSES:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in _CLOSES[tag]:
                        close(i)
                        if tag != "tr":
                            break
                    elif stack[i][0] in _SCOPE:
                        break
            if tag in VOID:
                continue
            skip, kind, name = _surrounds(tag, token[3], articles > 0)
            _, container, _, kinds, article = stack[-1]
            if tag in ("article", "main") and not (kind or skip or stack[-1][2]):
                inner.append((article, kinds))
                article = len(inner) - 1
            if kind:
                kinds |= {kind}
            if tag in CONTAINERS and not (skip or stack[-1][2]):
                above = page.paths[container]
                if len(above) > LONG_PATH:  # deep pages: a digest stands for the upper part
                    above = f"#{crc32(above.encode()):08x}"
                page.paths.append(f"{above}/{name}")
                page.parents.append(container)
                container = len(page.paths) - 1
            stack.append((tag, container, skip or stack[-1][2], kinds, article))
            articles += tag in ("article", "main")
    flush()
    kept = _article_kinds(blocks, inner)
    page.blocks = [block[:3] for block in blocks if block[3] <= kept]
    return page
