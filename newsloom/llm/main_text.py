"""Main text of web pages by scoring the containers of their paragraphs.

A page becomes a tree of elements. Each paragraph earns points for its length
and commas; its parent gets them in full, further ancestors less and less, and
containers full of links lose theirs. The best container is the article,
together with what isn't mostly links beside it and beside the elements around
it, as far up as these add more text than links. An ``article`` or ``main``
element around it is taken whole. Menus, forms, adverts, comments and the like
never take part. What is only named like an advert or a widget does, if it holds
most of the page's text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm.words import arrow_batch

#: Elements that are never part of an article.
SKIPPED = frozenset("""script style noscript template head title nav footer aside form button select textarea
    iframe object svg canvas dialog menu""".split())
RAW = frozenset(["script", "style", "textarea", "title", "noscript", "iframe"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
#: Words of which the classes, ids and roles consist that mark what isn't part of an article.
NOISE = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login
    share sharing social related recommended
    recommendations widget breadcrumb breadcrumbs pagination pager toolbar search dialog complementary contentinfo
    navigation""".split())
#: The same for what readers wrote, which can be longer than the article.
COMMENTS = frozenset("comment comments commentlist disqus respond replies reply".split())
#: The same, unless the element also calls itself content.
LAYOUT = frozenset("nav navbar menu sidebar header footer masthead topbar aside".split())
CONTENT = frozenset("content article post main entry story text body".split())
#: Words that say nothing more about an element when they stand beside one of the above.
PLAIN = CONTENT | frozenset("""site page global top bottom left right primary secondary box block area section container
    wrapper wrap inner outer holder panel bar list item items group row links link button buttons icons form posts
    articles stories news""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements that end an open element of the first kind.
ENDS_P = frozenset("""p div ul ol dl table section article main h1 h2 h3 h4 h5 h6 pre blockquote hr form header footer
    nav aside address figure figcaption fieldset details""".split())

# Quotation marks count only after an equals sign, as in browsers.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>
                        | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>""", re.S | re.X)
_LABEL = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


class Element:
    __slots__ = ("tag", "parent", "skipped", "marked", "depth", "in_link", "in_article", "points", "far", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, marked: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        #: The innermost element around this one, or itself, that is named like noise.
        self.marked = self if marked else parent and parent.marked
        self.depth = parent.depth + 1 if parent else 0
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        self.points, self.far, self.chars, self.linked = 0.0, 0.0, 0, 0

    def path(self):
        at = self
        while at:
            yield at
            at = at.parent


def _noise(tag: str, attributes: str, parent: Element) -> tuple[bool, bool]:
    """Whether an element is never part of an article, and whether it is named like something that isn't.

    Only whole names count: "cookie-notice" does, "has-comments" and "search-algorithms" don't.
    """
    inside = parent.in_article
    if tag in SKIPPED or tag == "header" and not inside or _HIDDEN.search(attributes):
        return True, False
    if tag in ("html", "body", "article", "main") or tag in INLINE:
        return False, False
    # The id of a heading comes from its title.
    names = [set(re.findall("[a-z]+", name)) for m in _LABEL.findall(attributes) if m[0].lower() != "id" or tag not in HEADINGS
             for name in "".join(m[1:]).lower().split()]
    whole = [words for words in names if words <= NOISE | COMMENTS | LAYOUT | PLAIN]
    layout = any(words & LAYOUT for words in whole) and tag not in HEADINGS and not any(words & CONTENT for words in names)
    return (any(words & COMMENTS for words in whole),
            any(words & NOISE for words in whole) or layout and not (inside and any("header" in words for words in names)))


def _unmarked(found: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside elements named like noise, unless such an element holds most of the text.

    All blocks, if there are no others.
    """
    held: dict[Element, int] = {}
    for box, text, linked in found:
        mark = box.marked
        while mark:
            held[mark] = held.get(mark, 0) + len(text) - linked
            mark = mark.parent.marked
    half = sum(len(text) - linked for _, text, linked in found) / 2
    noise = {mark for mark, chars in held.items() if chars <= half}

    def is_free(mark):
        while mark and mark not in noise:
            mark = mark.parent.marked
        return not mark

    return [block for block in found if is_free(block[0].marked)] or found


def blocks(html: str) -> list[tuple[Element, str, int]]:
    """``(containing element, text, characters in links)`` of each block that can be part of an article, in page order."""
    at = Element("", None, False)
    found: list[tuple[Element, str, int]] = []
    pieces: list[tuple[str, bool]] = []
    place = 0

    def flush():
        text = " ".join("".join(t for t, _ in pieces).split())
        if text:
            box = next(e for e in at.path() if e.tag not in INLINE)
            found.append((box, text, min(sum(len(t) for t, in_link in pieces if in_link), len(text))))
        pieces.clear()

    def add(text):
        if text and not at.skipped:
            pieces.append((unescape(text) if "&" in text else text, at.in_link))

    while place < len(html):
        token = _TOKEN.search(html, place)
        add(html[place:token.start() if token else len(html)])
        if not token:
            break
        place = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            flush()
        if closing:
            for e in at.path():
                if e.tag == tag:
                    at = e.parent
                    break
                if e.tag not in INLINE and tag in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        closes = ("p",) if tag in ENDS_P else (tag,) if tag in ("li", "tr", "td", "th", "dt", "dd", "option") else ()
        for e in at.path():
            if e.tag in closes:
                at = e.parent
                break
            if e.tag not in INLINE and e.tag != "p":
                break
        at = Element(tag, at, *((True, False) if at.skipped else _noise(tag, attributes, at)))
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, place)
            place = end.end() if end else len(html)
            at = at.parent
    flush()
    return _unmarked(found)


#: Shares of a paragraph's points for its parent and the elements around that; all further ones get the last.
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)


def _scored(found: list[tuple[Element, str, int]]) -> list[Element]:
    """All elements around the blocks, the outermost first, with their points and characters."""
    seen: set[Element] = set()
    for box, text, linked in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder = box.parent if box.tag in ("p", "pre", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6") else box
        for level, e in zip(range(len(SHARES)), (holder or box).path()):
            if level < len(SHARES) - 1:
                e.points += points * SHARES[level]
            else:
                e.far += points * SHARES[level]
        box.chars += len(text)
        box.linked += linked
        for e in box.path():
            if e in seen:
                break
            seen.add(e)
    ordered = sorted(seen, key=lambda e: e.depth)
    for e in reversed(ordered):
        e.points += e.far
        if e.parent:
            e.parent.far += e.far
            e.parent.chars += e.chars
            e.parent.linked += e.linked
    return ordered


def main_text(html: str | None) -> str:
    """The article's blocks, joined by empty lines; empty if the page has no text."""
    found = blocks(html or "")
    elements = _scored(found)
    if not elements:
        return ""
    best = max(reversed(elements), key=lambda e: e.points * (1 - e.linked / max(e.chars, 1)))
    whole = next((e for e in best.path() if e.tag in ("article", "main")), None)
    around = {best}
    if not whole:
        # Short paragraphs, headings, lists and sections beside the container belong to the article too.
        top = best
        while top.parent and (top is best or 2 * (top.parent.linked - top.linked) <= top.parent.chars - top.chars):
            top = top.parent
            around.add(top)
    kept = {}
    for e in elements:
        if whole:
            kept[e] = e is whole or kept.get(e.parent, False)
        elif e in around:
            kept[e] = e is best
        elif e.parent in around and e.parent is not best:
            kept[e] = 2 * e.linked < e.chars
        else:
            kept[e] = kept.get(e.parent, False)
    beside = lambda box, text, linked: not whole and box in around and 2 * linked < len(text)
    return "\n\n".join(text for box, text, linked in found if kept[box] or beside(box, text, linked))


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page.

    White space inside a block becomes one space, and blocks are joined by an
    empty line. A null, empty or textless page gives an empty text. Rows may
    repeat and ids may be null; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield arrow_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), [len(t) for t in texts]],
                              ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
