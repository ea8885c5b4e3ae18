"""Markup cleaning expressions for page HTML and titles.

Each is one or two ``regexp_replace``/``replace`` calls, so they run inside
whole-stage codegen. Tag and attribute names and the replacement markers are
quoted, so characters such as ``$`` and ``\\`` are taken literally. Null
input gives null output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_regex(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def quote_replacement(text: str) -> str:
    """A Java replacement string inserting ``text`` literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def has_markup(html: Column) -> Column:
    """True when the text holds one of < > " &; null and empty give false."""
    return F.coalesce(html.rlike('[<>"&]'), F.lit(False))


def escape_markup(html: Column) -> Column:
    """Escape & first, then < > and " as entities; the apostrophe stays."""
    out = F.replace(html, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def strip_markup(html: Column) -> Column:
    """Delete every span from < to the nearest following >; a lone < stays."""
    return F.regexp_replace(html, "<[^>]*>", "")


def strip_tag(html: Column, tag: str = "p") -> Column:
    """Delete opening tags whose name starts with ``tag``, case-sensitively."""
    return F.regexp_replace(html, "<\\s*" + quote_regex(tag) + "[^>]*>", "")


def rewrite_tag(html: Column, tag: str = "img", attr: str = "src",
                start: str = "[img]", end: str = "[/img]") -> Column:
    """Replace each ``tag`` element with its double-quoted ``attr`` value between markers.

    The text before the first ``attr="value"`` inside the tag is kept, the
    text after it is dropped, and a tag without such an attribute is deleted.
    A tag needs white space after its name, so ``<img>`` stays.
    """
    tag_re = "<\\s*" + quote_regex(tag) + "\\s+"
    # One pass over the tags, so that rewritten text is not read again: the value is
    # set between two marks, which stay empty for a tag without the attribute. The
    # marks are tags themselves, and what looks like one in the page is kept apart.
    either = tag_re + "(?:([^>]*?)" + quote_regex(attr) + '="([^">]+)"[^>]*|[^>]*)>'
    own = F.regexp_replace(html, "\u0001", "\u0001=")
    marked = F.regexp_replace(own, either, "$1\u0001<$2\u0001>")
    filled = F.regexp_replace(F.replace(marked, F.lit("\u0001<\u0001>"), F.lit("")), "\u0001<((?:[^\u0001]|\u0001=)+)\u0001>",
                              quote_replacement(start) + "$1" + quote_replacement(end))
    return F.replace(filled, F.lit("\u0001="), F.lit("\u0001"))


def image_source_list(html: Column, tag: str = "img", attr: str = "src") -> Column:
    """The first double-quoted ``attr`` value of each ``tag`` element, in page order."""
    pattern = "<\\s*" + quote_regex(tag) + "\\s+[^>]*?" + quote_regex(attr) + '="([^">]+)"[^>]*>'
    return F.regexp_extract_all(html, F.lit(pattern), 1)


# Characters blanked by ``blank_brackets``: square and lenticular brackets, hash.
BRACKET_CHARS = "[]#【】"
# Characters blanked by ``normalize_titles`` besides ASCII white space and
# ASCII word characters: the brackets above, colons, the full-width comma
# and full stop, the ideographic space, and the Chinese numerals.
TITLE_CHARS = "[]#【】:：，。　"
CHINESE_NUMERALS = "一二三四五六七八九十百千万"


def _char_class(chars: str) -> str:
    return "".join("\\" + c if c in "[]\\^-&" else c for c in chars)


def blank_brackets(text: Column) -> Column:
    """Each of [ ] # 【 】 becomes one space; the length is kept."""
    return F.regexp_replace(text, "[" + _char_class(BRACKET_CHARS) + "]", " ")


def normalize_titles(text: Column) -> Column:
    """Blank brackets, colons, CJK punctuation, white space, ASCII word characters
    and Chinese numerals, one space each."""
    cls = "[" + _char_class(TITLE_CHARS) + "\\s\\w" + CHINESE_NUMERALS + "]"
    return F.regexp_replace(text, cls, " ")


def strip_parentheticals(text: Column) -> Column:
    """Delete (…) spans, then （…） spans, each up to the nearest closer."""
    ascii_done = F.regexp_replace(text, "\\([^)]*\\)", "")
    return F.regexp_replace(ascii_done, "（[^）]*）", "")


def clean_page_text(html: Column) -> Column:
    """Image tags to markers, then no tags, then no parenthesised asides."""
    return strip_parentheticals(strip_markup(rewrite_tag(html)))
