"""The main text of web pages, by line-block distribution.

Markup is stripped so that every block element becomes one line of text, and everything
that is no article text (menus, notices, adverts, forms, comments) is left out.  What frames a page, such
as its menu or footer, leaves a gap of empty lines; an advert or share bar amid the text does not.  The
lengths of the lines are summed over a sliding window, without the text of links, so a menu counts as a gap even
if nothing marks it as one.  The text surges where the
sum leaves zero and dives where it falls back to zero.  The passage that holds most
text is the article, along with others of at least a ``SHARE`` of it and all that stands between them.
A page that marks its article has gaps all around it, and links in it count.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import per_text

WINDOW = 3
SHARE = 0.2

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text the browser doesn't show as text, read up to their end tag.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
#: Elements that never belong to an article's text.
APART = frozenset("annotation annotation-xml aside audio button canvas datalist dialog footer form menu nav object search select svg template video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that say the same of any element.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related replies search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in one name, as in ``share-bar``; with any other word, as in ``related-work``, a name means the text's subject.
PLAIN_WORDS = frozenset(
    "area bar block body bottom box btn button buttons container content div footer form global has holder icons inner item items left link links list main message middle module outer "
    "page panel post posts primary reader right row secondary section site slot small sticky text title top unit user wrap wrapper".split()
)
#: Elements whose ids are made from headings; only these words in them tell of something else.
HEADED = frozenset("a h1 h2 h3 h4 h5 h6 p section span".split())
HEADED_WORDS = frozenset("comment comments disqus".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an element whose end tag is missing.
NEXT = {"li": frozenset(["li"]), "dt": frozenset("dt dd".split()), "dd": frozenset("dt dd".split()), "tr": frozenset("tr tbody tfoot".split()), "td": frozenset("td th tr tbody tfoot".split()), "th": frozenset("td th tr tbody tfoot".split()), "p": BLOCKS}
#: Elements, and words in class, id or role, that frame the page's text and so end a passage.
FRAME = frozenset("banner breadcrumb breadcrumbs contentinfo footer header masthead menu nav navbar navigation sidebar toolbar".split())
#: Read only outside an article, where they belong to the page.
PAGE_WORDS = frozenset(["header"])

_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(!--)|[!?/][^>]*+>)""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)""", re.I)
_LETTERS = re.compile(r"[A-Za-z]+")


def _names(name: str, attributes: str) -> set[str]:
    """Words in the class, id and role of an element that say what it is for."""
    found: set[str] = set()
    for m in _NAMED.finditer(attributes):
        for value in (m[2] or m[3] or m[4] or "").split():
            words = {w.lower() for w in _LETTERS.findall(value)}
            if m[1].lower() == "id" and name in HEADED:
                found |= words & HEADED_WORDS
            elif words <= APART_WORDS | PAGE_WORDS | PLAIN_WORDS:
                found |= words
    return found


def _is_apart(name: str, attributes: str, in_article: bool) -> bool:
    if name in APART or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    words = _names(name, attributes)
    named = name not in HEADINGS and (words & APART_WORDS or (not in_article and words & PAGE_WORDS))
    return bool(named) or bool(_HIDDEN.search(re.sub(r"""=\s*("[^"]*"|'[^']*')""", " ", attributes)))


def page_lines(html: str) -> list[tuple[str, bool, int]]:
    """(text, inside an article, characters outside links) of each block of a page; gaps as ``WINDOW`` empty lines."""
    lines: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    articles, in_link, linked, at = 0, False, 0, 0
    apart: list[str] = []  # the element that is left out, and those open in it

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, articles > 0, max(0, len(text) - linked)))
        linked = 0

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            start = len(html)
        if start > at and not apart:
            parts.append(html[at:start])
            linked += in_link * (start - at)
        if start == len(html):
            break
        tag = _TAG.match(html, start) or _LOOSE_TAG.match(html, start)
        if tag is None:
            following = html[start + 1 : start + 2]
            if following.isalpha() or following in ("/", "!", "?"):
                break  # the page ends inside a tag
            if not apart:
                parts.append("<")
            at = start + 1
            continue
        at = tag.end()
        if tag.re is _TAG and tag[4]:
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if not tag[2]:
            continue
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in RAW and not closing:
            end = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if apart:
            if closing:
                if name in apart:
                    while apart.pop() != name:
                        pass
                elif name in BLOCKS and name != "p":  # the end of what holds the element is its own end
                    apart, at = [], start
            else:
                while apart and name in NEXT.get(apart[-1], ()):
                    apart.pop()
                if not apart:
                    at = start
                elif name in BLOCKS or name == apart[0]:
                    apart.append(name)
            continue
        if not closing and name not in VOID and _is_apart(name, attributes, articles > 0):
            if name in BLOCKS:
                end_line()
            if name in FRAME or _names(name, attributes) & FRAME:
                lines += [("", articles > 0, 0)] * WINDOW
            apart = [name]
        elif name in BLOCKS:
            end_line()
            if name in ("article", "main"):
                lines += [("", articles > 0, 0)] * WINDOW
                articles = max(0, articles + (-1 if closing else 1))
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
    end_line()
    return lines


def passages(lengths: list[int]) -> list[tuple[int, int]]:
    """Line spans from each surge of the windowed sum to the next dive."""
    spans, start, total = [], None, 0
    for i, n in enumerate([*lengths, *[0] * WINDOW]):
        total += n - (lengths[i - WINDOW] if i >= WINDOW else 0)
        if total and start is None:
            start = i
        elif not total and start is not None:
            spans.append((start, i - WINDOW + 1))
            start = None
    return spans


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line."""
    lines = page_lines(html)
    if any(text and inside for text, inside, _ in lines):
        lines = [(text if inside else "", len(text) if inside else 0) for text, inside, _ in lines]
        share = 0.0
    else:
        plain = any(size for *_, size in lines)  # a page of nothing but links has a text, too
        lines = [(text, size if plain else len(text)) for text, _, size in lines]
        share = SHARE
    sizes = [size for _, size in lines]
    spans = [(sum(sizes[a:b]), a, b) for a, b in passages(sizes)]
    least = share * max(spans, default=(0,))[0]
    large = [(a, b) for size, a, b in spans if size >= least]
    return "\n".join(text for text, _ in lines[large[0][0] : large[-1][1]] if text) if large else ""


def extract_text(pages: DataFrame, html: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``result``, empty if there is none.

    Every row is kept; a NULL or empty page has an empty text.  Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by a
    line break.  A column already called ``result`` is replaced.
    """
    return pages.withColumn(result, per_text(lambda: lambda content: main_text(content.decode()), pa.string())(html))


def page_report(pages: DataFrame) -> DataFrame:
    """Per page: its url, main text and the text's number of characters."""
    return extract_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
