"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block element.  Over the lines, text lengths are
summed in a sliding window: the sum surges where the article begins and dives to
nothing where it ends, and the stretch with the most text is kept.  Menus, adverts,
forms, comments and the like count as lines without text, whatever their length,
and the edges of an article element as several.  Inside an article element nothing
parts the text: it is kept as a whole, and so are articles that follow each other
without other text between them.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_corpus, text_function

#: Lines of the sliding window.
WINDOW_LINES = 3

#: Elements whose content is never text.
_HIDDEN = "script|style|noscript|template|title|textarea|select|svg|iframe|object|canvas|math|audio|video"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>[^>\"']+|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z!?][^>]*+>", re.DOTALL | re.IGNORECASE)
_NO_COMMENT = re.compile("<(?!!--)")
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MAIN = frozenset(("article", "main"))
#: Elements that are not part of an article by their name ...
_ASIDE = frozenset("nav header footer aside form button dialog menu".split())
#: ... and words in a class, id or role that say the same.
_ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar
    menu nav navbar navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice notices alert popup modal overlay
    newsletter subscribe subscription signup login share sharing social related recommended recommendations comment comments
    reply replies respond disqus footer header masthead topbar toolbar pagination pager widget search copyright disclaimer
    contentinfo complementary""".split())
#: The words that count for an article, or for what holds one: comments, teasers and adverts can be articles as well.
_TEASER_WORDS = frozenset("""ad ads advert sponsored promo comment comments reply replies respond disqus related recommended
    recommendations""".split())
#: Words that add nothing: a name made of these and of at least one of the above still says it (``site-footer``),
#: one with any other word doesn't (``related-work``).
_NEUTRAL_WORDS = frozenset("""area article articles bar block body bottom box button buttons col column container content
    count float form global group holder icon icons inline inner item items left link links list main mobile page panel
    post posts primary right row secondary section site slot small sticky stories sub text thread title top unit wrap
    wrapper""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What follows one of these in a name is a property of the element, not what it is.
_PROPERTY = frozenset("has have no non not with without hide show".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDES = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?(?:false|until))|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def aside_words(tag: str, attributes: str) -> set[str]:
    """Words in an element's class, id and role that say it stands beside the article.

    A name counts only if all of it says so, and that of a heading never does: it names its section.
    """
    if not attributes or tag in ("html", "body", "main") or tag in _HEADINGS:
        return set()
    aside, found = _TEASER_WORDS if tag == "article" else _ASIDE_WORDS, set()
    for m in _NAMES.finditer(attributes):
        for name in next(filter(None, m.groups()), "").split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            words = words[:next((i for i, word in enumerate(words) if word in _PROPERTY), None)]
            if all(word in aside or word in _ASIDE_WORDS or word in _NEUTRAL_WORDS for word in words):
                found.update(words)
    return found & aside


def is_hidden(tag: str, attributes: str) -> bool:
    """Whether an element other than those around everything is marked as not shown."""
    return bool(attributes and tag not in ("html", "body", "main") and _HIDES.search(
        re.sub(r"\b(?:class|id)\s*=\s*(?:\"[^\"]*\"|'[^']*')", "", attributes)))


def text_holders(html: str) -> set[int]:
    """Where the elements start that hold the article although their names say otherwise.

    These are the ones with a main or article element inside or, where no article
    stands beside them, with most of the page's text.  Comments and teasers can be
    articles themselves: what is named so never holds the article beside another.
    """
    # per tag, the open elements: None, or start, words, and text, articles, mains and open articles before it
    still: dict[str, list[tuple | None]] = {}
    ended: list[tuple] = []
    text = articles = mains = inside = at = 0

    def end(element: tuple | None) -> None:
        if element:
            start, words, *before, around = element
            ended.append((start, words, text - before[0], articles - before[1], mains - before[2], around))

    for m in _MARKUP.finditer(html):
        text += len(html[at:m.start()].strip())
        at = m.end()
        if m[3] is None or (tag := m[3].lower()) in _VOID:
            continue
        if m[2]:
            if still.get(tag):
                end(still[tag].pop())
                inside -= tag in _MAIN
            continue
        words = aside_words(tag, m[4] or "")
        still.setdefault(tag, []).append((m.start(), words, text, articles, mains, inside) if words else None)
        inside += tag in _MAIN
        articles += tag == "article" and not words
        mains += tag == "main"
    text += len(html[at:].strip())
    for elements in still.values():
        for element in elements:
            end(element)
    holders = set()
    for start, words, size, own, main, around in ended:
        beside = articles + mains - own - main - around
        if words & _TEASER_WORDS:
            holds = beside <= 0 and (own and not around or size > (0.5 if own else 0.9) * text)
        else:
            holds = own or beside <= 0 and size > 0.5 * text
        if main or holds:
            holders.add(start)
    return holders


def text_lines(html: str) -> list[str]:
    """One line per block in page order; empty lines stand for what is no article text."""
    lines: list[str] = []
    parts: list[str] = []
    aside, depth, at = "", 0, 0
    mains: list[str] = []  # the article and main elements that are open
    left = -1  # number of lines when the last of them was closed

    def close() -> None:
        if line := " ".join("".join(parts).split()):
            lines.append(line)
        parts.clear()

    # past the last > no tag can end: a < there is text, and isn't looked at as the start of one
    last = html.rfind(">") + 1
    html = html[:last] + _NO_COMMENT.sub("&lt;", html[last:])
    holders: set[int] | None = None  # looked up when the first name says aside

    def is_aside(tag: str, attributes: str, start: int) -> bool:
        nonlocal holders
        titles = tag == "header" and bool(mains)  # the header of an article holds its title
        if tag == "head" or tag in _ASIDE and not titles or is_hidden(tag, attributes):
            return True
        if not aside_words(tag, attributes) - ({"header"} if titles else set()):
            return False
        if holders is None:
            holders = text_holders(html)
        return start not in holders

    for m in _MARKUP.finditer(html):
        if not aside and m.start() > at:
            parts.append(unescape(html[at:m.start()]))
        at = m.end()
        if m[3] is None:  # a comment, hidden content or a declaration
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if aside:
            if tag == aside:
                depth += -1 if ends else 1
            # an article can't be inside a menu: the menu was left open
            lost = not ends and tag in _MAIN and aside in ("nav", "header", "footer", "head")
            if depth and not lost:
                continue
            aside = ""
            if not lost:
                continue
        if tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            close()
        if not ends and tag not in _VOID and is_aside(tag, m[4] or "", m.start()):
            close()
            if not mains and lines[-1:] != [""]:  # a run of them is one gap, which doesn't split a story
                lines.append("")
            aside, depth = tag, 1
        elif tag in _MAIN and not ends:
            if not mains and left >= 0 and not any(lines[left:]):
                del lines[left:]
            elif not mains:
                lines += [""] * WINDOW_LINES
            mains.append(tag)
        elif tag in mains:
            while mains.pop() != tag:
                pass
            if not mains:
                left = len(lines)
                lines += [""] * WINDOW_LINES
    if not aside:
        parts.append(unescape(html[at:]))
    close()
    return lines


def densest_stretch(lengths: list[int], window: int = WINDOW_LINES) -> tuple[int, int]:
    """First line and end of the stretch with the most text between a surge and the next dive.

    A surge is where the sum over the window leaves 0, a dive where it is 0 again.
    Of equal stretches the first counts.
    """
    best, start, total, held = (0, 0, 0), 0, 0, 0
    for i, n in enumerate([*lengths, *[0] * window]):
        before = held
        held += n - (lengths[i - window] if i >= window else 0)
        if held and not before:
            start, total = i, 0
        total += n
        if before and not held and total > best[0]:
            best = (total, start, min(i - window + 1, len(lengths)))
    return best[1:]


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty for null and for a page without text."""
    lines = text_lines(html or "")
    start, end = densest_stretch([len(line) for line in lines])
    return "\n".join(filter(None, lines[start:end]))


def extract_text(html: Column) -> Column:
    """Main text of a column of web pages; see :func:`main_text`."""
    return text_function("string", lambda pages: [main_text(p) for p in pages])(html)


def extract_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
