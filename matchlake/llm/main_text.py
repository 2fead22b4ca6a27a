"""Main text of web pages: the contiguous part of a page with the best score.

A page is read once into words and tags.  Every word scores 1 and every tag costs
what labelled pages say: tags that stand outside the main text cost many words,
tags that stand inside it cost little.  One linear scan finds the
part with the highest sum.  Menus, footers, forms, adverts, notices, reader
comments and other parts that are marked as such never score and are left out even
where they stand inside that part.  A name such as widget, which says little about
the text, only adds a cost.  A form or named box is kept, too, if it holds most words of a page
of which next to nothing would remain: it is then a wrapper around the page, whatever its name.

Labelled pages are pages that mark their article themselves; a bounded sample of
them is enough to learn one cost for each HTML tag.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Set

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that the tag costs are learned from, at most.
LABELLED_PAGES = 2000
#: Words that a tag costs for each unit of log-odds of standing outside the main text.
WORDS_PER_UNIT = 8.0
INSIDE_COST = 0.05

#: Elements whose content is never text of the page.
_RAW = "script|style|title|textarea|template|noscript|svg|math|iframe|object|select|button|canvas|audio|video"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_LEFT_OUT = frozenset("nav footer aside form dialog menu head".split())
#: Parts left out that stand around the main text; others can stand inside it and cost as little as a tag there.
_EDGES = frozenset("nav footer header head menu".split())
_GAP = "part left out"
_MAIN = frozenset(["article", "main"])
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Start tags that leave the head open; the head ends at any other.
_IN_HEAD = frozenset("base basefont bgsound head link meta".split())
_CELLS, _LISTS = frozenset(["td", "th"]), frozenset(["ul", "ol", "menu"])
_ROWS = _CELLS | {"tr"}
_SECTIONS = _ROWS | {"tbody", "thead", "tfoot"}
#: Elements without an end tag that a start tag ends, and the elements that it does not reach out of.
_SIBLINGS = (
    {"li": (frozenset(["li"]), _LISTS)}
    | dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"])))
    | dict.fromkeys(_CELLS, (_CELLS, frozenset(["table"])))
    | {"tr": (_ROWS, frozenset(["table"]))}
    | dict.fromkeys(["tbody", "thead", "tfoot"], (_SECTIONS, frozenset(["table"])))
)
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"comments?|replies|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|"
    r"related|recommended|toolbar|pagination|pager|login|signup|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of boxes that hold the main text on some pages and something else on others; they cost what labelled pages say.
_BOX = re.compile(r"(?:^|[\s_-])(?:widget|side)(?:$|[\s_-])", re.IGNORECASE)
_BOX_TAG = "named box"
#: Parts that stay left out even if they hold most words of a page.
_NEVER_WRAPS = frozenset("nav footer aside dialog menu head".split())
_READERS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.IGNORECASE)
#: A page is looked at again for wrappers if less than one word in so many remains.
_ONE_IN = 10
_PAGE_HEADER = re.compile(r"(?:^|\s)(?:(?:site|page|top|global)[-_]?)?header(?:$|\s)", re.IGNORECASE)
#: Words in the names of wrappers that only say what stands inside.
_ABOUT = re.compile(r"\b(?:has|with|no|without)[-_]\S+", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_ROLES = re.compile(r"role\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|form|dialog|alert)\b", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none", re.IGNORECASE)


def _own_names(attributes: str) -> str:
    """The classes, id and role of an element, without those that only say what stands inside."""
    return _ABOUT.sub(" ", " ".join(value.strip("\"'") for value in _NAMES.findall(attributes)))


def _is_left_out(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is marked as something other than the main text."""
    if name in _LEFT_OUT or (name == "header" and not in_main):
        return True
    if not attributes or name in _MAIN or name in ("body", "html"):
        return False
    names = _own_names(attributes)
    if not in_main and _PAGE_HEADER.search(names):
        return True
    return bool(_MARKED.search(names) or _ROLES.search(attributes) or _HIDDEN.search(attributes))


def _end_siblings(opened: list[str], name: str) -> None:
    """Take the elements off the open ones that end without an end tag where an element of this name begins."""
    if name in _SIBLINGS:
        ended, stops = _SIBLINGS[name]
        first = None
        for i in range(len(opened) - 1, -1, -1):
            if opened[i] in stops:
                break
            if opened[i] in ended:
                first = i
        if first is not None:
            del opened[first:]
    if name in _BLOCKS:
        _end_element(opened, "p")


def _end_element(opened: list[str], name: str) -> None:
    """Take the innermost element of this name and all inside it off the open ones, if an end tag here can reach it."""
    if name in _SIBLINGS:
        stops = _SIBLINGS[name][1]
    elif name == "table":
        stops = frozenset()
    else:
        stops = _CELLS if name in _BLOCKS and name != "p" else _BLOCKS
    for i in range(len(opened) - 1, -1, -1):
        if opened[i] == name:
            del opened[i:]
            return
        if opened[i] in stops:
            return


def _wrappers(page: str) -> tuple[set[int], int]:
    """Where elements begin that hold more than half of a page's words and can be wrappers, and the number of words."""
    opened: list[str] = []
    inside: list[tuple[int, int, int]] = []
    held: list[tuple[int, int]] = []
    at = words = 0
    for match in _TOKEN.finditer(page):
        words += len(page[at : match.start()].split())
        at = match.end()
        if not match[3]:
            continue
        name, closing = match[3].lower(), bool(match[2])
        (_end_element if closing else _end_siblings)(opened, name)
        while inside and inside[-1][0] >= len(opened):
            _, start, before = inside.pop()
            held.append((start, words - before))
        if not closing and name not in _VOID:
            if name not in _NEVER_WRAPS and not _READERS.search(_own_names(match[4])):
                inside.append((len(opened), match.start(), words))
            opened.append(name)
    words += len(page[at:].split())
    held += [(start, words - before) for _, start, before in inside]
    return {start for start, n in held if 2 * n > words}, words


def page_tokens(page: str, wrappers: Set[int] = frozenset()) -> list[tuple[str, str]]:
    """The tags (``""`` and a tag such as ``p`` or ``/p``) and texts (the text and ``""``) of a page, in order.

    Text of elements that are left out is dropped; a tag stands for each of them.  Such an element ends
    at its own end tag or, if it has none, where HTML ends it: at a sibling, or with the element around it.
    It also ends where the body ends or an article begins.  Elements that begin at ``wrappers`` are never left out.
    """
    tokens: list[tuple[str, str]] = []
    opened: list[str] = []
    # the place among the open elements of the one that is left out
    skipped: int | None = None
    at, main = 0, 0
    for match in _TOKEN.finditer(page):
        if match.start() > at and skipped is None:
            tokens.append((page[at : match.start()], ""))
        at = match.end()
        if not match[3]:
            continue
        name, closing = match[3].lower(), bool(match[2])
        if skipped is not None:
            left_out = opened[skipped]
            if name == "body" or not closing and (name in _MAIN or left_out == "head" and name not in _IN_HEAD):
                del opened[skipped:]
        (_end_element if closing else _end_siblings)(opened, name)
        if skipped is not None:
            if len(opened) > skipped:
                if not closing and name not in _VOID:
                    opened.append(name)
                continue
            own_end = closing and name == left_out and len(opened) == skipped
            skipped = None
            if own_end:
                continue
        if name in _MAIN:
            main = max(0, main + (-1 if closing else 1))
        if not closing and name not in _VOID:
            opened.append(name)
            if match.start() not in wrappers and _is_left_out(name, match[4], main > 0):
                skipped = len(opened) - 1
                tokens.append(("", f"{name} left out" if name in _EDGES else _GAP))
                continue
            if match[4] and name not in _MAIN and name != "body" and name != "html" and _BOX.search(_own_names(match[4])):
                tokens.append(("", _BOX_TAG))
        tokens.append(("", "/" * closing + name))
    if at < len(page) and skipped is None:
        tokens.append((page[at:], ""))
    return tokens


def best_part(tokens: list[tuple[str, str]], costs: dict[str, float]) -> tuple[int, int]:
    """First and last (exclusive) token of the contiguous part with the highest score; the first such part on a tie."""
    best, found, score, start = 0.0, (0, 0), 0.0, 0
    for i, (text, tag) in enumerate(tokens):
        if score <= 0:
            score, start = 0.0, i
        score += len(text.split()) if text else -costs.get(tag, INSIDE_COST)
        if score > best:
            best, found = score, (start, i + 1)
    return found


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The main text of a page: blocks joined by an empty line, white space within a block made one space."""
    page = page or ""
    tokens = page_tokens(page)
    kept = sum(len(text.split()) for text, _ in tokens)
    # the mark-up counts here, so that only pages which may need it are read once more
    if _ONE_IN * kept < len(page.split()):
        wrappers, words = _wrappers(page)
        if _ONE_IN * kept < words:
            tokens = page_tokens(page, wrappers)
    start, stop = best_part(tokens, costs)
    blocks, current = [], []
    for text, tag in tokens[start:stop]:
        if text:
            current.append(text)
        elif tag == "br":
            current.append(" ")
        elif tag.split()[0].strip("/") in _BLOCKS:
            blocks.append(current)
            current = []
    blocks.append(current)
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def count_tags(page: str | None) -> tuple[Counter, Counter]:
    """Tags inside and outside the article that a page marks; both empty if it marks none or several.

    The article's own tags count as outside.
    """
    tags = [tag for text, tag in page_tokens(page or "") if tag]
    if tags.count("article") != 1 or tags.count("/article") != 1:
        return Counter(), Counter()
    first, last = tags.index("article"), tags.index("/article")
    return Counter(tags[first + 1 : last]), Counter(tags[: first + 1] + tags[last:])


def learn_costs(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", limit: int = LABELLED_PAGES) -> dict[str, float]:
    """The cost of each tag in words, learned from at most ``limit`` different pages that mark their article.

    The pages are chosen by hashes, so that only those chosen are moved.
    """
    hashed = pages.select(F.xxhash64(id_column, html_column).alias("page"), F.col(html_column).alias("html"))
    marked = hashed.where(F.col("html").rlike("(?i)<article[ >]"))
    chosen = marked.select("page").distinct().orderBy("page").limit(limit)
    labelled = marked.join(F.broadcast(chosen), "page", "left_semi").dropDuplicates(["page"])
    inside: Counter = Counter()
    outside: Counter = Counter()
    for row in labelled.select("html").toLocalIterator():
        within, around = count_tags(row["html"])
        inside += within
        outside += around
    share = (sum(inside.values()) + 1) / (sum(outside.values()) + 1)
    odds = {tag: math.log(share * (outside[tag] + 0.5) / (inside[tag] + 0.5)) for tag in inside | outside}
    return {tag: INSIDE_COST + WORDS_PER_UNIT * max(0.0, value) for tag, value in odds.items()} | {_GAP: INSIDE_COST}


def extract_text(
    pages: DataFrame, costs: dict[str, float], id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Id, url, main text and its length for every page; a NULL or empty page has an empty text.

    Repeated rows stay; other columns are ignored.
    """
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), costs) for page in column], pa.string())

    found = pages.select(id_column, url_column, F.arrow_udf(texts, "string")(F.col(html_column)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder's ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages, learn_costs(pages))
