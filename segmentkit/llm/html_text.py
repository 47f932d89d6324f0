"""Main text of web pages by composite text density.

A page is read once into a tree of its block elements; inline markup belongs
to the block around it. Elements that announce themselves as something other
than the article (menus, forms, adverts, comments and so on, by tag, role or
class) are left out, unless they are what holds the article. Every block gets a
density: characters per tag, adjusted for how much of it is link text. The
block whose children's densities sum highest is the core. The thinnest of the
blocks around the core, up to the body, sets the threshold that other blocks
must reach to belong to the article; an article element around the core is
taken whole, but for thinner link lists and articles inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split())
HIDDEN = frozenset("button canvas datalist iframe noscript object select svg template".split())  # never hold an article
ASIDE = frozenset("aside dialog footer form header menu nav search".split())
RAW = frozenset("script style textarea title noframes xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"},
                 "tr": {"tbody", "thead", "tfoot", "table"}}
# Words of a class, id or role that mark an element as no part of the article.
OTHER = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer gdpr header menu modal nav navbar navigation newsletter "
    "notice notices notification popup promo promoted promotion related reply replies responses search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that may follow these in a name ("share-buttons"); after any other word they say nothing ("notice-board").
PARTS = frozenset(
    "area bar block body bottom box button buttons card cards column container content form group holder icon icons inner item "
    "items left link links list message module outer overlay panel right row section slot space strip text title top unit "
    "wrap wrapper zone".split())
STATES = frozenset("has have hide hides no show shows with without".split())  # "has-sidebar" is no sidebar
KEPT = frozenset("html body main article".split())

MARK = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element names itself as no part of the article; an article's own header is part of it."""
    if tag in ASIDE and not (tag == "header" and in_article):
        return True
    if not attributes or tag in KEPT:
        return False
    for value in NAMED.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in WORD.findall(name)]
            found = next((i for i, w in enumerate(words) if w in OTHER and not (w == "header" and in_article)
                          and all(x in OTHER or x in PARTS for x in words[i + 1:])), None)
            if found is not None and STATES.isdisjoint(words[:found]):
                return True
    return False


class Page:
    """Elements of a page in document order, and its text in runs that no block edge interrupts.

    Elements are the blocks, and inline ones that may be left out.
    """

    def __init__(self, html: str):
        self.parent, self.tag, self.other = [-1], [""], [False]
        self.runs: list[tuple[int, list[tuple[int, str, bool]]]] = []  # block, pieces: element, text, whether in a link
        self.stack: list[tuple[str, int]] = [("", 0)]  # open elements
        at, link, fresh, articles = 0, 0, True, 0      # link: how deep the stack was when a link opened
        stack = self.stack
        for mark in MARK.finditer(html):
            if mark.start() < at:
                continue
            if mark.start() > at:
                self._add(html[at:mark.start()], link > 0, fresh)
                fresh = False
            at = mark.end()
            close, tag, attributes = mark.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in RAW and not close:
                raw_end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = raw_end.end() if raw_end else len(html)
                continue
            if tag == "br":
                if not fresh:
                    self._add(" ", False, fresh)
                continue
            if close or tag == "a":  # a link also ends the one before it
                if tag in BLOCKS:
                    if any(t == tag for t, _ in stack):
                        while stack.pop()[0] != tag:
                            pass
                        fresh = True
                else:
                    self._close_inline(tag)
                link = link if tag != "a" and link <= len(stack) else 0
                if close:
                    continue
            if tag in BLOCKS:
                fresh = True
                self._close_before(tag)
            if tag in VOID:
                continue
            if tag in ("article", "main"):
                articles += 1
            other = not attributes.endswith("/") and (tag in HIDDEN or _is_other(tag, attributes, articles > 0 and self._in_article()))
            if other or tag in BLOCKS:
                self.parent.append(stack[-1][1])
                self.tag.append(tag)
                self.other.append(other)
                stack.append((tag, len(self.parent) - 1))
            elif self._open_inline(tag):
                stack.append((tag, stack[-1][1]))
            if tag == "a":
                link = len(stack)
        if at < len(html):
            self._add(html[at:], False, True)

    def _add(self, text: str, linked: bool, fresh: bool) -> None:
        if fresh:
            block = next(k for t, k in reversed(self.stack) if t in BLOCKS or not t)
            self.runs.append((block, []))
        self.runs[-1][1].append((self.stack[-1][1], text, linked))

    def _in_article(self) -> bool:
        return any(t in ("article", "main") for t, _ in self.stack)

    def _open_inline(self, tag: str) -> int:
        """Place on the stack of the innermost open inline ``tag`` in the current block, or 0."""
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                return k
            if self.stack[k][0] in BLOCKS:
                break
        return 0

    def _close_inline(self, tag: str) -> None:
        place = self._open_inline(tag)
        if not place and tag in HIDDEN:  # also closes blocks left open inside
            place = next((k for k in range(len(self.stack) - 1, 0, -1) if self.stack[k][0] == tag), 0)
        if place:
            del self.stack[place:]

    def _close_before(self, tag: str) -> None:
        """Close the elements that the start of block ``tag`` ends: a paragraph, or an item or cell before this one."""
        stack = self.stack
        top = len(stack) - 1
        while top and stack[top][0] not in BLOCKS and stack[top][0] not in HIDDEN:
            top -= 1
        if stack[top][0] == "p":
            del stack[top:]
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in CLOSES_ITSELF.get(tag, ()) or tag not in CLOSES_ITSELF:
                break
            if stack[k][0] == tag or {stack[k][0], tag} in ({"dt", "dd"}, {"td", "th"}):
                del stack[k:]
                break

    def whole_text(self) -> str:
        """All text of the page, left-out elements included, one line per run."""
        return "\n".join(unescape("".join(t for _, t, _ in pieces)) for _, pieces in self.runs)

    def _left_out(self) -> list[bool]:
        """Which elements are left out: those marked as other, but for any around the page's largest body of text.

        A body of text is what stands in one marked element, article or main
        part and in no further one inside it. Links don't count, nor does text
        that a marked element has outside any block, as notices do; a form may.
        Text in an article or main part goes first.
        """
        count = len(self.parent)
        hidden, in_article, body, size = [False] * count, [False] * count, [0] * count, [0] * count
        for k in range(1, count):
            up, article = self.parent[k], self.tag[k] in ("article", "main")
            hidden[k] = hidden[up] or self.tag[k] in HIDDEN
            in_article[k] = in_article[up] or article
            body[k] = k if article or self.other[k] else body[up]
        for block, pieces in self.runs:
            bare = self.other[block] and self.tag[block] != "form"
            for k, text, linked in pieces:
                if not linked and not hidden[k] and not bare and body[k] == body[block]:
                    size[body[k]] += len(text.strip())
        holder = max(range(count), key=lambda k: (in_article[k] and size[k] > 0, size[k], -k))
        out = self.other[:]
        while holder > 0:
            out[holder] = False
            holder = self.parent[holder]
        for k in range(1, count):
            out[k] = out[k] or out[self.parent[k]]
        return out

    def main_text(self) -> str:
        """Text of the article, one line per run."""
        count, parent = len(self.parent), self.parent
        out = self._left_out() if any(self.other) else self.other
        texts = [" ".join(unescape("".join(t for k, t, _ in pieces if not out[k])).split()) for _, pieces in self.runs]
        chars, links, tags = [0] * count, [0] * count, [0] * count
        for (block, pieces), text in zip(self.runs, texts):
            chars[block] += len(text)
            links[block] += min(sum(len(t) for k, t, linked in pieces if linked and not out[k]), len(text))
        for k in range(count - 1, 0, -1):
            if not out[k]:
                up = parent[k]
                chars[up], links[up], tags[up] = chars[up] + chars[k], links[up] + links[k], tags[up] + tags[k] + 1
        share = links[0] / max(chars[0], 1)
        density, sums = [0.0] * count, [0.0] * count
        for k in range(count - 1, -1, -1):
            c, linked, plain = chars[k], max(links[k], 1), max(chars[k] - links[k], 1)
            if c:
                density[k] = c / max(tags[k], 1) * log(c / linked + 1) / log(log(c / plain * links[k] + share * c + e) + e)
            sums[k] = sums[k] or density[k]  # a block without children stands for itself
            if k:
                sums[parent[k]] += density[k]
        core = max(range(count), key=lambda k: (sums[k], -k))
        inside = self._around(core, density, chars, links)
        return "\n".join(t for (block, _), t in zip(self.runs, texts) if t and inside[block])

    def _around(self, core: int, density: list[float], chars: list[int], links: list[int]) -> list[bool]:
        """Which blocks belong to the article that holds block ``core``.

        An article element counts whole. Elsewhere the blocks beside the core
        and beside those around it are taken too, if their densest part is no
        thinner than all blocks around the core. Headings go with what follows
        them, but a second main headline does not.
        """
        count, parent, tag = len(self.parent), self.parent, self.tag
        around = [core]
        while around[-1]:
            around.append(parent[around[-1]])
        least = min(density[k] for k in around)
        within: list[list[int]] = [[] for _ in range(count)]
        dense, headed, titled = density[:], [0] * count, [False] * count  # densest part, characters in headings, whether with an h1
        for k in range(count - 1, 0, -1):
            up = parent[k]
            if chars[k]:
                within[up].insert(0, k)
                headed[k] = chars[k] if tag[k] in HEADINGS else headed[k]
                titled[k] = titled[k] or tag[k] == "h1"
                dense[k] = 0.0 if 2 * links[k] > chars[k] else dense[k]
                dense[up], headed[up], titled[up] = max(dense[up], dense[k]), headed[up] + headed[k], titled[up] or titled[k]
        articles = [k for k in around if tag[k] == "article"]
        if not articles:  # the core may be what holds the article: then nearly all of its text is there
            inner = [k for k in range(core + 1, count) if tag[k] == "article" and 2 * (chars[k] - links[k]) > chars[core] - links[core]]
            articles = [k for k in inner if self._is_in(k, core)][:1]
        top = articles[-1] if articles else core
        inside, title = [False] * count, titled[top]

        def take(block: int) -> None:
            waiting = [block]
            while waiting:
                k = waiting.pop()
                inside[k] = True
                waiting += [c for c in within[k] if c in path or density[c] >= least or headed[c] or not (
                    2 * links[c] > chars[c] or tag[c] == "article")]

        path = {*around, *articles}
        take(top)
        at = top
        while at:
            up, follows = parent[at], False
            for k in reversed(within[up]):
                if k == at:
                    follows = True
                elif headed[k] == chars[k]:
                    if follows and not (titled[k] and title) and (titled[k] or not articles):
                        take(k)
                        title = title or titled[k]
                else:
                    follows = not articles and tag[k] != "article" and dense[k] >= least
                    if follows:
                        take(k)
            own = chars[up] - sum(chars[k] for k in within[up])
            inside[up] = not articles and own * log(own + 1) >= least > 0
            at = up
        return inside

    def _is_in(self, block: int, outer: int) -> bool:
        while block > outer:
            block = self.parent[block]
        return block == outer


def with_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, or one with nothing but left-out parts, has an empty
    text. Text without any markup is returned whole. Repeated rows are read
    each; other columns are ignored; an empty table gives an empty result.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in rows:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [Page(h.as_py() or "").main_text() for h in batch.column(2)]
                yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(batches, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(spark.read.parquet(f"{tables_root}/pages.parquet"))
