"""Main text of web pages, with each site's template removed.

Menus, footers, adverts and the like are known by their tag, class or id.  A telling
word within a longer name, as in ``content-sidebar-wrap``, counts only for elements
that do not hold the page's article or main text.
What a site repeats without naming it so is found by counting: every element
subtree is hashed, hashes are counted per host, and subtrees that recur on many
pages of their host are deleted.  Single paragraphs and headings of an article stay
even then, and so does any subtree with most of a page's text, since that is
a copied article and no template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.joins import join_sized
from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|textarea|noscript|iframe|template)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
  | <[!?/][^>]*+(?:>|\Z)
""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=\s*(?:$|/|=|\s[a-z]))|style\s*=\s*["'][^"']*display\s*:\s*none""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_LEFT_OUT = frozenset("aside button dialog dir footer form head header menu nav object select svg title".split())
# Words in a class, id or role that mark an element as no part of the article.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices notification paywall popup promo related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
# Words beside "comment" that tell of a setting, as in ``comments-open``, and not of a list of comments.
_SETTINGS = frozenset("open closed no has with without enabled disabled on off allow allowed".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th tr blockquote article main body html".split())
_SAME_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                "th": ("td", "th"), "option": ("option",)}
_LISTS = frozenset("ul ol dl table select".split())
_CARDS = 4  # articles with less than this part of the other text are cards
_SHORT = 25  # characters; a cell or line below that, such as "Yes", recurs by chance


def _left_out(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element is no part of the article, by its tag, class, id or role; None if just a part of a name says so.

    Within an article, a header is its title.
    """
    telling = _LEFT_OUT_NAMES - {"header"} if in_article else _LEFT_OUT_NAMES
    if tag in _LEFT_OUT and not (in_article and tag == "header"):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = _name_words(attributes)
    if _HIDDEN.search(attributes) or any(len(words) == 1 and words[0] in telling for words in names):
        return True
    return None if tag not in ("article", "main") and any(w in telling for n in names for w in n) else False


def _name_words(attributes: str) -> list[list[str]]:
    """The words of every class, id and role of an element."""
    return [re.findall("[a-z]+", name) for x in _NAMES.findall(attributes) for name in "".join(x).lower().split()]


def _lists_comments(attributes: str) -> bool:
    """Whether a compound name, such as ``comment-list``, says that an element holds reader comments."""
    return any({"comment", "comments"} & set(n) and not _SETTINGS & set(n) for n in _name_words(attributes))


class _Parts:
    """The text sizes of a page by innermost element with an unclear name, or article within one.

    Elements are known by their place in the page; -1 stands for the page itself.
    """

    def __init__(self) -> None:
        self.unclear: set[int] = set()
        self.parents: dict[int, int] = {}
        self.sizes = {-1: 0}
        self.articles: list[int] = []
        self.comments: set[int] = set()
        self.has_main = False

    def add(self, place: int, parent: int, unclear: bool, comments: bool) -> int:
        self.parents[place], self.sizes[place] = parent, 0
        if unclear:
            self.unclear.add(place)
        if comments or parent in self.comments:
            self.comments.add(place)
        return place

    def aside(self) -> frozenset[int]:
        """The unclear elements without the page's only article and without any large part of its text.

        Comments are no part of that text, however long they are.
        """
        sizes = {place: size for place, size in self.sizes.items() if place not in self.comments}
        most, held = max(sizes.values()), set()
        for place in self.sizes:
            if 4 * sizes.get(place, -1) >= most or self.articles == [place]:
                while place != -1 and place not in held:
                    held.add(place)
                    place = self.parents[place]
        return frozenset(self.unclear - held)


def read_page(html: str, template: frozenset[int] = frozenset()) -> tuple[str, list[int]]:
    """The main text of a page, and the hashes of the subtrees that a template could hold.

    Subtrees whose hash is in ``template`` are deleted.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by a line end.
    The text of a ``main`` element counts alone, and so does that of ``article`` elements that hold
    most of the text.  If they hold little of it, they are cards that lead to other pages and don't count.
    """
    text, hashes, aside = _read(html, template, frozenset())
    return _read(html, template, aside)[:2] if aside else (text, hashes)


def _read(html: str, template: frozenset[int], aside: frozenset[int]) -> tuple[str, list[int], frozenset[int]]:
    """Text and hashes without the elements at the places ``aside``, and the places that should be in it."""
    page = _Parts()
    blocks: list[tuple[str, bool]] = []  # text, inside an article
    inline: list[str] = []
    stack: list[list] = [["", 0, False, [], False, -1]]  # tag, first block, left out, parts of the hash, article, part
    removable: list[tuple[int, int]] = []
    hashes: list[int] = []

    def close_block() -> None:
        text = " ".join("".join(inline).split())
        if text:
            blocks.append((text, stack[-1][4]))
        inline.clear()

    def close_element() -> None:
        tag, first, out, parts, article, _ = stack[-1]
        if tag not in _INLINE:
            close_block()
        stack.pop()
        if out or not parts:
            return
        found = xxhash.xxh64_intdigest("\0".join([tag, *parts])) >> 1
        short = tag in _TEXT_BLOCKS and sum(map(len, parts)) < _SHORT
        found = found | 1 if short else found & ~1
        stack[-1][3].append(str(found))
        if tag not in _INLINE and not (tag in _TEXT_BLOCKS and (article or tag in ("article", "main", "body", "html"))):
            hashes.append(found)
            if found in template:
                removable.append((first, len(blocks)))

    def add_text(raw: str) -> None:
        if raw and not stack[-1][2]:
            text = unescape(raw)
            inline.append(text)
            if not text.isspace():
                stack[-1][3].append(" ".join(text.split()))
                page.sizes[stack[-1][5]] += len(stack[-1][3][-1])

    at = 0
    for m in _TOKEN.finditer(html):
        add_text(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    while len(stack) > depth:
                        close_element()
                    break
                if stack[depth][0] in ("article", "main", "td", "th", "table") and tag in _INLINE:
                    break
            continue
        if tag not in _INLINE:
            closes = _SAME_CLOSES.get(tag, ()) or ("p",)
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in closes:
                    while len(stack) > depth:
                        close_element()
                    break
                if stack[depth][0] in _LISTS or stack[depth][0] not in _INLINE and closes == ("p",):
                    break
            close_block()
        if tag in _VOID:
            inline.append(" " if tag in ("br", "hr") else "")
            continue
        named = stack[-1][2] or m.start() in aside or _left_out(tag, m["attributes"], stack[-1][4])
        out, part, article = bool(named), stack[-1][5], not named and tag in ("article", "main")
        if named is None or article and part != -1:
            part = page.add(m.start(), part, named is None, named is None and _lists_comments(m["attributes"]))
        page.has_main |= article and tag == "main"
        if article and not stack[-1][4]:
            page.articles.append(part)
        stack.append([tag, len(blocks), out, [], stack[-1][4] or article, part])
    add_text(html[at:])
    while len(stack) > 1:
        close_element()
    close_block()

    sizes, deleted = [len(text) for text, _ in blocks], set()
    recurring = {k for first, end in removable if 2 * sum(sizes[first:end]) < sum(sizes) for k in range(first, end)}
    inside, outside = (sum(n for k, (n, (_, own)) in enumerate(zip(sizes, blocks)) if own is side and k not in recurring)
                       for side in (True, False))
    counts = {True} if inside >= outside or inside and page.has_main else {False} if _CARDS * inside < outside else {True, False}
    sizes = [n if own in counts else 0 for n, (_, own) in zip(sizes, blocks)]
    for first, end in removable:
        if 2 * sum(sizes[first:end]) < sum(sizes):
            deleted.update(range(first, end))
    return "\n".join(text for k, (text, own) in enumerate(blocks)
                     if k not in deleted and own in counts), hashes, page.aside()


def site_templates(pages: DataFrame, least_pages: int = 10, least_share: float = 0.2,
                   enough_pages: int = 100) -> DataFrame:
    """Per ``host``, the hashes of subtrees that recur on many of its pages.

    These are at least ``least_pages`` pages and ``least_share`` of the host's.  On ``enough_pages``
    a subtree is a template however large the host is, unless it is a single short line or cell.
    """

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, found) for host, html in zip(*(batch.column(c).to_pylist() for c in ("host", "html")))
                    for found in {0, *read_page(html)[1]}]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in
                                              enumerate((pa.string(), pa.int64()))], ["host", "subtree"])

    counts = (pages.mapInArrow(subtrees, "host string, subtree long")
              .groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
              .checkpoint())
    hosts = counts.where("subtree = 0").select("host", F.col("pages").alias("of_host"))  # 0 stands for the page itself
    recurs = (F.col("pages") >= least_share * F.col("of_host")) | (F.col("pages") >= enough_pages) & (F.col("subtree") % 2 == 0)
    return (counts.where("subtree <> 0").join(hosts, "host").where(recurs)
            .groupBy("host").agg(F.array_sort(F.collect_list("subtree")).alias("template")))


def page_texts(pages: DataFrame, least_pages: int = 10, least_share: float = 0.2) -> DataFrame:
    """The main text of every page; returns one row per input row.

    Columns: page_id, url, text and n_chars.  A null page or one without main text has
    the empty text.  Pages whose url is null or names no host share one template.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = site_templates(own.select("host", "html"), least_pages, least_share).checkpoint()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_page(html, frozenset(template or ()))[0]
                     for html, template in zip(*(batch.column(c).to_pylist() for c in ("html", "template")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (join_sized(own, templates, ["host"], "left")
            .select(F.col("page_id").cast("long"), "url", "html", "template")
            .mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def web_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return page_texts(load_table(spark, data_dir, "pages"))
