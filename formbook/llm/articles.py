"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_MAYBE_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup, and never article text.
RAW = frozenset("script style title textarea noscript iframe template xmp".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: An open element on the left ends where one on the right starts, within the same list or table.
ENDED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr tbody tfoot thead", "table"), "td": ("td th tr tbody tfoot", "table"), "th": ("td th tr tbody tfoot", "table"), "option": ("option", "select")}
#: Elements, and names in class, id and role, that mark what surrounds an article.
AROUND = frozenset("nav footer aside button select menu dialog svg canvas object audio video".split())
AROUND_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsored sponsor promo promotion banner sidebar navigation nav navbar menu breadcrumb breadcrumbs pagination pager"
    " footer masthead contentinfo complementary cookie cookies consent gdpr notice notices alert popup modal overlay dialog comment comments disqus replies respond"
    " share sharing social related recommended newsletter subscribe subscription signup login search toolbar widget skip".split()
)
#: Of these, what readers wrote; it may be longer than the article.
REMARKS = frozenset("comment comments disqus replies respond".split())
#: Words that only say where such a part stands or what it is made of: "left-sidebar", "comment-list".
PLACING = frozenset("site page main global left right top bottom upper lower primary secondary inner outer wrapper wrap container area box section block bar list item items post posts article link links button buttons slot unit form header user users reader readers visitor visitors guest guests thread threads".split())
ARTICLE = frozenset(("article", "main"))


class Node:
    __slots__ = ("around", "chars", "children", "link_chars", "link_tags", "name", "parts", "tags", "parent")

    def __init__(self, name: str, parent: Node | None, around: frozenset[str] = frozenset()):
        self.name, self.parent, self.parts, self.children, self.around = name, parent, [], [], around
        self.chars = self.tags = self.link_chars = self.link_tags = 0


def _hidden(attributes: str) -> bool:
    """Whether an attribute hides the element; what other attributes say does not count."""
    if not _MAYBE_HIDDEN.search(attributes):
        return False
    found = {m[1].lower(): (m[2] or "").strip("\"'").lower() for m in _ATTRIBUTE.finditer(attributes)}
    return "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")) is not None


def _surrounds(name: str, attributes: str, in_article: bool) -> bool:
    """Whether the element is never article text, whatever it holds."""
    return name in AROUND or name == "header" and not in_article or bool(attributes and name not in ("html", "body") and name not in ARTICLE and _hidden(attributes))


def _around(name: str, attributes: str, in_article: bool) -> frozenset[str]:
    """The words by which the element's names say that it surrounds an article.

    A name counts as a whole: "cookie-notice" and "left-sidebar" do, "has-sidebar" and "text-widget" do not.
    A form is such an element itself, but some servers wrap whole pages in one.
    """
    found: set[str] = {"form"} if name == "form" else set()
    if not attributes or name in ("html", "body") or name in ARTICLE:
        return frozenset(found)
    for m in _NAMED.finditer(attributes):
        for one in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.findall("[a-z]+", one))
            telling = words & AROUND_NAMES or words & {"header"} if not in_article else words & AROUND_NAMES
            if telling and words <= AROUND_NAMES | PLACING:
                found |= telling
    return frozenset(found)


def parse(page: str) -> Node:
    """The page's elements with their texts, without those that never hold an article."""
    root = here = Node("html", None)
    skipping: list[str] = []
    at, articles, lower = 0, 0, None
    while m := _TOKEN.search(page, at):
        if m.start() > at and not skipping:
            here.parts.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            if skipping:
                if name in skipping:
                    while skipping.pop() != name:
                        pass
                    continue
                if name not in ("body", "html", "article", "main"):
                    continue
                skipping.clear()
            node = here
            while node and node.name != name:
                node = node.parent
            if node and node.parent:
                while here is not node:
                    articles -= here.name in ARTICLE
                    here = here.parent
                articles -= here.name in ARTICLE
                here = here.parent
            continue
        if name in RAW:
            lower = lower or page.lower()
            end = lower.find(f"</{name}", at)
            at = len(page) if end < 0 else end
            skipping.append(name) if end >= 0 else None
            continue
        if skipping:
            if name not in VOID and not m[3].endswith("/"):
                skipping.append(name)
            continue
        here, left = _closed_before(name, here)
        articles -= left
        if name in VOID:
            here.parts.append("\n" if name == "hr" else " ")
            here.tags += 1
        elif _surrounds(name, m[3], articles > 0):
            here.parts.append("\n" if name in BLOCKS else " ")
            skipping.append(name)
        elif name not in ("html", "body") and not m[3].endswith("/"):
            node = Node(name, here, _around(name, m[3], articles > 0))
            here.parts.append(node)
            here.children.append(node)
            here = node
            articles += name in ARTICLE
    if not skipping:
        here.parts.append(page[at:])
    return root


def _closed_before(name: str, here: Node) -> tuple[Node, int]:
    """Where an element ``name`` belongs, after what it ends implicitly; the articles left by that."""
    node, wanted, left = here, None, 0
    while node.parent:
        if node.name == "p" and name in BLOCKS or node.name in ENDED_BY and name in ENDED_BY[node.name][0].split():
            wanted = node
        if node.name in ENDED_BY and name in ENDED_BY[node.name][1].split() or node.name in ("table", "ul", "ol", "dl", "select", "div", "section", "article"):
            break
        node = node.parent
    if wanted is None:
        return here, 0
    while here is not wanted.parent:
        left += here.name in ARTICLE
        here = here.parent
    return here, left


def _without_surroundings(root: Node) -> None:
    """Take out the elements whose names say that they surround an article.

    One that holds the article element is a wrapper and stays; so does one with most of the page's
    unlinked text, unless the page has an article element elsewhere.
    """
    nodes = [(root, False, False)]  # with whether it stands in a link, and in an article
    for node, linked, inside in nodes:
        nodes.extend((x, linked or x.name == "a", inside or x.name in ARTICLE) for x in node.children)
    if not any(node.around for node, *_ in nodes):
        return
    plain: dict[int, int] = {}
    holds: set[int] = set()
    for node, linked, _ in reversed(nodes):
        own = 0 if linked else sum(len("".join(p.split())) for p in node.parts if not isinstance(p, Node))
        plain[id(node)] = own + sum(plain[id(x)] for x in node.children)
        if node.name in ARTICLE or any(id(x) in holds for x in node.children):
            holds.add(id(node))

    def wraps(node: Node, inside: bool) -> bool:
        if node.around & REMARKS:
            return False
        most = 2 * plain[id(node)] > plain[id(root)]
        return most if inside or id(root) not in holds else id(node) in holds

    for node, _, inside in nodes:
        out = {id(x) for x in node.children if x.around and not wraps(x, inside)}
        if out:
            node.parts = [("\n" if p.name in BLOCKS else " ") if isinstance(p, Node) and id(p) in out else p for p in node.parts]
            node.children = [x for x in node.children if id(x) not in out]


def _measure(root: Node) -> list[Node]:
    """All nodes, parents first, with characters and tags of their subtrees."""
    nodes, at = [root], 0
    while at < len(nodes):
        nodes.extend(nodes[at].children)
        at += 1
    for node in reversed(nodes):
        node.parts = [p if isinstance(p, Node) else html.unescape(p) for p in node.parts]
        node.chars += sum(len("".join(p.split())) for p in node.parts if not isinstance(p, Node))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    return nodes


def _density(node: Node, body: Node) -> float:
    """Characters per tag, lowered by the share of linked characters and tags."""
    if not node.chars:
        return 0.0
    chars, links, tags = node.chars, max(1, node.link_chars), max(1, node.tags)
    plain = max(1, chars - node.link_chars)
    base = math.log(chars / plain * node.link_chars + body.link_chars / max(1, body.chars) * chars + math.e)
    return chars / tags * math.log(max(1.0, chars / links * tags / max(1, node.link_tags)) + 1) / math.log(base + 1)


def _text(node: Node) -> str:
    """The subtree's blocks in page order, one a line; white space inside a block is one space."""
    lines, pending, todo = [], [], [node]
    while todo:
        part = todo.pop()
        if isinstance(part, Node):
            ends = [_BREAK] if part.name in BLOCKS else []
            todo.extend(reversed([*ends, *part.parts, *ends]))
        elif part is _BREAK or part == "\n":
            lines.append(" ".join("".join(pending).split()))
            pending = []
        else:
            pending.append(part)
    lines.append(" ".join("".join(pending).split()))
    return "\n".join(x for x in lines if x)


_BREAK = object()


def main_text(page: str | None) -> str:
    """The article's text: the subtree whose children are densest in total.

    The lowest density between that subtree and the page's root is the threshold: subtrees beside
    the path that reach it, and a main heading, belong to the same article. An enclosing ``article`` or ``main`` element
    is taken whole. A page without text gives an empty string.
    """
    if not page:
        return ""
    root = parse(page)
    _without_surroundings(root)
    nodes = _measure(root)
    if not root.chars:
        return ""
    density = {id(x): _density(x, root) for x in nodes}
    total = {id(x): sum(density[id(c)] for c in x.children) or density[id(x)] * (not x.children) for x in nodes}
    best = max(nodes, key=lambda x: total[id(x)])
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.name in ARTICLE:
            return _text(node)
    least = min(density[id(x)] for x in path)
    for node in reversed(path[1:]):
        if sum(density[id(c)] >= least or c.name == "h1" for c in node.children) > 1:
            return _text(node)
    return _text(best)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(x.as_py()) for x in batch.column("html")]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are left out; character references are decoded. Null and empty pages, and pages without an
    article, give an empty text. Repeated rows are extracted like others; other columns are ignored.
    """
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every stored page."""
    return extract_articles(spark.read.parquet(f"{source_dir}/pages.parquet"))
