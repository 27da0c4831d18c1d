"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's element tree, with runs of alike siblings
folded into one, is aligned to the host's commonest tree by simple tree matching: the largest
set of nodes with equal labels that keeps parents and order. Over all pages of the host, an
aligned node whose text never changes belongs to the template, and so does a block of text that
recurs on most pages having its place; a node whose text varies is a slot for content. The article
is the text of all such slots but those that a tag, role or class marks as another part of the page.
Where the template has article elements, it is only what stands between them and the headline;
where it has none, slots of links and short slots beside the paragraphs are left out as well. A mark
is only a hint: it never takes away an element that holds the article.
"""

from __future__ import annotations

import os
import re
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.plans.workspace import written

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's text.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video select textarea button".split())
ASIDE = frozenset("nav footer aside form menu dialog header".split())
ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog toolbar".split())
# Words of class and id names that mark other parts of a page.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu
    breadcrumb breadcrumbs sidebar aside footer header masthead topbar comment comments reply replies disqus discussion cookie cookies
    consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social related
    recommended widget toolbar pagination pager skip""".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
ARTICLE = ("article", "main")
PLAIN = ("div", "section", "td", "body")
# What is known of a place in the outline: its text's least and greatest hash, pages, characters, and those in links.
SLOT = ("path", "least", "most", "pages", "chars", "linked")
# Words that mark a header, which may hold the article's headline, and words that say that it does.
HEADERS = frozenset("header masthead banner".split())
HEADLINES = frozenset("entry post article story headline".split())
REPLIES = frozenset("comment comments reply replies".split())
# Words that say nothing about what an element holds.
NEUTRAL = frozenset("""area bar block body bottom box btn button buttons container content form group holder icons inline inner item items left
    link links list module outer panel posts right row section slot sm md lg title top unit wrap wrapper""".split())
# An open element of the first kind ends where one of the second begins.
ENDS = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
        "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}}
WITHIN = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "p": {"td", "th", "button"}}
# Comments, end tags, start tags and declarations; then what a start tag holds up to its end. Nothing here
# gives back what it has read, so no page takes more than a few passes.
MARKUP = re.compile(r"<!--|</([a-zA-Z][^\s/>]*+)|<([a-zA-Z][^\s/>]*+)|<[!?/]")
ATTRIBUTES = re.compile(r"""((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+)>""")
ANY_END = re.compile(r"([^>]*+)>")
ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
# Open elements that a page's outline tells apart, and classes among the children of one.
DEPTH = 100
LABELS = 100
# From how many pages on text that never changes counts as part of the template.
TEMPLATE_PAGES = 4


OTHER, HEADER = ".!", ".^"


def other_part(tag: str, named: dict[str, str | None], inside: bool) -> str:
    """The mark of an element that seems to be something else than the article; empty for others.
    `inside` tells whether an article element is open."""
    words = {w for k in ("class", "id") for w in re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", named.get(k) or "").lower())}
    hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in (named.get("style") or "").replace(" ", "")
    if hidden or (named.get("role") or "").lower() in ROLES or (tag in ASIDE and tag != "header"):
        return OTHER
    if tag in ("html", "body", "main"):
        return ""
    if tag == "article":
        return OTHER if words & REPLIES else ""
    # An article's own header holds its headline.
    if tag == "header" or (words & MARKS and words & MARKS <= HEADERS):
        return "" if inside or words & HEADLINES else HEADER
    # Inside an article, a name like share-price may speak of the text.
    return OTHER if words & MARKS and (not inside or {w for w in words if w and not w.isdigit()} <= MARKS | NEUTRAL) else ""


def marked(label: str) -> bool:
    return label.endswith((OTHER, HEADER))


@dataclass
class Open:
    """An open element: its path, whether it is left out, in a link, in an article, and how many
    elements too deep to be told apart are open inside, by tag."""

    tag: str
    path: tuple[str, ...]
    out: bool
    link: bool
    article: bool
    inside: dict[str, int] = field(default_factory=dict)


class Blocks:
    """Splits a page into blocks of text: (path, text, characters inside links), the path naming the
    block elements around it. Elements that never hold text are left out. The label of an element
    marked as something else than the article ends in OTHER, or in HEADER if it is a header. Article
    elements also give an empty block, so that they are known where they have no text.

    Reads any page in one pass. Below DEPTH open elements, text belongs to the deepest of them, unless
    a hidden, marked or article element begins; they are told apart at any depth."""

    def __init__(self) -> None:
        self.open: list[Open] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        # Text since the last block's start or end. Marked parts of a line have paths of their own.
        self.text: dict[tuple[str, ...], list[str]] = {}
        self.linked: dict[tuple[str, ...], int] = {}
        self.labels: dict[tuple[str, ...], set[str]] = {}

    def read(self, html: str) -> None:
        at, tag_end = 0, ATTRIBUTES
        while found := MARKUP.search(html, at):
            self.add(unescape(html[at:found.start()]))
            at = found.end()
            if found[0] == "<!--":
                at = html.find("-->", found.start() + 2) + 3
                if at < 3:  # what is never closed goes on to the end of the page
                    return self.flush()
                continue
            end = tag_end.match(html, at) if found[2] else None
            if end is None:
                if found[2]:
                    tag_end = ANY_END  # a quote never ends: from here on, a tag ends at the first bracket
                end = ANY_END.match(html, at)
                if end is None:
                    return self.flush()
            at = end.end()
            if found[1]:
                self.close(found[1].lower())
            elif found[2]:
                tag = found[2].lower()
                self.start(tag, end[1])
                if tag in ("script", "style"):
                    close = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                    if close is None:
                        return self.flush()
                    at = close.start()
        self.add(unescape(html[at:]))
        self.flush()

    def flush(self) -> None:
        for path, parts in self.text.items():
            if text := " ".join("".join(parts).split()):
                self.blocks.append((path, text, self.linked.get(path, 0)))
        self.text, self.linked = {}, {}

    def add(self, data: str) -> None:
        if not data or self.open and self.open[-1].out:
            return
        path = self.open[-1].path if self.open else ()
        self.text.setdefault(path, []).append(data)
        if self.open and self.open[-1].link:
            self.linked[path] = self.linked.get(path, 0) + len(data)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.flush()
            for i in range(len(self.open) - 1, -1, -1):
                opened = self.open[i].tag
                if tag in ENDS.get(opened, ()):
                    del self.open[i:]
                elif opened in BLOCKS and (opened in WITHIN.get(tag, BLOCKS) or opened not in ENDS):
                    break
        if tag == "br":
            self.add(" ")
        if tag in VOID:
            return
        above = self.open[-1] if self.open else Open("", (), False, False, False)
        label = tag
        named = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        if named or tag in ASIDE:
            # Numbers in a class name mostly tell pages apart, not parts of a page.
            first = re.sub(r"[0-9]+", "#", " ".join((named.get("class") or "").split()[:1])).replace("/", "|")
            seen = self.labels.setdefault(above.path, set())
            if first and (len(seen) < LABELS or f"{tag}.{first}" in seen):
                label = f"{tag}.{first}"
                seen.add(label)
            label += other_part(tag, named, above.article)
        is_new = tag in HIDDEN and not above.out or marked(label) and not (above.path and marked(above.path[-1])) or tag in ARTICLE and not above.article
        if len(self.open) >= DEPTH and not is_new:
            self.open[-1].inside[tag] = self.open[-1].inside.get(tag, 0) + 1
            return
        path = (*above.path, label) if tag in BLOCKS or marked(label) else above.path
        self.open.append(Open(tag, path, above.out or tag in HIDDEN, above.link or tag == "a", above.article or tag in ARTICLE))
        if tag in ARTICLE and not self.open[-1].out:
            self.blocks.append((path, "", 0))

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.open and self.open[-1].inside.get(tag):
            self.open[-1].inside[tag] -= 1
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                # An inline end tag doesn't close blocks, which a page may have left open inside.
                if tag in BLOCKS or not any(o.tag in BLOCKS for o in self.open[i:]):
                    del self.open[i:]
                else:
                    del self.open[i]
                return


def linked_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    parser = Blocks()
    parser.read(html)
    return parser.blocks


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    return [(path, text) for path, text, _ in linked_blocks(html)]


Tree = tuple  # (label, (child, ...)), alike siblings folded into one


def tree_of(paths: Iterable[tuple[str, ...]]) -> Tree:
    """The folded tree that the paths span, children in order of appearance."""
    root: dict = {}
    for path in paths:
        node = root
        for label in path:
            node = node.setdefault(label, {})

    def frozen(label: str, node: dict) -> Tree:
        return label, tuple(frozen(k, v) for k, v in node.items())

    return frozen("", root)


def matched(a: Tree, b: Tree) -> tuple[int, dict[tuple[str, ...], tuple[str, ...]]]:
    """Simple tree matching: the size of the largest match of two trees, and which path of `a`
    goes with which path of `b`. Nodes match if their tags are equal, both or neither are marked as
    other parts, and their parents match; siblings keep their order."""
    if a[0].split(".")[0] != b[0].split(".")[0] or marked(a[0]) != marked(b[0]):
        return 0, {}
    pairs = [[matched(x, y) for y in b[1]] for x in a[1]]
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, row in enumerate(pairs):
        for j, (size, _) in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size)
    found, i, j = {(): ()}, len(a[1]), len(b[1])
    while i and j:
        size, inner = pairs[i - 1][j - 1]
        if size and best[i][j] == best[i - 1][j - 1] + size:
            found |= {(a[1][i - 1][0], *p): (b[1][j - 1][0], *q) for p, q in inner.items()}
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[-1][-1], found


def block_key(path: str, text: str) -> int:
    """A number for a text in its place, from 63 bits of a hash."""
    import xxhash

    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "surrogatepass")) >> 1


def host(url: str) -> F.Column:
    """The URL's host name in lower case; empty for null or where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of `pages`: `id_col`, `url_col` and text, the article's blocks in page order
    with a line feed between them; empty if there is none. White space inside a block is one space.

    Null pages count as empty. Pages whose host is unknown or has few pages have no template to
    learn; there all text that isn't marked as another part counts as varying. Repeated rows stay. Other columns are
    ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"), host(url_col).alias("host"))

    def outline(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, html in zip(batch["host"], batch["html"]):
                found = linked_blocks(html)
                texts: dict[str, list[str]] = {}
                linked: dict[str, int] = {}
                for path, text, in_links in found:
                    texts.setdefault("/".join(path), []).append(text)
                    linked["/".join(path)] = linked.get("/".join(path), 0) + in_links
                shape = "\n".join(texts)
                # Copies of a page share its longest blocks, and say nothing about the template.
                page = block_key("", "\n".join(sorted((t for _, t, _ in found), key=lambda t: (-len(t), t))[:3]))
                out += [(name, shape, path, block_key("", "\n".join(t)), sum(map(len, t)), linked[path], page, block_key(path, ""),
                         list({block_key(path, text) for text in t if text})) for path, t in texts.items()]
            yield pd.DataFrame(out, columns=["host", "shape", "path", "text", "chars", "linked", "page", "slot", "blocks"])

    # Pages without a known host have no template in common.
    outlines = written(rows.where("host <> ''").select("host", "html").mapInPandas(
        outline, "host string, shape string, path string, text long, chars long, linked long, page long, slot long, blocks array<long>"), "page-outlines")
    # Partial sums leave a row per host, shape and path, however many pages a host has.
    sums = [F.min("least").alias("least"), F.max("most").alias("most"), *[F.sum(c).alias(c) for c in ("pages", "chars", "linked")]]
    slots = outlines.select("host", "shape", "path", F.col("text").alias("least"), F.col("text").alias("most"), F.lit(1).alias("pages"), "chars", "linked")
    shapes = written(slots.groupBy("host", "shape", "path").agg(*sums).groupBy("host", "shape").agg(
        F.max("pages").alias("pages"), F.collect_list(F.struct(*SLOT)).alias("slots")), "page-shapes")
    commonest = shapes.groupBy("host").agg(F.min(F.struct(-F.col("pages"), "shape"))["shape"].alias("goal"), F.sum("pages").alias("of_pages"))

    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, shape, goal, of_pages, found in zip(*(batch[c] for c in ("host", "shape", "goal", "of_pages", "slots"))):
                pairs = matched(tree_of(paths_of(shape)), tree_of(paths_of(goal)))[1]
                out += [(name, goal, of_pages, "/".join(pairs[at]), *[slot[c] for c in SLOT[1:]])
                        for slot in found for at in paths_of(slot["path"]) if at in pairs]
            yield pd.DataFrame(out, columns=["host", "goal", "of_pages", *SLOT])

    # Every shape is aligned with the host's commonest one, in any task; their sums have a row per path of that one.
    aligned = shapes.join(commonest, "host").mapInPandas(
        align, "host string, goal string, of_pages long, path string, least long, most long, pages long, chars long, linked long")
    places = aligned.groupBy("host", "goal", "of_pages", "path").agg(*sums)
    # On how many different pages each block stands in its slot; the slot's own key counts them all.
    counts = written(outlines.select(F.xxhash64("host").alias("site"), "slot", "page", F.explode(F.concat(F.array("slot"), "blocks")).alias("block"))
                     .groupBy("site", "slot", "block").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES), "block-pages")
    having = counts.where("block = slot").select("site", "slot", F.col("pages").alias("having"))
    recurring = (counts.where("block <> slot").join(having, ["site", "slot"]).where("2 * pages > having")
                 .groupBy("site").agg(F.collect_set("block").alias("recurring")))

    def induce(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(group["host"].iloc[0], *template(group))], columns=["host", "shape", "article", "kept", "constant"])

    templates = written(places.groupBy("host").applyInPandas(induce, "host string, shape string, article string, kept array<string>, constant array<string>")
                        .withColumn("site", F.xxhash64("host")).join(recurring, "site", "left").drop("site"), "templates")

    def text_of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict = {}  # alignments of this batch's pages
            texts = [article(blocks(html), *learned, known)
                     for html, *learned in zip(*(batch[c] for c in ("html", "shape", "article", "kept", "constant", "recurring")))]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(templates, "host", "left").select("id", "url", "html", "shape", "article", "kept", "constant", "recurring")
            .mapInPandas(text_of, f"id {kind}, url string, text string")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text"))


def paths_of(shape: str) -> list[tuple[str, ...]]:
    return [tuple(p.split("/")) if p else () for p in shape.split("\n")]


def template(slots: pd.DataFrame) -> tuple[str, str, list[str], list[str]]:
    """The commonest shape of a host's pages, the path in it that holds the article, the marked
    paths that are part of the article all the same, and the paths whose text isn't the article's.
    `slots` has a row per path of that shape, with what all pages have there."""
    pages, shape = int(slots["of_pages"].iloc[0]), slots["goal"].iloc[0]
    seen = {paths_of(path)[0]: slot for path, *slot in zip(*(slots[c] for c in SLOT))}
    # Text on nearly every page that never changes, while other text does, is the template's.
    varies = any(least != most for least, most, *_ in seen.values())
    constant = {p for p, (least, most, n, _, _) in seen.items() if varies and least == most and n >= max(TEMPLATE_PAGES, 0.8 * pages)}
    chars = {p: 0 if p in constant else slot[3] for p, slot in seen.items()}
    learned = pages >= TEMPLATE_PAGES
    if learned and not any(is_article(p) for p in chars):
        beside = set(beside_article(chars, {p: slot[4] for p, slot in seen.items()}))
        constant |= beside
        chars |= dict.fromkeys(beside, 0)
    kept = kept_marks(chars, learned)
    return shape, "/".join(region(chars, kept)), sorted("/".join(p) for p in kept), sorted("/".join(p) for p in constant)


def beside_article(chars: dict[tuple[str, ...], int], linked: dict[tuple[str, ...], int]) -> list[tuple[str, ...]]:
    """Places that vary like an article's but don't read like one, for hosts that mark no article: most
    of their text is in links, as in menus; or it stands in a plain container and is short, as adverts
    and notices are, while paragraphs hold the host's text."""
    menus = [p for p, n in chars.items() if 2 * linked[p] > n]
    told = max((n for p, n in chars.items() if p and p[-1].split(".")[0] == "p" and p not in menus), default=0)
    return menus + [p for p, n in chars.items() if p and p[-1].split(".")[0] in PLAIN and 5 * n < told and p not in menus]


def totals(chars: dict[tuple[str, ...], int]) -> dict[tuple[str, ...], int]:
    """The characters in every element, those of the elements inside included."""
    total: dict[tuple[str, ...], int] = {(): 0}
    for path, n in chars.items():
        for i in range(len(path) + 1):
            total[path[:i]] = total.get(path[:i], 0) + n
    return total


def is_article(path: tuple[str, ...]) -> bool:
    return bool(path) and path[-1].split(".")[0] in ARTICLE and not marked(path[-1])


def visible(path: tuple[str, ...], kept: Container[tuple[str, ...]]) -> bool:
    """Whether no mark on the path takes it out of the article."""
    return all(not marked(label) or path[:i] in kept for i, label in enumerate(path, 1))


def kept_marks(chars: dict[tuple[str, ...], int], learned: bool) -> set[tuple[str, ...]]:
    """The marked elements that can't be left out: those around the article element or, where
    there is none, around most of the text. If `chars` was `learned` from many pages, and so
    counts only text that varies, it also tells headers with a headline from those of the site, and
    article elements that hold next to nothing don't count."""
    total = totals(chars)
    marks = [p for p in total if p and marked(p[-1])]
    named = [p for p in total if is_article(p)]
    kept: set[tuple[str, ...]] = set()
    if named and not any(visible(p, ()) for p in named):
        best = max(named, key=lambda p: (total[p], -len(p)))
        kept |= {p for p in marks if best[:len(p)] == p}
    held = max((total[p] for p in named if visible(p, kept)), default=0)
    if not named or (learned and 10 * held < total[()]):
        kept |= {p for p in marks if 2 * total[p] > total[()]}
    if learned:
        kept |= {p[:i] for p, n in chars.items() if n and p and p[-1].split(".")[0] == "h1"
                 for i, label in enumerate(p, 1) if label.endswith(HEADER)}
    return kept


def region(chars: dict[tuple[str, ...], int], kept: Container[tuple[str, ...]]) -> tuple[str, ...]:
    """The path of the smallest element that holds all article elements and headlines, or the whole
    page where nothing says that it is an article."""
    total = totals({p: n for p, n in chars.items() if visible(p, kept)})
    named = [p for p in total if is_article(p)]
    mains = [p for p in named if p[-1].split(".")[0] == "main"]
    held = max((total[p] for p in mains), default=0)
    # Articles outside the main element only point to other pages, unless they hold most of the text.
    if mains and 2 * held >= sum(total[p] for p in named if not any(is_article(p[:i]) for i in range(1, len(p)))):
        named = mains
    headlines = [p for p in total if p and p[-1].split(".")[0] == "h1" and total[p]]
    return tuple(os.path.commonprefix(named + headlines)) if named else ()


def article(found: list[tuple[tuple[str, ...], str]], shape: str | None, root: str | None, kept: Iterable[str] | None,
            constant: Iterable[str] | None, recurring: Iterable[int] | None, known: dict) -> str:
    """The blocks of a page that its host's template places in the article. Where the page doesn't
    have that part, it is its own template."""
    own = "\n".join(dict.fromkeys("/".join(p) for p, _ in found))
    if (shape, own) not in known:
        known[shape, own] = matched(tree_of(paths_of(own)), tree_of(paths_of(shape)))[1] if shape is not None else {}
    pairs = known[shape, own]
    left_out = set(constant) if constant is not None else set()
    again = set(recurring) if recurring is not None else set()
    varying = [(path, "" if "/".join(pairs.get(path, ("",))) in left_out or again and block_key("/".join(path), text) in again else text)
               for path, text in found]
    # What the template doesn't have is judged by the page alone.
    chars: dict[tuple[str, ...], int] = {}
    for path, text in varying:
        chars[path] = chars.get(path, 0) + len(text)
    of_host = {tuple(p.split("/")) for p in kept} if kept is not None else set()
    marks = {p for p in kept_marks(chars, False) if p not in pairs} | {p for p, q in pairs.items() if q in of_host}
    goal = tuple(root.split("/")) if root else ()
    start = next((p for p, q in pairs.items() if q == goal), None)
    if start is None or any(is_article(p) and p not in pairs for p in chars):
        start = region(chars, marks)
    return "\n".join(text for path, text in varying if text and path[:len(start)] == start and visible(path, marks))
