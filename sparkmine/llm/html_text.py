"""Main text of web pages, by the container that most pages of a host agree on.

Each page scores its containers by the running text in them. The scores are added up for each host and
generalised path (tags and classes from the root, digits left out). Then every page gives the text of the
article around its containers on the host's winning path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import add_columns, bound_batches
from sparkmine.operators.skew import salted_join, split_keys
from sparkmine.workspace import cut_lineage

#: What a container passes on to the one around it, for each character of text.
PASSED_ON = 0.95
#: Pages of one host that are worth a task of their own.
HOST_PAGES = 100

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: An attribute's name and its value in double, single or no quotes.
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")

#: Elements that run within a block's text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
_ASIDE = frozenset("nav footer aside form head menu dialog button select object audio video canvas map".split())
#: Parts of class names and ids that mark menus, notices, adverts, comments and the like.
_MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer login masthead menu modal nav navbar navigation newsletter notice notification pager pagination"
    " popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
#: Those whose text can be longer than the article's.
_OWN_TEXT = frozenset("comment comments consent cookie cookies disqus related recommended replies reply respond".split())
#: Parts of class names that tell how a page is laid out, not what an element holds.
_LAYOUT = re.compile(r"(?<![a-z])(?:with|without|has|no|elementor)[-_]+[a-z]+")
#: Elements that end an open one of the same kind.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table tbody thead tr td th".split())


#: Between the steps of a path; names hold no white space but blanks.
_STEP = "\n"
_PAGE = frozenset(("html", "body"))
#: Elements of running text and headings.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figure figcaption".split())

#: The generalised path to a block of text, its text, and how much of it is in links.
Block = tuple[tuple[str, ...], str, int]


def _values(attributes: str, names: tuple[str, ...]) -> list[str]:
    """The values of the attributes with one of ``names``."""
    return [m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes) if m[1].lower() in names]


def _is_aside(tag: str, within_article: bool) -> bool:
    return tag in _ASIDE or (tag == "header" and not within_article)


def _marks(tag: str, attributes: str, within_article: bool) -> set[str]:
    """Words in an element's class, id and role that mark it as something beside the article."""
    if not attributes or tag in ("html", "body", "main"):
        return set()
    names = (re.sub(r"([a-z])([A-Z])", r"\1-\2", v).lower() for v in _values(attributes, ("class", "id", "role")))
    each = [{*re.split(r"[^a-z]+", part)} - {""} for name in names for part in _LAYOUT.sub(" ", name).split()]
    if tag in _INLINE or tag in _PROSE:
        # One word among others says little about a sentence or paragraph, as in "market-share".
        each = [part for part in each if part <= _MARKS]
    words = {w for part in each for w in part}
    return words & _MARKS | (words & {"header"} if not within_article else set())


def _ends_block(html: str, at: int, tag: str) -> bool:
    """Whether no more text follows in its block behind the inline element whose content starts at ``at``.
    A link counts as part of its sentence."""
    if tag == "a":
        return False
    depth = 1
    for found in _TAG.finditer(html, at):
        if not depth and html[at : found.start()].strip():
            return False
        at = found.end()
        name = (found[3] or "").lower()
        if name and name not in _INLINE:
            return True
        if name == tag:
            depth = max(0, depth - 1) if found[2] else depth + 1
    return bool(depth) or not html[at:].strip()


@dataclass
class _Marked:
    """A marked container: the one around it, whether its text can be longer than the article's,
    whether it holds an article or main element, and how much running text."""

    around: _Marked | None
    own_text: bool
    has_article: bool = False
    size: float = 0.0

    def chain(self) -> Iterator[_Marked]:
        at: _Marked | None = self
        while at:
            yield at
            at = at.around


def blocks(html: str) -> list[Block]:
    """Blocks of text in page order: the generalised path to each, its text, and how much is in links.

    A marked container is left out, unless it holds most of the page's running text or the page's only
    articles; comments, notices and lists of other articles are not counted as either.
    """
    found = list(_all_blocks(html))
    total = 0.0
    for (_, text, linked), marked, _ in found:
        chain = list(marked.chain()) if marked else []
        if not any(m.own_text for m in chain):
            size = _running(text, linked)
            total += size
            for m in chain:
                m.size += size
    free = any(in_article and not marked for _, marked, in_article in found)
    return [
        block for block, marked, _ in found
        if not marked or all(not m.own_text and (2 * m.size > total or (m.has_article and not free)) for m in marked.chain())
    ]


def _all_blocks(html: str) -> Iterator[tuple[Block, _Marked | None, bool]]:
    """All blocks but those that never are an article's, with the innermost marked container around
    each, and whether it is in an article or main element."""
    # Tag, generalised tag and class, whether it is left out, and the marked container it is in.
    stack: list[tuple[str, str, bool, _Marked | None]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        length, linked = linked, 0
        if text:
            path = tuple(name for _, name, _, _ in stack)
            yield (path, text, length), stack[-1][3] if stack else None, any(t in ("article", "main") for t, _, _, _ in stack)

    for found in _TAG.finditer(html):
        piece = html[at : found.start()]
        at = found.end()
        if piece and not (stack and stack[-1][2]):
            parts.append(piece)
            linked += len(piece) if in_link else 0
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not found[2]
            # An inline element that is left out is kept apart, with those of its kind within it.
            within = bool(stack) and stack[-1][0] == f"{tag}*"
            if tag in _VOID or not (within or (not found[2] and _marks(tag, found[4], True) and _ends_block(html, at, tag))):
                continue
            tag = f"{tag}*"
        yield from close()
        if found[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _VOID:
            continue
        closes = _CLOSES.get(tag, {"p"})
        while stack and (stack[-1][0] == "p" or stack[-1][0] in closes):
            stack.pop()
        left_out = bool(stack and stack[-1][2])
        within = any(t in ("article", "main") for t, _, _, _ in stack)
        marked = stack[-1][3] if stack else None
        if not left_out:
            left_out = tag.endswith("*") or _is_aside(tag, within)
            marks = set() if left_out else _marks(tag, found[4], within)
            if tag in ("article", "main"):
                for m in marked.chain() if marked and not marks & _OWN_TEXT else ():
                    m.has_article = True
            elif marks:
                marked = _Marked(marked, bool(marks & _OWN_TEXT))
        name = re.sub(r"\d+", "", ".".join([tag, *_values(found[4], ("class",))]).lower())
        stack.append((tag, " ".join(name.split()), left_out, marked))
    if not (stack and stack[-1][2]):
        parts.append(html[at:])
    yield from close()


def container_scores(found: list[Block]) -> dict[str, float]:
    """Running text under each container's path, less for each level between."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in found:
        weight = _running(text, linked)
        depth = len(path)
        while depth and path[depth - 1].split(".")[0] in _LEAVES:
            depth -= 1
        while depth and weight:
            scores[_STEP.join(path[:depth])] += weight
            weight *= PASSED_ON
            depth -= 1
    return scores


def _running(text: str, linked: int) -> float:
    return float(max(0, len(text) - 2 * linked))


def _best(scores: dict[str, float]) -> str | None:
    return min(scores, key=lambda path: (-scores[path], path), default=None)


def _widened(found: list[Block], path: tuple[str, ...]) -> tuple[str, ...]:
    """The article or main element around ``path``, or the outermost container that adds only
    headings and running text to it. The page's body adds them only as paragraphs and headings."""
    for kind in ("article", "main"):
        for depth in range(len(path), 0, -1):
            if path[depth - 1].split(".")[0] == kind:
                return path[:depth]
    while len(path) > 1:
        outer = path[:-1]
        more = [b for b in found if b[0][: len(outer)] == outer and b[0][: len(path)] != path]
        is_page = outer[-1].split(".")[0] in _PAGE
        if any(2 * linked >= len(text) or (is_page and own[-1].split(".")[0] not in _PROSE) for own, text, linked in more):
            break
        path = outer
    return path


def main_text(html: str, path: str | None) -> str:
    """Text of the article around ``path``, or around the page's own best container if that holds
    more than twice as much running text. A host whose layouts share only the page's body has no
    say in it."""
    found = blocks(html)
    best, most = found, -1.0
    own = _best(container_scores(found))
    if path and own and path.split(_STEP)[-1].split(".")[0] in _PAGE:
        path = own
    for chosen in (path, own):
        if chosen is None:
            continue
        names = _widened(found, tuple(chosen.split(_STEP)))
        inside = [b for b in found if b[0][: len(names)] == names]
        size = sum(_running(text, linked) for _, text, linked in inside)
        if inside and (most < 0 or size > 2 * most):
            best, most = inside, size
    return " ".join(text for _, text, _ in best)


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article's blocks in page order, joined by one space.

    A host's path is voted on by all its pages. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments are left out; white space inside a block becomes one space. A null
    or empty page, or one without text, gives an empty text; pages without a host vote together. Another
    column named ``text`` is replaced.
    """
    bound_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores: dict[tuple[str, str | None], float] = defaultdict(float)
            for own, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                scores[own, None] += 0.0  # a host without any text has a row too
                for path, score in container_scores(blocks(html or "")).items():
                    scores[own, path] += score
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in scores], pa.string()), pa.array([k[1] for k in scores], pa.string()), pa.array(scores.values(), pa.float64())],
                ["host", "path", "score"],
            )

    voted = pages.select(host.alias("host"), F.col(html_column).alias("html")).mapInArrow(votes, "host string, path string, score double")
    totals = voted.groupBy("host", "path").agg(F.round(F.sum("score"), 3).alias("score"))
    winners = cut_lineage(totals.groupBy("host").agg(F.min_by("path", F.struct(-F.col("score"), F.col("path"))).alias("path")))

    def text_of(html: pa.Array, path: pa.Array) -> pa.Array:
        pairs = zip(html.to_pylist(), path.to_pylist(), strict=True)
        return pa.StructArray.from_arrays([pa.array([main_text(h or "", p) for h, p in pairs], pa.string())], ["text"])

    # Pages of a host that has very many are dealt to several tasks.
    hot = split_keys(pages.select(host.alias("host")), winners, ["host"], HOST_PAGES)
    joined = salted_join(pages.select(host.alias("host"), F.struct("*").alias("row")), winners, ["host"], hot)
    return add_columns(joined, F.arrow_udf(text_of, "text string")(F.col("row").getField(html_column), "path"), ["text"])
