"""Main text of web pages through wrappers learned from pages of the same host.

A page is a tree of labelled elements. Its children are written as a union-free
regular expression: elements that follow each other alike become a repeated
group. The expressions of a host's pages are aligned with one another; what only
some pages have becomes optional, and text that differs becomes a slot. The
wrapper then tells which element paths hold the article and which the frame
around it, and every page is read through its host's wrapper.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.tables import per_batch, written
from tabreg.sources.tables import read_table

#: Elements that only format the text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track".split())
#: Elements whose end tag is often left out; opening one ends an open paragraph.
LEAVES = set("p li dt dd tr td th h1 h2 h3 h4 h5 h6 option".split())
#: Elements that are never part of an article.
FRAME = set("head nav footer aside form script style noscript template button select textarea iframe object svg dialog menu".split())
#: Words in class, id or role that mark such an element.
FRAME_WORDS = set(
    "ad ads advert advertisement advertising sponsored promo banner cookie cookies consent notice alert popup modal overlay sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs comment comments discussion share sharing social related recommended newsletter subscribe signup login search footer contentinfo "
    "complementary pagination pager toolbar widget".split()
)
_RAW = "script|style|textarea|title|noscript|template|iframe|svg"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-z][^<>]*(?:>|\Z)""",
    re.I | re.S,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def element(label: str) -> str:
    return label.split(".")[0].rstrip("!")


def parse(page: str) -> list:
    """The page as a tree [label, child, ...] whose text children are strings.

    A label is the element's name and the words of its class, id and role, with
    "!" behind it if these mark it as part of the frame. Scripts, comments and other raw elements are left out.
    """
    root: list = [""]
    stack, at = [root], 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            stack[-1].append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name or name in INLINE:
            continue
        if name in EMPTY:
            stack[-1].append(" ")
        elif m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if element(stack[depth][0]) == name:
                    del stack[depth:]
                    break
        else:
            own = ("p", name) if name in LEAVES else ("p",)
            while element(stack[-1][0]) in own:
                stack.pop()
            marks = {w for found in _MARKS.findall(m["rest"]) for w in re.split(r"[^a-z]+", "".join(found).lower())}
            framed = bool(marks & FRAME_WORDS) and name not in ("html", "body", "main") and (name != "article" or bool(marks & {"comment", "comments"}))
            node = [".".join([name, *sorted(marks - {""})]) + "!" * framed]
            stack[-1].append(node)
            stack.append(node)
    if at < len(page):
        stack[-1].append(page[at:])
    return root


def expression(node: list, page: int = 0) -> list:
    """The element as [label, quantifier, text, children].

    `text` is 0 for none, -1 for a slot, else a checksum above 32 bits that tell
    the page (`page`, by default from `node`) or are 0 once several pages have the text.
    """
    page = page or zlib.crc32(json.dumps(node).encode()) | 1
    words = " ".join("".join(c for c in node[1:] if isinstance(c, str)).split())
    return [node[0], "", (zlib.crc32(words.encode("utf-8", "surrogatepass")) + 1 << 32) + page if words else 0, folded([expression(c, page) for c in node[1:] if isinstance(c, list)])]


def folded(parts: list) -> list:
    """Neighbouring parts with the labels of the one to three before them become a repeated group."""
    out: list = []
    for part in parts:
        out.append(part)
        for n in (1, 2, 3):
            if len(out) >= 2 * n and [p[0] for p in out[-n:]] == [p[0] for p in out[-2 * n : -n]]:
                out[-2 * n :] = [[*united(a, b)[:1], "*" if "?" in a[1] + b[1] or "*" in a[1] + b[1] else "+", *united(a, b)[2:]] for a, b in zip(out[-2 * n : -n], out[-n:])]
                break
    return out


def united(a: list, b: list) -> list:
    """One expression for two parts of the same label."""
    signs = set(a[1] + b[1])
    quantifier = "*" if "*" in signs or {"?", "+"} <= signs else "".join(signs)
    text = a[2] if a[2] == b[2] else a[2] >> 32 << 32 if a[2] >> 32 == b[2] >> 32 else -1
    return [a[0], quantifier, text, aligned(a[3], b[3])]


def aligned(xs: list, ys: list) -> list:
    """Both sequences as one: parts found in either alone become optional."""
    if [x[0] for x in xs] == [y[0] for y in ys]:
        return [united(x, y) for x, y in zip(xs, ys)]
    out = []
    optional = lambda part: [part[0], {"": "?", "+": "*"}.get(part[1], part[1]), *part[2:]]
    for kind, i, j, k, m in SequenceMatcher(None, [x[0] for x in xs], [y[0] for y in ys], autojunk=False).get_opcodes():
        out += [united(x, y) for x, y in zip(xs[i:j], ys[k:m])] if kind == "equal" else [optional(p) for p in [*xs[i:j], *ys[k:m]]]
    return folded(out)


def is_frame(label: str, inside: bool) -> bool:
    """Whether an element is part of the page's frame; a header within an article is not."""
    return label.endswith("!") or element(label) in FRAME or (element(label) == "header" and not inside)


def article_paths(wrapper: list) -> set[str]:
    """Element paths of a host's wrapper that hold its articles.

    Those are what lies in article or main elements. A host without them has
    its articles wherever text is not the same on several pages.
    """
    marked, loose = set(), set()

    def walk(part: list, path: str, inside: bool) -> None:
        label, _, text, children = part
        path, inside = f"{path}/{label}", inside or element(label) in ("article", "main")
        if is_frame(label, inside):
            return
        if inside:
            marked.add(path)
        elif text & 0xFFFFFFFF:
            loose.add(path)
        for child in children:
            walk(child, path, inside)

    walk(wrapper, "", False)
    return marked or loose


def article_text(page: str, paths: set[str]) -> str:
    """The text of the page at `paths`, or outside the frame if it has none there."""
    inner: list[str] = []
    outer: list[str] = []

    def walk(node: list, path: str, inside: bool) -> None:
        path, inside = f"{path}/{node[0]}", inside or element(node[0]) in ("article", "main")
        if is_frame(node[0], inside):
            return
        for child in node[1:]:
            if isinstance(child, str):
                outer.append(child)
                if path in paths:
                    inner.append(child)
            else:
                for out in (inner, outer):
                    out.append(" ")
                walk(child, path, inside)
                for out in (inner, outer):
                    out.append(" ")

    walk(parse(page), "", False)
    return next((t for t in (" ".join(html.unescape("".join(x)).split()) for x in (inner, outer)) if t), "")


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): one expression, as JSON, aligned from all pages of each host.

    `pages` has host and html. Tasks align their own pages first, so what is
    exchanged are wrappers and not pages.
    """

    def step(batch):
        found: dict[tuple[str, str], list] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            part = expression(parse(page))
            found[host] = united(found[host], part) if host in found else part
        yield {"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]}

    def align(rows: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for text in rows.wrapper:
            part = json.loads(text)
            whole = part if whole is None else united(whole, part)
        return pd.DataFrame({"host": rows.host[:1], "wrapper": [json.dumps(whole)]})

    parts = per_batch(pages.select("host", "html"), step, "host string, wrapper string").distinct()
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(lambda _, rows: align(rows), "host string, wrapper string")
    return some.groupBy("host").applyInPandas(lambda _, rows: align(rows), "host string, wrapper string")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of every row of `pages` (page_id, url, html).

    Character references are decoded, white space is one space, and blocks
    follow each other in page order. A page without text has an empty one, as
    has a null html. Rows with a null or broken url share the wrapper of the
    empty host; a null or repeated page_id keeps its row. Other columns are
    not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    slim = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = written(host_wrappers(slim), "wrappers")

    def step(batch):
        known: dict[str, set[str]] = {}
        text = []
        for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
            if wrapper not in known:
                known[wrapper] = article_paths(json.loads(wrapper))
            text.append(article_text(page, known[wrapper]).encode("utf-8", "replace").decode())
        yield {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(text, pa.string()), "n_chars": [len(t) for t in text]}

    return per_batch(slim.join(wrappers, "host"), step, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, folder, "pages"))
