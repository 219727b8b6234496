"""Main text of web pages, from the template that pages of one host share.

Containers and lines of text that occur equally often on the same pages of a host form an equivalence class.
A class is valid if it has several members and most pages of the host have it. Valid containers that lie in
valid containers are the host's template; what lies between is its slots. The article is the slot that holds
most of the host's text, unless the page names it with an element of its own. Nothing around the article is
set aside. Elsewhere elements for menus, notices and the like go, as do lines of the template and slots made up
mostly of links. Within the article, a line that other pages share goes only where it closes the article in a
container of its own, such as a notice; subheadings stay. A page made up mostly of shared lines is a copy of
others and keeps them. A host with fewer than SUPPORT pages has no template, so each of its pages is judged alone.
Null and empty pages have an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.llm.tables import per_text, stored

#: Comments, declarations, elements without text to read, and tags; a quote in a tag counts only after an equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[?[^>]*>|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.S | re.I)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Block elements that are part of a text rather than containers of one.
CONTENT = frozenset("p li ul ol dl dt dd h1 h2 h3 h4 h5 h6 table thead tbody tr td th caption blockquote pre figure figcaption".split())
#: Elements that never hold the article, and those that hold something else unless the article is in them.
NEVER = frozenset("head nav footer aside button select dialog iframe menu".split())
ASIDE = NEVER | {"header", "form"}
#: Names in a class, id or role that tell the same: as a part of the name, or as its beginning.
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|cookies?|consent|footer|menu|nav(?:bar|igation)?|newsletter|popup|sidebar|sponsor\w*|subscribe)(?:$|[\s_-])"
    r"|(?:^|\s)(?:(?:site|page|top|main|post|social|legal)[_-])?(?:banner|notice|promo|related|share|sharing|social)(?:$|[\s_-])"
    r"|(?:^|\s)(?:(?:site|page|top|main)[_-])?header(?:$|[\s_-])",
    re.I,
)
#: The fewest pages and members of a valid class.
SUPPORT, MEMBERS = 3, 2
TOKENS = pa.list_(pa.struct({"token": pa.string(), "times": pa.int64(), "chars": pa.int64()}))


def walk(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, element, value) in page order; kind is text, open or close, value the text or class words."""
    stack: list[str] = []
    at = 0
    for tag in TAG.finditer(html):
        if tag.start() > at:
            yield "text", "", html[at : tag.start()]
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if tag[2]:
            while name in stack:
                last = stack.pop()
                yield "close", last, ""
                if last == name:
                    break
        else:
            roles = " ".join(filter(None, (x for found in CLASS.findall(tag[4]) for x in found))) if tag[4] else ""
            if name in ("p", "li") and name in stack and not {"ul", "ol", "div"} & set(stack[len(stack) - stack[::-1].index(name) :]):
                while stack:  # an open paragraph or item ends where the next begins
                    last = stack.pop()
                    yield "close", last, ""
                    if last == name:
                        break
            yield "open", name, roles
            if name in VOID:
                yield "close", name, ""
            else:
                stack.append(name)
    if at < len(html):
        yield "text", "", html[at:]
    for name in reversed(stack):
        yield "close", name, ""


class Page(NamedTuple):
    """The elements of a page in order, a root first, and its blocks of text pieces, each with its element."""

    parent: list[int]
    name: list[str]
    roles: list[str]
    container: list[int]
    path: list[str]
    linked: list[bool]
    blocks: list[tuple[int, list[tuple[int, str]]]]


def _hash(*parts: str) -> str:
    return blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def parse(html: str) -> Page:
    """The page's elements and blocks. The path of a container names it and the containers around it."""
    page = Page([0], [""], [""], [0], ["/"], [False], [(0, [])])
    stack = [0]
    for kind, name, value in walk(html):
        if kind == "text":
            page.blocks[-1][1].append((stack[-1], value))
            continue
        if kind == "open":
            around, number = stack[-1], len(page.parent)
            holds = name not in INLINE and name not in CONTENT and name not in VOID
            page.parent.append(around)
            page.name.append(name)
            page.roles.append(value)
            page.container.append(number if holds else page.container[around])
            page.path.append(_hash(page.path[around], name, value) if holds else page.path[around])
            page.linked.append(name == "a" or page.linked[around])
            stack.append(number)
        else:
            stack.pop()
        if name == "br":
            page.blocks[-1][1].append((stack[-1], " "))
        elif name not in INLINE:
            page.blocks.append((stack[-1], []))
    return page


def _line(pieces: list[str]) -> str:
    return " ".join(unescape("".join(pieces)).split())


def _beside(page: Page) -> tuple[list[bool], list[bool]]:
    """For every element, whether it is one to set aside, and whether it or one around it can't hold the article."""
    own = [name in ASIDE or bool(roles and ROLES.search(roles)) for name, roles in zip(page.name, page.roles, strict=True)]
    never = [False] * len(own)
    for e in range(1, len(own)):
        never[e] = page.name[e] in NEVER or never[page.parent[e]]
    return own, never


def _sizes(page: Page) -> list[int]:
    """The characters of text outside links that stand right in each container."""
    size = [0] * len(page.parent)
    for _, pieces in page.blocks:
        for e, text in pieces:
            if not page.linked[e]:
                size[page.container[e]] += len(text.strip())
    return size


def tokens(_: None, pages: pa.Array) -> pa.Array:
    """For every page its containers and lines, how often each occurs, and the text that a container may hold of the article."""
    out = []
    for html in pages.to_pylist():
        page = parse(html or "")
        own, never = _beside(page)
        size, aside = _sizes(page), [False] * len(own)
        for e in range(1, len(own)):
            aside[e] = own[e] or aside[page.parent[e]]
        times, chars = Counter(), Counter()
        for e, container in enumerate(page.container):
            if e == container:
                times[page.path[e]] += 1
                chars[page.path[e]] += 0 if aside[e] else size[e]
        lines = (_line([text for e, text in pieces if not never[e]]) for _, pieces in page.blocks)
        times.update("=" + _hash(x) for x in lines if x)
        out.append([{"token": k, "times": n, "chars": chars[k]} for k, n in times.items()])
    return pa.array(out, TOKENS)


def _article(page: Page, own: list[bool], never: list[bool], slot: frozenset[str]) -> int:
    """The element that holds the article: one named so, else the host's main slot, else the container with most text."""
    direct = _sizes(page)
    whole, aside = direct.copy(), own.copy()
    for e in range(len(own) - 1, 0, -1):
        whole[page.parent[e]] += whole[e]
    for e in range(1, len(own)):
        aside[e] = own[e] or aside[page.parent[e]]
    able = [e for e in range(len(own)) if whole[e] and not never[e]]
    named = [e for e in able if (page.name[e] in ("article", "main") or "main" in page.roles[e].split()) and not own[e]]
    if named:
        return max(named, key=lambda e: (not aside[e], page.name[e] == "article", whole[e]))
    slots = [e for e in able if page.container[e] == e and page.path[e] in slot and direct[e]]
    if slots:
        return max(slots, key=direct.__getitem__)
    # What is set aside holds the article only if next to nothing is left without it.
    return max(able, key=lambda e: direct[e] if aside[e] else 10 * direct[e], default=0)


def article(html: str, template: list[str]) -> str:
    """The text blocks of the article; template has the host's containers (its main slot marked by *) and lines (marked by =)."""
    page, known = parse(html), frozenset(template)
    own, never = _beside(page)
    core = _article(page, own, never, frozenset(x[1:] for x in known if x[0] == "*"))
    around, e = {0, core}, core
    while e:
        e = page.parent[e]
        around.add(e)
    count = len(own)
    aside, inside, nested = [False] * count, [core == 0] * count, [bool(known)] * count
    for e in range(1, count):
        up = page.parent[e]
        inside[e] = e == core or inside[up]
        title = page.name[e] == "header" and inside[up] and page.name[core] in ("article", "main")
        aside[e] = e not in around and (aside[up] or (own[e] and not title))
        nested[e] = nested[up] and (page.path[e] in known or page.path[e] == "/")
    lines, text, links = [], Counter(), Counter()
    for e, pieces in page.blocks:
        line = _line([x for at, x in pieces if not aside[at]])
        if line:
            lines.append((line, e, nested[e] and "=" + _hash(line) in known))
            text[page.container[e]] += len(line)
            links[page.container[e]] += sum(len(x.strip()) for at, x in pieces if page.linked[at] and not aside[at])
    shared = sum(len(line) for line, _, common in lines if common)
    copy = 2 * shared >= sum(len(line) for line, _, _ in lines)
    last = max((i for i, (_, e, common) in enumerate(lines) if inside[e] and not common), default=len(lines))

    def kept(i: int, e: int, common: bool) -> bool:
        if inside[e]:
            return copy or not common or i < last or page.container[e] != e
        return (copy or not common) and (page.name[e] == "h1" or 2 * links[page.container[e]] <= text[page.container[e]])

    return "\n".join([line for i, (line, e, common) in enumerate(lines) if kept(i, e, common)] or [line for line, _, _ in lines])


def main_text(_: None, pages: pa.Array) -> pa.Array:
    """The text of pages given as (template, html): its blocks, each on a line of its own."""
    rows = zip(pages.field("template").to_pylist(), pages.field("html").to_pylist(), strict=True)
    return pa.array([article(html or "", template or []) for template, html in rows], pa.string())


def templates(pages: DataFrame) -> DataFrame:
    """(host, template) for pages (page, host, html), for hosts with valid classes.

    A template has at most twice as many tokens as a page of its host on average.
    """
    found = pages.select("page", "host", F.explode(per_text(tokens, TOKENS, None)("html")).alias("e"))
    vector = F.bit_xor(F.xxhash64("page", "e.times")).alias("vector")
    rows = stored(found.groupBy("host", "e.token").agg(vector, F.count("*").alias("pages"), F.sum("e.chars").alias("chars")), "tokens")
    hosts = rows.where("token = '/'").select("host", F.col("pages").alias("all"))  # every page has a root
    common = rows.where(F.col("pages") >= SUPPORT).join(hosts, "host").where(F.col("pages") * 2 > F.col("all"))
    member = F.struct("chars", "token")
    classes = common.groupBy("host", "vector").agg(F.collect_list(member).alias("members")).where(F.size("members") >= MEMBERS)
    valid = classes.select("host", F.explode("members").alias("m")).groupBy("host").agg(F.collect_list("m.token").alias("tokens"), F.max("m").alias("most"))
    return valid.select("host", F.array_append("tokens", F.concat(F.lit("*"), "most.token")).alias("template"))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars): the main text of every page; null pages have an empty one."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[a-zA-Z]+://([^/:?#]+)", 1))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    rows = rows.join(stored(templates(rows), "templates"), "host", "left")
    text = per_text(main_text, pa.string(), None)(F.struct("template", "html"))
    return rows.select(F.col("page").alias(key), F.col("url").alias(url), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
