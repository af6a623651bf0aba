"""Extracts the main text of web pages by deducing each site's page template.

Every container of a page is a token, told apart by its path, and so is every
block of text, told apart by path and wording. Over all pages of
a host, tokens with the same occurrence vector form an equivalence class; the
vectors are compared by a checksum that is built up by a plain aggregation, so a
host of any size takes one row per token. A class is valid if it is on most pages
and never twice on one. Valid classes nest into the host's template. Its deepest
container that holds all text outside menus, adverts and the like is the article,
and that text is the main text, without the blocks that most pages repeat.

Names of containers, such as "sidebar", only tell which parts of a template are not
article text: a container that one page alone has is never left out for its name.
Headings that pages repeat stay where they head text of the page's own.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import stored, text_function

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea|template|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
    # A quote opens a value only right after an equals sign.
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""",
    re.S | re.I,
)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CONTAINERS = frozenset("html head body header nav main article section aside footer div form ul ol dl table figure".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre hr address figcaption details summary".split())
#: Blocks that may head others.
HEADS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption".split())
#: Containers that never belong to an article, by element and by name. An article's
#: own header does. Names say nothing about the elements in ``INSIDE``, nor about a
#: container with the page's headline or main element.
OUTSIDE = frozenset("head nav header footer aside form".split())
INSIDE = frozenset("html body main article".split())
_PLACE = "site|page|main|top|bottom|left|right|global|primary|secondary|post|article|user|social"
_KIND = (
    "ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?|banners?|menus?|nav|navbar|navigation|breadcrumbs?|sidebars?|cookies?|consent|notices?|newsletter|"
    "subscribe|popup|modal|comments?|respond|replies|share|sharing|social|related|footer|header"
)
_THING = "area|bar|block|box|buttons?|container|form|inner|items?|links?|list|notice|posts?|section|signup|slot|stories|unit|widget|wrapper|wrap"
OUTSIDE_NAMES = re.compile(rf"(?:(?:{_PLACE})[-_]?)?(?:{_KIND})(?:[-_]?(?:{_THING}|\d+))*", re.I)
#: A template container is on at least this share of a host's pages.
COMMON = 0.5
#: Fewer pages than these may repeat a text because they are versions of one article.
REPEATED_ON = 5
#: Stands for any text, so that it is on all pages that have some.
ANY_TEXT = 0

TOKENS = T.ArrayType(
    T.StructType([T.StructField("path", T.StringType()), T.StructField("depth", T.IntegerType()), T.StructField("times", T.IntegerType()), T.StructField("chars", T.LongType()), T.StructField("wording", T.LongType()), T.StructField("hinted", T.BooleanType())])
)


@dataclass
class Block:
    """A block of text: the path of its container and of those around it whose names speak against it."""

    path: str
    text: str
    inside: bool
    heads: bool
    hinted: tuple[str, ...]


@dataclass
class _Open:
    """An open container: ``hints`` has place and path of each one around it with a telling name."""

    tag: str
    path: str
    inside: bool
    hints: tuple[tuple[int, str], ...]


def text_blocks(page: str) -> tuple[list[Block], Counter[str]]:
    """The blocks of text of a page in order, and how often each container path occurs."""
    around = [_Open("", "", True, ())]
    blocks: list[tuple[_Open, str, bool]] = []
    cleared: set[int] = set()  # places of named containers that hold a headline
    times: Counter[str] = Counter()
    pieces: list[str] = []
    heads = False

    def close_block() -> None:
        text = " ".join(entities.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            blocks.append((around[-1], text, heads))

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        heads = tag in HEADS and not m[2]
        if tag in ("h1", "main") and not m[2] and around[-1].inside:
            cleared.update(place for place, _ in around[-1].hints)
        if tag not in CONTAINERS:
            continue
        if m[2]:
            for k in range(len(around) - 1, 0, -1):
                if around[k].tag == tag:
                    del around[k:]
                    break
        elif not m[0].endswith("/>"):
            names = " ".join(a or b or c for a, b, c in NAMED.findall(m[4])).split()
            # Numbers in names tell single pages apart, not places in the template.
            path = f"{around[-1].path}/{re.sub(r'[0-9]+', '', '.'.join([tag, *names]))}"
            times[path] += 1
            own_header = tag == "header" and any(o.tag in ("article", "main") for o in around)
            hints = around[-1].hints
            if tag not in INSIDE and not own_header and any(map(OUTSIDE_NAMES.fullmatch, names)):
                hints = (*hints, (m.start(), path))
            around.append(_Open(tag, path, around[-1].inside and (tag not in OUTSIDE or own_header), hints))
    pieces.append(page[at:])
    close_block()
    return [Block(o.path, text, o.inside, head, tuple(path for place, path in o.hints if place not in cleared)) for o, text, head in blocks], times


def wording(path: str, text: str) -> int:
    """Key of a block of text at its place in the page."""
    key = f"{path}\n{text}".encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little", signed=True)


def _page_tokens(pages: list[str | None]) -> list[list[dict]]:
    out = []
    for page in pages:
        chars: Counter[str] = Counter()
        said: Counter[int] = Counter()
        blocks, times = text_blocks(page or "")
        hinted: set[str] = set()
        for block in blocks:
            if block.inside and not block.hinted:
                said[wording(block.path, block.text)] += 1
                path = block.path
                while path:
                    chars[path] += len(block.text)
                    path = path.rpartition("/")[0]
            hinted.update(block.hinted)
        containers = [{"path": p, "depth": p.count("/"), "times": times[p], "chars": n} for p, n in chars.items()]
        containers += [{"path": p, "times": times[p], "hinted": True} for p in hinted]
        if said or hinted:
            said[ANY_TEXT] = 1
        out.append(containers + [{"times": n, "wording": key} for key, n in said.items()])
    return out


def host_of(url: str):
    """Host name of a web address, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def occurrence_vectors(pages: DataFrame, html: str = "html", url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Per host and container path: on how many pages it is, how often at most, and how much text it holds.

    Blocks of text have a ``wording`` in place of a path; ``hinted`` marks containers
    whose names speak against their text. Tokens of one host with
    the same ``vector`` occur equally often on every page. Equal pages count once.
    """
    tokens = pages.select(host_of(url).alias("host"), F.col(page_id).alias("page"), F.col(html).alias("html"))
    tokens = tokens.select("host", "page", F.xxhash64("html").alias("body"), text_function(_page_tokens, TOKENS)("html").alias("tokens"))
    tokens = tokens.groupBy("host", "body").agg(F.min("page").alias("page"), F.any_value("tokens").alias("tokens"))
    return tokens.withColumn("t", F.explode("tokens")).groupBy("host", "t.path", "t.depth", "t.wording", "t.hinted").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("t.times").alias("most_times"),
        F.sum("t.chars").alias("chars"),
        F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"),
    )


def article_paths(tokens: DataFrame) -> DataFrame:
    """Per host, the path of the template container that holds the article.

    Of each equivalence class, only the deepest container with all of the host's text counts.
    """
    tokens = tokens.where("wording IS NULL AND hinted IS NULL")
    whole = tokens.groupBy("host").agg(F.max("pages").alias("all_pages"), F.max("chars").alias("all_chars"))
    holds_all = F.col("chars") == F.col("all_chars")
    classes = tokens.join(whole, "host").groupBy("host", "all_pages", "pages", "vector")
    classes = classes.agg(F.max("most_times").alias("most_times"), F.max(F.when(holds_all, F.struct("depth", "chars", "path"))).alias("slot"))
    valid = classes.where((F.col("pages") >= COMMON * F.col("all_pages")) & (F.col("most_times") == 1))
    return valid.groupBy("host").agg(F.max("slot")["path"].alias("article"))


def repeated_texts(tokens: DataFrame) -> DataFrame:
    """Per host, the blocks of text that most of its pages repeat.

    These are few: a host has no more of them than two of its pages have blocks.
    """
    whole = tokens.where(F.col("wording") == ANY_TEXT).select("host", F.col("pages").alias("all_pages"))
    texts = tokens.where((F.col("wording") != ANY_TEXT) & (F.col("pages") >= REPEATED_ON)).join(whole, "host")
    return texts.where(F.col("pages") >= COMMON * F.col("all_pages")).groupBy("host").agg(F.collect_list("wording").alias("repeated"))


def outside_paths(tokens: DataFrame) -> DataFrame:
    """Per host, the named containers that belong to its template: two pages have them, or its only one."""
    whole = tokens.where(F.col("wording") == ANY_TEXT).select("host", F.col("pages").alias("all_pages"))
    named = tokens.where("hinted").join(whole, "host").where((F.col("pages") > 1) | (F.col("all_pages") == 1))
    return named.groupBy("host").agg(F.collect_set("path").alias("outside"))


def _main_text(pages: list[str | None], articles: list[str | None], repeated: list[list[int] | None], outside: list[list[str] | None]) -> list[str]:
    out = []
    for page, article, known, named in zip(pages, articles, repeated, outside):
        template, named = set(known or ()), set(named or ())
        blocks = [b for b in text_blocks(page or "")[0] if b.inside and named.isdisjoint(b.hinted)]
        kept: list[Block] = []
        follows = False  # whether the text that a heading would head is the page's own
        for block in reversed(blocks):
            own = not template or wording(block.path, block.text) not in template
            if own or (block.heads and follows):
                kept.append(block)
            if not block.heads:
                follows = own
        kept.reverse()
        own = [b.text for b in kept if article and (b.path == article or b.path.startswith(article + "/"))]
        out.append("\n".join(own or [b.text for b in kept]))
    return out


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", page_id: str = "page_id", output: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each: its blocks in page order, one per line.

    A page that lacks its host's article container gives all text outside menus
    and the like. Text that at least half of a host's pages repeat in the same
    place, and five at least, is left out, but for headings of text that differs. Null and empty pages give an empty text. Pages without a web
    address count as one host. Repeated rows and other columns stay.
    """
    tokens = stored(occurrence_vectors(pages, html, url, page_id), "occurrence-vectors")
    parts = stored(article_paths(tokens).join(repeated_texts(tokens), "host", "full").join(outside_paths(tokens), "host", "full"), "host-templates")
    # The caller's columns travel as one, so that no name can clash.
    rows = pages.select(F.struct(*pages.columns).alias("row"), host_of(url).alias("host"), F.col(html).alias("html")).join(parts, "host", "left")
    found = rows.withColumn("found", text_function(_main_text, T.StringType())("html", "article", "repeated", "outside"))
    return found.select("row.*", F.col("found").alias(output))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its main text."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    done = extract_main_text(pages)
    return done.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
