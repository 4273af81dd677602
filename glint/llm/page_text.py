"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element becomes a line, and elements that never hold an article (menus,
footers, forms, adverts and the like) are left out. They leave no gap, since they also stand inside articles. The
text length summed over a sliding window of lines dives where a run of text ends; the runs in which it surges are
the text, with their short first and last lines. Where the page marks its article, the marked lines alone have a
length.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.sources.tables import read_table

WINDOW = 3
# Characters in a window that count as a surge on pages that do not mark their article.
SURGE = 80

# A tag that is never closed ends where the next one begins, so no text is searched twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|(?=<)|\Z)|<[!?][^<>]*+>""", re.DOTALL)
# Their content is text or code that is not shown as part of the page.
_RAW = frozenset("script style noscript template iframe object svg math canvas textarea select title head audio video".split())
# Of these, the ones in which tags do not count until the end tag.
_UNPARSED = frozenset("script style noscript template iframe textarea title".split())
_BOILERPLATE = frozenset("nav footer aside form dialog menu button fieldset".split())
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
# Elements whose end tag may be omitted, with the start tags that end them.
_CELLS, _ROWS = frozenset(("td", "th")), frozenset("tr tbody thead tfoot".split())
_ENDED_BY = {"p": _BLOCKS | {"dialog", "menu"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELLS | _ROWS,
             "th": _CELLS | _ROWS, "tr": _ROWS, "tbody": _ROWS - {"tr"}, "thead": _ROWS - {"tr"}, "tfoot": _ROWS - {"tr"}}
# Elements that hold such elements; those inside them do not end one outside.
_HOLDERS = frozenset("ul ol menu dl table".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element is boilerplate if a name in its class, id or role is made of the first words, or of them and the second
# ones: "site-footer", but not "has-sidebar", "comments-open" or "related-work".
_MARKS = frozenset("""ad ads advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promotion banner sidebar
menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay
newsletter subscribe signup login search comment comments disqus replies respond related recommended share sharing social toolbar
pagination pager widget widgets complementary contentinfo""".split())
_BESIDE_MARKS = frozenset("""site page main top bottom left right primary secondary global sub side bar box block area section wrapper container
inner outer list item items link links button buttons post posts article articles stories form group row column unit slot text""".split())
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'<>]+))?""")
_ARTICLE = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def _is_mark(name: str) -> bool:
    parts = [p.rstrip("0123456789") for p in re.split("[-_]+", name.lower().replace("side-bar", "sidebar"))]
    return any(p in _MARKS for p in parts) and all(not p or p in _MARKS or p in _BESIDE_MARKS for p in parts)


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in _BOILERPLATE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for match in _ATTRIBUTE.finditer(attributes):
        key, value = match.group(1).lower(), (match.group(2) or "").strip("\"'")
        if key == "hidden" or (key == "style" and _NOT_SHOWN.search(value)) or (key in ("class", "id", "role") and any(map(_is_mark, value.split()))):
            return True
    return False


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """(text, characters inside links, inside a marked article) per line, without the removed elements."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked, in_link, article = 0, False, 0
    skip, depth = "", 0  # the open element that is being left out, and how deep it is nested in itself
    inside: Counter[str] = Counter()  # open blocks in it, if its end tag may be omitted
    outer = ("", 0)  # the same element while a script or the like in it is passed over
    at = 0
    # A page's only article is never part of what is left out.
    single = len(_ARTICLE.findall(html)) == 1

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.strip()) if in_link else 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, linked, article > 0))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if not skip and token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        name = (token.group(2) or "").lower()
        if not name:
            continue
        closes, attributes = bool(token.group(1)), token.group(3)
        if skip:
            if skip in _RAW:
                depth -= closes and name == skip
                if not depth and outer[0]:
                    (skip, depth), outer = outer, ("", 0)
            elif skip in _ENDED_BY:
                if depth == 1 and (name == skip if closes else name in _ENDED_BY[skip]):
                    depth = 0
                elif attributes.endswith("/") or name in _VOID:
                    pass
                elif name in _UNPARSED and not closes:
                    outer, skip, depth = (skip, depth), name, 1
                elif name in _HOLDERS:
                    depth += -1 if closes else 1  # at 0 its parent has ended
                elif depth == 1 and name in _BLOCKS and name != "p":
                    inside[name] += -1 if closes else 1
                    depth = int(inside[name] >= 0)
            elif name == skip and not attributes.endswith("/"):
                depth += -1 if closes else 1
            elif not closes and name in ("article", "main") and not _is_boilerplate(name, attributes, True) and (single or skip in ("nav", "header")):
                depth = 0  # the element holds the article, or was never closed
            if depth > 0:
                continue
            skip, ended = "", closes and name == skip
            if ended:
                continue
        if name == "br":
            add(" ")
        elif name == "a":
            in_link = not closes
        elif not closes and name not in _VOID and (name in _RAW or _is_boilerplate(name, attributes, article > 0)):
            if attributes.endswith("/"):
                continue
            if name not in _RAW or name in ("head", "title"):
                end_line()
            skip, depth = name, 1
            inside.clear()
        elif name in _BLOCKS:
            end_line()
            if name in ("article", "main"):
                article = max(0, article + (-1 if closes else 1))
    if not skip:
        add(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by empty lines; empty if the page has none."""
    lines = page_lines(html or "")
    marked = any(inside for _, _, inside in lines)
    # Lines that are mostly links are menus, unless they stand in the marked article.
    lengths = np.array([len(text) * (inside if marked else 2 * links <= len(text)) for text, links, inside in lines] + [0] * WINDOW)
    if not lengths.any():
        return ""
    windows = np.convolve(lengths, np.ones(WINDOW, int))[WINDOW - 1:]
    surge = 1 if marked else min(SURGE, int(windows.max()))
    kept, run, surged = [], [], False
    for i, (text, _, _) in enumerate(lines):
        if lengths[i]:
            run.append(text)
            surged = surged or windows[i] >= surge
        elif not windows[i]:
            kept += run if surged else []
            run, surged = [], False
    return "\n\n".join(kept + (run if surged else []))


def extract_texts(pages: DataFrame, html_col: str = "html", columns: list[str] | None = None) -> DataFrame:
    """Each row's ``columns`` (default: all) as struct ``page``, with its main ``text``.

    NULL and empty pages have an empty text. Pages of any length are read whole.
    """
    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page", "text"])

    nested = pages.select(F.struct(*(columns or ["*"])).alias("page"), F.col(html_col).alias("html"))
    return nested.mapInArrow(extract, T.StructType([nested.schema["page"], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every fetched page."""
    pages = extract_texts(read_table(spark, data_dir, "pages"), columns=["page_id", "url"])
    return pages.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))
