"""Main-text extraction from raw HTML with regular expressions.

glint's own rules: drop comments, scripts, styles, navigation, headers,
footers, asides, forms and tables; keep the ``<article>`` when the page has
one, else the ``<body>``; turn block ends into line breaks, remove the
remaining tags, decode the common entities and tidy white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose whole content is boilerplate.
BOILERPLATE = ["script", "style", "noscript", "nav", "header", "footer", "aside", "form", "table", "template", "svg"]

# Named entities decoded, and their characters.
ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
            ("&mdash;", "—"), ("&ndash;", "–"), ("&hellip;", "…"), ("&copy;", "©"), ("&amp;", "&")]


NUMERIC_ENTITY = r"&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"


def _code_point_text(n: Column) -> Column:
    """The character of code point ``n`` (UTF-16, with a surrogate pair above U+FFFF)."""
    def unit(u):
        return F.lpad(F.hex(u), 4, "0")
    astral = n - F.lit(0x10000)
    high = F.lit(0xD800) + F.shiftright(astral, 10)
    low = F.lit(0xDC00) + astral.bitwiseAND(F.lit(0x3FF))
    encoded = F.when(n <= 0xFFFF, unit(n)).otherwise(F.concat(unit(high), unit(low)))
    return F.decode(F.unhex(encoded), "UTF-16BE")


def decode_numeric_entities(c) -> Column:
    """Replace decimal and hexadecimal character references by their characters; invalid ones stay."""
    col = F.col(c) if isinstance(c, str) else c
    found = F.array_distinct(F.regexp_extract_all(col, F.lit(NUMERIC_ENTITY), 0))

    def decode_one(text, entity):
        digits = F.regexp_extract(entity, r"&#[xX]?([0-9a-fA-F]+);", 1)
        hexa = F.regexp_like(entity, F.lit("^&#[xX]"))
        n = F.when(hexa, F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
        valid = n.between(1, 0x10FFFF) & ~n.between(0xD800, 0xDFFF)
        return F.when(valid, F.replace(text, entity, _code_point_text(n))).otherwise(text)

    return F.when(F.instr(col, "&#") > 0, F.aggregate(found, col, decode_one)).otherwise(col)


def extract_main_text(html) -> Column:
    h = F.col(html) if isinstance(html, str) else html
    h = F.regexp_replace(h, r"(?s)<!--.*?-->", " ")
    for tag in BOILERPLATE:
        h = F.regexp_replace(h, rf"(?is)<{tag}\b[^>]*>.*?</{tag}\s*>", " ")
    article = F.regexp_extract(h, r"(?is)<article\b[^>]*>(.*)</article\s*>", 1)
    body = F.regexp_extract(h, r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|$)", 1)
    main = F.when(article != "", article).when(body != "", body).otherwise(h)
    main = F.regexp_replace(main, r"(?i)<(br|/p|p|/div|/h[1-6]|/li|/article|/section)\b[^>]*>", "\n")
    main = F.regexp_replace(main, r"<[^>]*>", " ")
    main = decode_numeric_entities(main)
    for entity, char in ENTITIES:
        main = F.replace(main, F.lit(entity), F.lit(char))
    main = F.regexp_replace(main, r"[ \t\x0B\f\r]+", " ")
    main = F.regexp_replace(main, r" *\n[ \n]*", "\n")
    return F.regexp_replace(F.coalesce(main, F.lit("")), r"^\s+|\s+$", "")
