"""Column expressions for review and page text.

Everything here is a ``Column -> Column`` function built from Spark's native
string, regex and higher-order functions, so it runs inside whole-stage code
generation with no Python on the executors.

Java regexes are ASCII-only for ``\\w``, ``\\s`` and ``\\b`` by default; patterns
that must treat letters of any script as word characters carry the ``(?U)``
flag, while ``[a-z]`` classes stay ASCII on purpose (accented letters are
blanked by the light cleaner and split words in the word counter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns of the cleaning steps, as the cleaners define them:
# HTML tag, web address, negation phrase, tagged negation token, non-letter,
# counted word, and vectorizer token (two or more word characters).
TAG = r"<[^>]+>"
URL = r"https?://\S+|www\.\S+"
NEGATION = r"(?U)\b(not|never|no)\s+(\w+)"
NOT_TOKEN = r"(?U)NOT_\w+"
NON_LETTER = r"(?U)[^a-z\s]"
WORD = r"not_[a-z]+|[a-z]+"
TOKEN = r"(?U)\w\w+"
WHITESPACE_RUN = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(c) -> Column:
    """NULL text reads as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


# --- statistics --------------------------------------------------------------

def text_length(c) -> Column:
    """Number of characters (code points), white space included; NULL counts as 0."""
    return F.length(or_empty(c)).cast("int")


def has_exclamation(c) -> Column:
    return F.when(F.instr(or_empty(c), "!") > 0, F.lit(1)).otherwise(F.lit(0))


def caps_ratio(c) -> Column:
    """ASCII capitals over max(ASCII letters, 1); accented letters count in neither."""
    text = or_empty(c)
    # What is left after cutting all else is measured, which is faster than collecting each letter as a match.
    caps = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    letters = F.length(F.regexp_replace(text, "[^a-zA-Z]+", ""))
    return (caps / F.greatest(letters, F.lit(1))).cast("double")


# --- cleaning ----------------------------------------------------------------

def strip_html_urls(c) -> Column:
    """Replace each HTML tag, then each web address, with a space.

    Texts with no ``<`` or no address prefix skip the corresponding regex pass.
    """
    col = _col(c)
    no_tags = F.when(F.instr(col, "<") > 0, F.regexp_replace(col, TAG, " ")).otherwise(col)
    has_url = (F.instr(no_tags, "http") > 0) | (F.instr(no_tags, "www.") > 0)
    return F.when(has_url, F.regexp_replace(no_tags, URL, " ")).otherwise(no_tags)


def collapse_spaces(c) -> Column:
    """Collapse white-space runs to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def clean_light(c) -> Column:
    """Light cleaning for word-vector features.

    Lower-case, drop tags and addresses, blank every character that is not
    ``a-z`` or white space, collapse white space and trim.  NULL reads as ''.
    """
    text = strip_html_urls(F.lower(or_empty(c)))
    return collapse_spaces(F.regexp_replace(text, NON_LETTER, " "))


def tag_negations(c) -> Column:
    """Rewrite ``not|never|no <word>`` as ``NOT_<word>`` in one left-to-right pass."""
    return F.regexp_replace(_col(c), NEGATION, "NOT_$2")


def extract_negations(c) -> Column:
    """All ``NOT_<word>`` tokens of a tagged text, in order."""
    return F.regexp_extract_all(_col(c), F.lit(NOT_TOKEN), 0)


def letters_without_negations(c) -> Column:
    """Tagged text with its NOT_ tokens removed and non-letters blanked, collapsed."""
    rest = F.regexp_replace(_col(c), NOT_TOKEN, " ")
    return collapse_spaces(F.regexp_replace(rest, NON_LETTER, " "))


def negation_parts(c) -> tuple[Column, Column]:
    """(negation tokens, remaining letters) of a review text, NULL read as ''."""
    tagged = tag_negations(strip_html_urls(F.lower(or_empty(c))))
    return extract_negations(tagged), letters_without_negations(tagged)


def concat_text(body, title) -> Column:
    """``body + ' ' + title`` with NULL read as ''; the space is always present."""
    return F.concat(or_empty(body), F.lit(" "), or_empty(title))


def truncate_label(c, n: int) -> Column:
    """First ``n`` characters, plus '...' only when the text was longer."""
    text = or_empty(c)
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit("..."))).otherwise(text)


# --- tokens ------------------------------------------------------------------

def tokens(c) -> Column:
    """Vectorizer tokens: lower-cased runs of two or more word characters (any script)."""
    return F.regexp_extract_all(F.lower(or_empty(c)), F.lit(TOKEN), 0)


def counted_words(c, min_length: int = 3) -> Column:
    """Words for frequency reports: ASCII ``not_x`` or letter runs of at least ``min_length``."""
    words = F.regexp_extract_all(F.lower(or_empty(c)), F.lit(WORD), 0)
    return F.filter(words, lambda w: F.length(w) >= min_length)


def whitespace_tokens(c) -> Column:
    """Split on single spaces; the empty string gives no tokens."""
    text = _col(c)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))
