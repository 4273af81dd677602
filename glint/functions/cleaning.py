"""Full text cleaning as one composed column expression.

Lower-case, expand contractions, drop tags and addresses, tag negations, set
the NOT_ tokens aside, blank non-letters, drop stop words and short tokens,
map tokens to lemmas, then append the NOT_ tokens at the end (they are neither
filtered nor lemmatized).  The lists default to :mod:`glint.functions.lexicon`.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from glint.functions import lexicon
from glint.functions import text as T


def expand_contractions(c, rules=None) -> Column:
    """Apply the contraction rules in order; texts without an apostrophe skip the regex passes."""
    col = c if isinstance(c, Column) else F.col(c)
    expanded = col
    for pattern, replacement in rules if rules is not None else lexicon.CONTRACTIONS:
        expanded = F.regexp_replace(expanded, pattern, replacement)
    has_apostrophe = (F.instr(col, "'") > 0) | (F.instr(col, "’") > 0)
    return F.when(has_apostrophe, expanded).otherwise(col)


def filter_tokens(tokens: Column, stop_words=None, min_length: int = 2) -> Column:
    """Drop stop words, blanks and tokens shorter than ``min_length``."""
    stops = F.array(*[F.lit(w) for w in (stop_words if stop_words is not None else lexicon.STOP_WORDS)])
    return F.filter(tokens, lambda t: (F.length(t) >= min_length) & ~F.array_contains(stops, t))


def lemmatize(tokens: Column, lemmas: dict | None = None) -> Column:
    """Replace each token by its lemma; unknown tokens stay as they are.

    The lexicon is a map literal, fine for a few thousand entries; a larger
    lexicon belongs in a table joined on the exploded tokens.
    """
    table = lemmas if lemmas is not None else lexicon.LEMMAS
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(mapping, t), t))


def clean_full_tokens(c, contractions=None, stop_words=None, lemmas=None, min_length: int = 2) -> Column:
    """Token array of the full cleaner, negation tokens appended at the end."""
    text = expand_contractions(F.lower(T.or_empty(c)), contractions)
    tagged = T.tag_negations(T.strip_html_urls(text))
    negations = T.extract_negations(tagged)
    rest = T.letters_without_negations(tagged)
    words = F.filter(F.split(rest, " "), lambda t: t != "")
    kept = lemmatize(filter_tokens(words, stop_words, min_length), lemmas)
    return F.concat(kept, negations)


def clean_full(c, **kwargs) -> Column:
    """Full cleaning as one space-joined string."""
    return F.array_join(clean_full_tokens(c, **kwargs), " ")
