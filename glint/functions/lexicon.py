"""Word lists for full text cleaning: contractions, stop words and lemmas.

These are glint's own short English lists.  Each is a plain argument of
:func:`glint.functions.cleaning.clean_full`, so a team can pass its own.
"""

from __future__ import annotations

# Contractions and their expansions, most specific first; the apostrophe may be
# straight or curly.
CONTRACTIONS = [
    (r"\bwon['’]t\b", "will not"),
    (r"\bcan['’]t\b", "can not"),
    (r"\bshan['’]t\b", "shall not"),
    (r"\bain['’]t\b", "is not"),
    (r"\blet['’]s\b", "let us"),
    (r"n['’]t\b", " not"),
    (r"['’]re\b", " are"),
    (r"['’]m\b", " am"),
    (r"['’]ll\b", " will"),
    (r"['’]ve\b", " have"),
    (r"['’]d\b", " would"),
    (r"\b(it|that|there|what|he|she|here|who)['’]s\b", "$1 is"),
]

# English stop words dropped by the full cleaner.  The negators not, no and
# never are absent on purpose: they were already turned into NOT_ tokens.
STOP_WORDS = [
    "a", "about", "above", "after", "again", "against", "all", "am", "an", "and", "any", "are", "as", "at",
    "be", "because", "been", "before", "being", "below", "between", "both", "but", "by",
    "could", "did", "do", "does", "doing", "down", "during", "each", "few", "for", "from", "further",
    "had", "has", "have", "having", "he", "her", "here", "hers", "herself", "him", "himself", "his", "how",
    "i", "if", "in", "into", "is", "it", "its", "itself", "just", "me", "more", "most", "my", "myself",
    "now", "of", "off", "on", "once", "only", "or", "other", "our", "ours", "ourselves", "out", "over", "own",
    "same", "she", "should", "so", "some", "such", "than", "that", "the", "their", "theirs", "them",
    "themselves", "then", "there", "these", "they", "this", "those", "through", "to", "too",
    "under", "until", "up", "very", "was", "we", "were", "what", "when", "where", "which", "while", "who",
    "whom", "why", "will", "with", "would", "you", "your", "yours", "yourself", "yourselves",
]

# Inflected form -> lemma.  Unknown tokens are left alone.
LEMMAS = {
    "was": "be", "were": "be", "is": "be", "are": "be", "been": "be", "being": "be", "am": "be",
    "has": "have", "had": "have", "having": "have",
    "does": "do", "did": "do", "done": "do", "doing": "do",
    "went": "go", "gone": "go", "goes": "go", "going": "go",
    "made": "make", "makes": "make", "making": "make",
    "bought": "buy", "buys": "buy", "buying": "buy",
    "used": "use", "uses": "use", "using": "use",
    "loved": "love", "loves": "love", "loving": "love",
    "liked": "like", "likes": "like", "liking": "like",
    "tried": "try", "tries": "try", "trying": "try",
    "felt": "feel", "feels": "feel", "feeling": "feel",
    "left": "leave", "leaves": "leave", "leaving": "leave",
    "got": "get", "gets": "get", "getting": "get", "gotten": "get",
    "applied": "apply", "applies": "apply", "applying": "apply",
    "broke": "break", "broken": "break", "breaks": "break",
    "products": "product", "skins": "skin", "lips": "lip", "eyes": "eye", "weeks": "week", "days": "day",
    "months": "month", "bottles": "bottle", "colors": "color", "colours": "colour", "shades": "shade",
    "better": "good", "best": "good", "worse": "bad", "worst": "bad",
    "smells": "smell", "smelled": "smell", "smelling": "smell",
    "works": "work", "worked": "work", "working": "work",
    "lasts": "last", "lasted": "last", "lasting": "last",
}
