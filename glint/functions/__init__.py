"""Column expressions: text statistics and cleaning, tokens, ratings, HTML main text, content keys."""
