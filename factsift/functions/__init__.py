"""Column expressions: text cleaning, infobox parameters, tokens and BM25."""

from factsift.functions import infobox, text, tokens

__all__ = ["infobox", "text", "tokens"]
