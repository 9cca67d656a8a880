"""Tokenising and ranking expressions shared by documents and queries."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# A token: a run of letters, combining marks, digits and underscores; a single
# "." or apostrophe between two runs joins them ("d.c", "n'dara", "2.5").
TOKEN = r"[\p{L}\p{M}\p{N}_]+(?:[.'][\p{L}\p{M}\p{N}_]+)*+"

# BM25 parameters.
K1 = 1.2
B = 0.75


def lowered(value: Column) -> Column:
    """A text in lower case, every character by itself.

    ``lower`` looks around a capital sigma and turns a dotted capital I into two characters, so these go first.
    """
    return F.lower(F.translate(value, "\u03a3\u0130", "\u03c3i"))


def tokens(value: Column) -> Column:
    """Lower-case tokens of a text value, in order, as an array."""
    return F.regexp_extract_all(lowered(value), F.lit(TOKEN), 0)


def idf(df: Column, n_docs: Column) -> Column:
    """ln(1 + (N - df + 0.5) / (df + 0.5))."""
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def bm25_term(idf_col: Column, tf: Column, dl: Column, avgdl: Column, k1: float = K1, b: float = B) -> Column:
    """One term's BM25 contribution: idf * tf / (tf + k1 * (1 - b + b * dl / avgdl))."""
    return idf_col * tf / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / avgdl))


def idf_value(df: int, n_docs: int) -> float:
    """Plain-Python idf, for tests and small examples."""
    return math.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))


def rounded(score: Column) -> Column:
    """A score as it is compared: at 6 decimals."""
    return F.round(score, 6)
