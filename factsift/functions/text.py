"""Column expressions that clean wikitext and HTML.

Everything here is built from Spark SQL functions, so it runs inside the JVM,
in whole-stage code generation where Spark supports it, and on any text column.
Patterns avoid repeated alternations over unbounded input (they overflow the
regex engine's stack on long articles): repeated groups are bounded or
possessive, and free text is matched with character classes.
"""

from __future__ import annotations

import html.entities
import json
from functools import reduce

from pyspark.sql import Column, functions as F

# A tag lying on one line: "<", no ">" and no newline, then ">".
TAG = r"<[^>\n]*>"

# HTML comments, which may span lines.
COMMENT = r"(?s)<!--.*?-->"

# Footnotes: a self-closing <ref ... /> or a paired <ref ...>...</ref>.
REF = r"(?is)<ref(?:\s[^>]*)?/>|<ref(?:\s[^>]*)?>.*?</ref\s*>"

# A character reference ending in ";": decimal, hexadecimal or named.
ENTITY = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"

# Parameter labels deleted by strip_keys, in this order.
KEY_LABELS = ["capital", "currency", "GDP_PPP"]

# Template names that only carry formatting or trend arrows; they are deleted
# where a template opens. Any name of letters and spaces ending in "list" is
# treated the same way (hlist, plainlist, unbulleted list).
NOISE_TEMPLATES = [
    "IncreaseNeutral", "DecreaseNeutral", "IncreasePositive", "DecreasePositive",
    "IncreaseNegative", "DecreaseNegative", "increase", "Increase", "decrease",
    "Decrease", "nowrap",
]

_NOISE_NAME = r"(\{\{ *)(?:" + "|".join(NOISE_TEMPLATES) + r"|[\p{L} ]*list) *(?=\||\}\})"
_HIDDEN_PARAM = r"(?<=\|)( *)hidden( *)(?=\||\}\})"
_WIKI_LINK = r"\[\[([^\]|\n]*)(?:\|[^\]\n]*)?\]\]"
_ASIDE = r"\([^)]*\)"
_SPACE_RUN = r"[\s\p{Z}\x{85}]+"


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once as ``v``.

    Inside lambda functions Spark does not share repeated subexpressions, so
    an expression used several times is bound once through a one-element
    array instead of being copied into the plan (and evaluated) repeatedly.
    """
    return F.get(F.transform(F.array(value), body), 0)


def empty_to_null(s: Column) -> Column:
    """NULL for an empty string, the string otherwise, evaluating ``s`` once."""
    return F.get(F.array_remove(F.array(s), F.lit("")), 0)


def _named_entity_map() -> Column:
    # Built from the HTML5 reference list that ships with Python; only the
    # names that end in ";" count as references. One JSON literal parsed once
    # by constant folding keeps the plan small (thousands of literal nodes
    # would cost seconds of planning per query).
    names = {k: v for k, v in html.entities.html5.items() if k.endswith(";")}
    return F.from_json(F.lit(json.dumps(names, sort_keys=True)), "map<string,string>")


def _code_point_text(cp: Column) -> Column:
    # The decoder would take U+FEFF for a byte-order mark and drop it.
    return F.when(cp == 0xFEFF, F.lit("\ufeff")).otherwise(F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32"))


def _code_point(ref: Column) -> Column:
    """Code point of a numeric reference (NULL when too long to be valid)."""
    hexa = F.substring(ref, 3, 1).isin("x", "X")
    digits = F.when(hexa, ref.substr(F.lit(4), F.length(ref) - 4)).otherwise(ref.substr(F.lit(3), F.length(ref) - 3))
    no_zeros = F.regexp_replace(digits, "^0+", "")
    return bind(no_zeros, lambda d: F.when(
        hexa,
        F.when(F.length(d) <= 6, F.coalesce(F.conv(d, 16, 10).try_cast("bigint"), F.lit(0))),
    ).otherwise(F.when(F.length(d) <= 7, F.coalesce(d.try_cast("bigint"), F.lit(0)))))


def _decode_reference(ref: Column, names: Column) -> Column:
    numeric = bind(
        _code_point(ref),
        lambda cp: F.when((cp <= 0x10FFFF) & ((cp < 0xD800) | (cp > 0xDFFF)), _code_point_text(cp)),
    )
    name = ref.substr(F.lit(2), F.length(ref) - 1)  # "amp;" for "&amp;"
    named = F.try_element_at(names, name)
    decoded = F.when(F.substring(ref, 2, 1) == "#", numeric).otherwise(named)
    return F.coalesce(decoded, ref)


def decode_entities(text: Column) -> Column:
    """Replace every character reference once, left to right.

    Named references use the HTML5 list; numeric ones must name a code point
    up to U+10FFFF that is not a surrogate. Anything else stays as written,
    and decoded output is never decoded again (``&amp;lt;`` gives ``&lt;``).
    """
    names = _named_entity_map()
    refs = F.regexp_extract_all(text, F.lit(ENTITY), 0)
    pieces = F.split(text, ENTITY, -1)
    decoded = F.transform(refs, lambda r: _decode_reference(r, names))
    joined = F.array_join(
        F.zip_with(pieces, decoded, lambda p, d: F.concat(F.coalesce(p, F.lit("")), F.coalesce(d, F.lit("")))),
        "",
    )
    return F.when(F.instr(text, "&") > 0, joined).otherwise(text)


def strip_tags(text: Column) -> Column:
    """Delete every one-line ``<...>`` span; the text between tags stays."""
    return F.regexp_replace(text, TAG, "")


def strip_comments_and_refs(text: Column) -> Column:
    """Delete ``<!-- -->`` comments (across lines) and ``<ref>`` footnotes."""
    return F.regexp_replace(F.regexp_replace(text, COMMENT, ""), REF, "")


def prepare_article(text: Column) -> Column:
    """The text that fact patterns search: no comments or footnotes, entities
    decoded once, one-line tags removed."""
    return strip_tags(decode_entities(strip_comments_and_refs(text)))


def strip_keys(text: Column, keys: list[str] | None = None) -> Column:
    """Delete ``[|][ ]key<white space>=`` for each key, in order."""
    keys = KEY_LABELS if keys is None else keys
    return reduce(lambda acc, k: F.regexp_replace(acc, r"\|? ?" + k + r"\s*=", ""), keys, text)


def strip_noise(text: Column) -> Column:
    """Delete trend, nowrap and list template names where a template opens and
    lone ``hidden`` parameters, then turn pipes and asterisks into spaces."""
    named = F.regexp_replace(text, _NOISE_NAME, "$1")
    unhidden = F.regexp_replace(named, _HIDDEN_PARAM, "$1$2")
    return F.translate(unhidden, "|*", "  ")


def strip_punctuation(text: Column) -> Column:
    """Delete brackets, braces, commas and runs of two or more apostrophes,
    collapse white space (Unicode spaces included) and trim; empty gives NULL."""
    s = F.regexp_replace(text, r"[\[\]{},]", "")
    s = F.regexp_replace(s, "'{2,}", "")
    s = F.trim(F.regexp_replace(s, _SPACE_RUN, " "))
    return empty_to_null(s)


def clean_value(raw: Column) -> Column:
    """Clean one raw parameter value: links give their target, parenthesised
    asides go, then strip_noise and strip_punctuation."""
    linked = F.regexp_replace(raw, _WIKI_LINK, "$1")
    no_aside = F.regexp_replace(linked, _ASIDE, "")
    return strip_punctuation(strip_noise(no_aside))


def any_substring(text: Column, words: list[str]) -> Column:
    """True when ``text`` contains any of ``words`` literally."""
    return reduce(lambda acc, w: acc | text.contains(w), words[1:], text.contains(words[0]))
