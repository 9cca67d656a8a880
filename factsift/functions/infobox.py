"""Reading infobox parameters out of wikitext, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from factsift.functions.text import bind, clean_value, empty_to_null

# One parameter value: pieces that are whole [[...]] links, {{...}} templates
# nested up to two deep, or runs of text without | { } [ or newline; at most
# 64 pieces, so the repeated group can never exhaust the regex stack.
_VALUE_PIECES = (
    r"((?:\[\[[^\]\n]*\]\]"
    r"|\{\{[^{}]*(?:\{\{[^{}]*\}\}[^{}]*)*+\}\}"
    r"|[^|{}\[\n]+){0,64})"
)

# Scale words that may follow a number, with their powers of ten.
SCALE_WORDS = {"thousand": 3, "million": 6, "billion": 9, "trillion": 12}

_NUMBER = (
    r"([0-9]+)(?:\.([0-9]+))?(?: (" + "|".join(SCALE_WORDS) + r")(?![\p{L}\p{N}_]))?"
)

# A "languages" parameter: "|", optional spaces or tabs, "languages", "=".
LANGUAGES_PARAM = r"\|[ \t]*languages[ \t]*="

# A language phrase: a capitalised word, one space and "language".
LANGUAGE_PHRASE = r"\p{Lu}\p{Ll}+ language"

# First words of phrases that name no particular language.
LANGUAGE_STOP_WORDS = [
    "Official", "Two", "The", "These", "Minority", "National", "Other", "Common", "If",
    "Regional", "Native", "Spoken", "Endangered", "First", "Last", "Second", "What",
    "Local", "Recognised", "Known",
]


def parameter_pattern(key: str) -> str:
    """Regex whose group 1 is the raw value of each occurrence of ``key``."""
    return r"\|[ \t]*" + key + r"[ \t]*=[ \t]*" + _VALUE_PIECES


def raw_values(text: Column, key: str) -> Column:
    """All raw values of ``key`` in text order, as an array."""
    return F.regexp_extract_all(text, F.lit(parameter_pattern(key)), 1)


def parameters(text: Column) -> Column:
    """Every parameter in text order, nested ones included: an array of (param, value), values cleaned."""
    named = r"\|[ \t]*([\p{L}\p{N}_]+)[ \t]*=[ \t]*(?=" + _VALUE_PIECES + ")"
    names, values = (F.regexp_extract_all(text, F.lit(named), group) for group in (1, 2))
    return F.zip_with(names, values, lambda n, v: F.struct(n.alias("param"), clean_value(v).alias("value")))


def cleaned_values(text: Column, key: str) -> Column:
    """All values of ``key`` after cleaning, in text order (NULL for empty ones)."""
    return F.transform(raw_values(text, key), clean_value)


def merged_text(text: Column, key: str) -> Column:
    """The distinct non-NULL cleaned values of ``key``, in order, joined by a space."""
    values = F.array_distinct(F.filter(cleaned_values(text, key), lambda v: v.isNotNull()))
    return empty_to_null(F.array_join(values, " "))


def quantity(cleaned: Column) -> Column:
    """The number in a cleaned value, scaled by a following scale word.

    ``$`` and ``nowrap`` are ignored. The decimal point is moved in the digit
    string before one conversion to double, so the result is the exact product
    rounded once (4.1 million is 4100000.0). No digits gives NULL.
    """
    v = F.regexp_replace(F.regexp_replace(cleaned, r"\$", ""), "nowrap", "")
    parts = bind(v, lambda x: F.struct(
        F.regexp_extract(x, _NUMBER, 1).alias("whole"),
        F.regexp_extract(x, _NUMBER, 2).alias("frac"),
        _power_of(F.regexp_extract(x, _NUMBER, 3)).alias("power"),
    ))

    def shifted(m):
        padded = F.rpad(m["frac"], F.greatest(F.length(m["frac"]), m["power"]), "0")
        return bind(padded, lambda p: F.concat(
            m["whole"],
            p.substr(F.lit(1), m["power"]),
            F.lit("."),
            p.substr(m["power"] + 1, F.length(p) + 1),
            F.lit("0"),
        ))

    return bind(parts, lambda m: F.when(F.length(m["whole"]) > 0, shifted(m).try_cast("double")))


def _power_of(word: Column) -> Column:
    expr = F.lit(0)
    for name, power in SCALE_WORDS.items():
        expr = F.when(word == name, F.lit(power)).otherwise(expr)
    return expr


def quantities(text: Column, key: str) -> Column:
    """The quantity of each occurrence of ``key``, in text order."""
    return F.transform(cleaned_values(text, key), quantity)


def first_quantity(text: Column, key: str) -> Column:
    """The first non-NULL quantity of ``key``, or NULL."""
    return F.get(F.filter(quantities(text, key), lambda q: q.isNotNull()), 0)


def language_phrases(text: Column, stop_words: list[str] | None = None) -> Column:
    """Distinct ``Xxx language`` phrases minus stop phrases, sorted by code point."""
    stop_words = LANGUAGE_STOP_WORDS if stop_words is None else stop_words
    stop = F.array(*[F.lit(w + " language") for w in stop_words])
    found = F.regexp_extract_all(text, F.lit(LANGUAGE_PHRASE), 0)
    return F.array_sort(F.array_except(found, stop))


def languages(text: Column, stop_words: list[str] | None = None) -> Column:
    """Language phrases of an article that has a ``languages`` parameter, else NULL."""
    return F.when(text.rlike(LANGUAGES_PARAM), language_phrases(text, stop_words))
