"""Column expressions over free text: locations, categories, summaries, URLs.

All of them are built from native Spark SQL functions so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls \t..\r, the
# separators \x1c..\x1f, space, NEL, NBSP and the Unicode space separators.
PY_SPACE_CLASS = (r"[\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}"
                  r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
PY_STRIP_PATTERN = rf"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$"

# Tokens that mean "no value" in a location part.
LOCATION_NULL_TOKENS = ("n/a", "")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove leading and trailing white space, tabs and other controls too."""
    return F.regexp_replace(_col(c), PY_STRIP_PATTERN, "")


def location_parts(c) -> Column:
    """Normalized location pieces, most general first (country, state, city).

    Split on commas, strip, lower-case, keep only ASCII letters, '/' and
    space, null the 'n/a' and empty pieces, reverse, then drop non-null
    pieces equal to an earlier non-null piece; nulls keep their places.
    """
    pieces = F.split(_col(c), ",", -1)
    cleaned = F.transform(
        pieces,
        lambda p: F.regexp_replace(F.lower(py_strip(p)), "[^a-zA-Z/ ]", ""))
    nulled = F.transform(
        cleaned, lambda p: F.when(~p.isin(*LOCATION_NULL_TOKENS), p))
    rev = F.reverse(nulled)
    return F.filter(
        rev, lambda x, i: x.isNull() | (F.array_position(rev, x) == i + 1))


def parse_location_cols(c, prefix: str = "location_") -> list[Column]:
    parts = location_parts(c)
    return [F.get(parts, 0).alias(f"{prefix}country"),
            F.get(parts, 1).alias(f"{prefix}state"),
            F.get(parts, 2).alias(f"{prefix}city")]


def split_location_raw_cols(c, mode: str = "rest") -> list[Column]:
    """City, state, country by position with trimming only.

    mode='rest': country is everything after the second comma.
    mode='last': country is the text after the last comma; with no comma the
    whole value is both city and country.
    """
    loc = _col(c)
    three = F.split(loc, ",", 3)
    city = py_strip(F.get(three, 0))
    state = py_strip(F.get(three, 1))
    if mode == "rest":
        country = py_strip(F.get(three, 2))
    elif mode == "last":
        country = py_strip(F.substring_index(loc, ",", -1))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return [city.alias("city"), state.alias("state"), country.alias("country")]


def first_category(c) -> Column:
    """First listed category: drop the brackets of a list literal, split on ', '."""
    cat = _col(c)
    body = F.when(cat.startswith("["),
                  F.substring(cat, F.lit(2), F.greatest(F.length(cat) - 2, F.lit(0)))
                  ).otherwise(cat)
    # substring_index returns the text before the first ', '.
    return F.substring_index(body, ", ", 1)


# A list literal of zero or more quoted strings: ['a', "b"] with optional
# spaces after the commas.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
CATEGORY_LIST_PATTERN = rf"^\[\s*(?:{_QUOTED}(?:\s*,\s*{_QUOTED})*)?\s*\]$"
CATEGORY_ITEM_PATTERN = r"""'([^']*)'|"([^"]*)\""""


def category_list(c) -> Column:
    """Parse a Python-style list literal of strings; malformed or null gives []."""
    cat = _col(c)
    items = F.regexp_extract_all(cat, F.lit(r"""('[^']*'|"[^"]*")"""), 1)
    unquoted = F.transform(items, lambda s: F.substring(s, F.lit(2), F.length(s) - 2))
    ok = cat.isNotNull() & cat.rlike(CATEGORY_LIST_PATTERN)
    return F.when(ok, unquoted).otherwise(F.array().cast("array<string>"))


def clean_text(c) -> Column:
    """Keep ASCII letters, digits and . , ! ?; collapse space runs; 'None' if blank."""
    s = F.regexp_replace(F.regexp_replace(_col(c), r"[^0-9a-zA-Z.,!?]", " "), " +", " ")
    return F.when(s.isNull() | s.isin("", " "), F.lit("None")).otherwise(s)


def word_count(c) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for null."""
    pattern = "[^" + PY_SPACE_CLASS[1:] + "+"
    return F.coalesce(F.regexp_count(_col(c), F.lit(pattern)), F.lit(0)).cast("long")


def char_count(c) -> Column:
    return F.coalesce(F.char_length(_col(c)), F.lit(0)).cast("long")


def url_domain(c) -> Column:
    """Host (with port) of a URL containing '://', else 'N/A'."""
    url = _col(c)
    return F.when(url.contains("://"), F.split_part(url, F.lit("/"), F.lit(3))
                  ).otherwise(F.lit("N/A"))


def normalize_name(c) -> Column:
    """Lower-case, runs of non letters/digits to one space, trim spaces."""
    s = F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+", " ")
    return F.regexp_replace(s, r"^ +| +$", "")


NUMBER_WORDS = ["Zero", "One", "Two", "Three", "Four", "Five"]


def book_prompt_text(title, summary_clean) -> Column:
    """'Book Title: {title}\\n Summary: {summary}\\n'."""
    return F.concat(F.lit("Book Title: "), _col(title), F.lit("\n Summary: "),
                    _col(summary_clean), F.lit("\n"))
