"""Column expressions for cleaning manually entered text. Trimming removes only leading and trailing spaces."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALNUM_SPACE_CHARS = "A-Za-z0-9 "
_WRONG_CASE_PATTERN = "(?<![A-Za-z0-9])[a-z]|[A-Za-z0-9][A-Z]"
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

# Maps accented lower-case Latin letters to ASCII. Stroked letters have no Unicode decomposition and are added manually.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
} | {"ø": "o", "ł": "l", "đ": "d"}


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces."""
    return F.isnotnull(blank_to_null(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def code(text: Column | str) -> Column:
    """Normalise an id or code by trimming and upper-casing it. Blank values become null."""
    return F.upper(blank_to_null(text))


def code_sql(column: str) -> str:
    """Return the SQL equivalent of ``code``, for use in views."""
    return f"upper(nullif(trim(`{column}`), ''))"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def proper_case(column: str) -> Column:
    """Trim, then capitalise each run of ASCII letters and digits: `` o'VEL-ka`` becomes ``O'Vel-Ka``."""
    return F.expr(proper_case_sql(column))


def proper_case_sql(column: str) -> str:
    """Return the SQL expression for ``proper_case``.

    Spark's ``initcap`` splits words only on spaces and changes the case of accented letters, so it is applied per
    segment of ASCII letters, digits and spaces. Most values are already correctly cased or have a single segment.
    """
    text = f"trim(`{column}`)"
    segments = f"regexp_extract_all({text}, '[{_ALNUM_SPACE_CHARS}]+|[^{_ALNUM_SPACE_CHARS}]+', 0)"
    return f"""CASE
        WHEN {text} NOT RLIKE '{_WRONG_CASE_PATTERN}' THEN {text}
        WHEN {text} NOT RLIKE '[^{_ALNUM_SPACE_CHARS}]' THEN initcap({text})
        ELSE array_join(transform({segments}, part -> if(part RLIKE '[^{_ALNUM_SPACE_CHARS}]', part, initcap(part))), '')
    END"""


def name_words(name: Column | str) -> Column:
    """Split a name into sorted, distinct, lower-case words without accents or apostrophes, for name matching."""
    normalised = F.translate(
        F.lower(name), "".join(_BASE_LETTERS) + "'’", "".join(_BASE_LETTERS.values())
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0))
    )


def is_true(text: Column | str) -> Column:
    """Check whether the trimmed text equals ``true``, ignoring case. Null evaluates to false."""
    return F.lower(F.trim(text)).eqNullSafe("true")


def plain_decimal(text: Column | str, precision: int = 3, scale: int = 2) -> Column:
    """Parse a decimal with no exponent, rounding half away from zero. Return null on invalid input or overflow."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_DECIMAL_PATTERN),
        trimmed.try_cast(f"decimal({precision},{scale})"),
    )


def matches_term(text: Column | str, term: str) -> Column:
    """Check whether the text contains the search term, treating ``_`` and ``%`` as SQL LIKE wildcards."""
    return F.like(text, F.lit("%" + term.replace("\\", "\\\\") + "%"))


def contains_ignoring_case(value: Column, text: str) -> Column:
    """Check whether ``value``, cast to a string, contains the literal ``text``, ignoring case."""
    return F.lower(value.cast("string")).contains(F.lower(F.lit(text)))
