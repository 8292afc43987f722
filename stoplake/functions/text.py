"""Whitespace, case and value normalisation for strings. Nulls propagate unless documented otherwise."""

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from stoplake.functions.constants import is_one_of, literal_map
from stoplake.schema import MISSING_TOKENS, COLUMN_ALIASES

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_BREAK_PATTERN = r"[^ A-Za-z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"

# Match trimmed Latin text that is already in title case. Java matches listed characters much faster than ranges.
_UPPERCASE_LETTERS = string.ascii_uppercase + "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_NON_LETTERS = re.escape(string.digits + string.punctuation + string.whitespace)
_TITLE_CASE_PATTERN = rf"\A(?!\s)(?:[{_UPPERCASE_LETTERS}][{_UPPERCASE_LETTERS.lower()}]*+(?![{_UPPERCASE_LETTERS}])|[{_NON_LETTERS}]++)*+(?<!\s)\z"


def strip(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    # btrim checks both ends against every whitespace character, so skip it when both ends are visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def upper(text: Column) -> Column:
    """Strip whitespace and convert to upper case."""
    return F.upper(strip(text))


def lower(text: Column) -> Column:
    """Strip whitespace and convert to lower case."""
    return F.lower(strip(text))


def title(text: Column) -> Column:
    """Strip and title-case. Any uncased character is a word boundary: ``1ST ST/MAIN`` becomes ``1St St/Main``."""
    # initcap splits words only on spaces, so temporarily insert a marker and a space at all other word boundaries.
    marked = F.regexp_replace(strip(text), _WORD_BREAK_PATTERN, "$0| ")
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        F.replace(F.initcap(marked), F.lit("| "))
    )


def to_plain_string(value: Column, data_type: DataType) -> Column:
    """Convert any value to a string, formatting decimals at full scale without scientific notation."""
    if isinstance(data_type, DecimalType):
        # A cast is much cheaper, but formats zero as 0E-7 unless ANSI mode is on.
        return F.when(
            F.abs(value) < 1, F.format_number(value, data_type.scale)
        ).otherwise(value.cast("string"))
    return value.cast("string")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def null_if_in(text: Column, values: Iterable[str]) -> Column:
    """Replace any of ``values`` with null."""
    return F.when(~is_one_of(text, values), text)


def null_if_missing(text: Column) -> Column:
    """Replace CSV missing-value tokens with null."""
    return null_if_in(text, MISSING_TOKENS)


def restrict_to_allowed(text: Column, allowed: Iterable[str], default: str) -> Column:
    """Keep allowed values and replace everything else, including null, with ``default``."""
    return F.when(is_one_of(text, allowed), text).otherwise(default)


def null_unless_length(text: Column, length: int) -> Column:
    """Return the text if it has exactly ``length`` code points, otherwise null."""
    return F.when(F.length(text) == length, text)


def replace_aliases(text: Column, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match an alias, leaving other values unchanged."""
    # Spark map lookups are linear scans, so rule out non-aliases with a hash-based membership check first.
    return F.when(is_one_of(text, aliases), literal_map(aliases)[text]).otherwise(text)


def column_name(header: Column) -> Column:
    """The canonical column name for a header field: ``Vehicle / Type`` gives ``vehicle_type``."""
    snake_case = F.regexp_replace(lower(header), r"(?U)[\s/]+", "_")
    return replace_aliases(
        F.regexp_replace(snake_case, "[^a-z0-9_]", ""), COLUMN_ALIASES
    )


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return an array of all matches of ``pattern``, or of the given capture group."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def consonant_skeleton(text: Column) -> Column:
    """Lower-case the text, remove digits, punctuation and non-initial vowels, and collapse repeated letters.

    Full and abbreviated forms often share a skeleton: ``Rolled Past`` and ``RLLD PAST`` both become ``rld pst``.
    """
    words = F.trim(
        F.regexp_replace(F.replace(F.lower(text), F.lit("'")), r"\P{L}+", " ")
    )
    consonants = F.regexp_replace(words, "(?<=[^ ])[aeiou]+", "")
    return F.regexp_replace(consonants, r"(.)\1++", "$1")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams after padding the text with a space at both ends."""
    space = F.lit(" ")
    return F.array_distinct(
        extract_matches(F.concat(space, text, space), "(?s)(?=(...))", 1)
    )
