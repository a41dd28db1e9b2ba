"""Clean and normalize codes, tax ids, names and descriptions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

WHITESPACE = " \t\r\n"
TAX_ID_PUNCTUATION = "[.,/-]"
OPERATOR_MARK = "#"

# Accented letters in Portuguese names, mapped by position to their ASCII equivalents.
ACCENTED_LETTERS = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
PLAIN_LETTERS = "AAAAAEEEEIIIIOOOOOUUUUC"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def trimmed(text: Column | str) -> Column:
    """Apply `strip` and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text has a non-whitespace character. Scanning stops at the first one."""
    return ltrim(text, lit(WHITESPACE)) != ""


def matches_when_trimmed(text: Column | str, pattern: str) -> Column:
    """Return whether the text fully matches a regex, ignoring leading and trailing whitespace."""
    padding = f"[{WHITESPACE}]*+"
    return regexp_like(text, lit(rf"\A{padding}(?:{pattern}){padding}\z"))


def clean_code(code: Column | str, drop_hash: bool = False) -> Column:
    """Trim an instrument code, optionally removing the ``#`` characters entered by operators."""
    return trimmed(replace(code, lit(OPERATOR_MARK)) if drop_hash else code)


def normalize_tax_id(tax_id: Column | str) -> Column:
    """Remove punctuation from a tax id. It remains a string and is not padded or validated."""
    return trimmed(regexp_replace(tax_id, TAX_ID_PUNCTUATION, ""))


def short_description(description: Column | str) -> Column:
    """Return the stripped text before the last hyphen.

    The description is returned unchanged if it has no hyphen after its first character.
    """
    prefix_length = (
        length(description) - length(substring_index(description, "-", -1)) - 1
    )
    return coalesce(
        when(prefix_length > 0, strip(left(description, prefix_length))), description
    )


def fold_code(code: Column | str) -> Column:
    """Normalize a code to uppercase ASCII letters and digits, or null if it has none."""
    uppercased = translate(code, ascii_lowercase, ascii_uppercase)
    return nullif(regexp_replace(uppercased, "[^A-Z0-9]+", ""), lit(""))


def fold_name(name: Column | str) -> Column:
    """Normalize a name to unaccented, uppercase, single-spaced words, or null if none remain."""
    unaccented = translate(
        name,
        ACCENTED_LETTERS + ACCENTED_LETTERS.lower() + ascii_lowercase,
        PLAIN_LETTERS + PLAIN_LETTERS + ascii_uppercase,
    )
    return trimmed(regexp_replace(unaccented, "[^A-Z0-9]+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text, without padding."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
