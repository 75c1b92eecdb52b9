"""Parse fields from catalog text, which has lines such as ``Item Name: ...`` and ``Unit: ...``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.numbers import finite_or_null, parse_decimal

UNKNOWN = "unknown"
MIN_BRANDED_NAME_LENGTH = 3
MAX_BRAND_LENGTH = 20

# Field label prefixes, and the articles that may precede a brand name.
_NAME_LABEL = "Item Name: "
_BULLET_LABEL = r"Bullet Point \p{Nd}+: "
_VALUE_LABEL = "Value: "
_UNIT_LABEL = "Unit: "
_ARTICLES = "the|a|an"

_SPACE = r"\p{IsWhite_Space}"
_NON_SPACE = r"\P{IsWhite_Space}"


def _field_pattern(label: str) -> str:
    """Build a regex for a labelled line ending in a line feed; group 1 is the trimmed value."""
    # (?d) makes the dot match any character except a line feed.
    return rf"(?d){label}(?>[{_SPACE}&&[^\n]]*((?:.*{_NON_SPACE})?).*)\n"


def item_name(content: Column) -> Column:
    """Extract the first item name, or an empty string if there is none."""
    return F.regexp_extract(content, _field_pattern(_NAME_LABEL), 1)


def extract_bullets(content: Column) -> Column:
    """Extract all bullet points in order, including empty ones."""
    return F.regexp_extract_all(content, F.lit(_field_pattern(_BULLET_LABEL)), 1)


def extract_value_text(content: Column) -> Column:
    """Extract the raw text of the first value field, or an empty string if there is none."""
    return F.regexp_extract(content, _field_pattern(_VALUE_LABEL), 1)


def unit(content: Column) -> Column:
    """Extract the first unit field, which may be empty, or ``unknown`` if there is none."""
    units = F.regexp_extract_all(content, F.lit(_field_pattern(_UNIT_LABEL)), 1)
    return F.when(content.isNotNull(), F.coalesce(F.get(units, 0), F.lit(UNKNOWN)))


def parse_quantity(text: Column) -> Column:
    """Parse text as a number, falling back to the first number in it: ``12.5 oz`` gives 12.5."""
    first_number = F.regexp_extract(text, r"[0-9]+\.?[0-9]*", 0).try_cast("double")
    return finite_or_null(F.coalesce(parse_decimal(text), first_number))


def brand(name: Column, skip_article: bool = False) -> Column:
    """Extract the lowercased first word of a trimmed item name, optionally skipping an article."""
    article = rf"(?:(?i:{_ARTICLES}){_SPACE}+)?" if skip_article else ""
    word = F.regexp_extract(name, rf"^{article}({_NON_SPACE}+)", 1)
    return F.when(F.length(name) < MIN_BRANDED_NAME_LENGTH, UNKNOWN).otherwise(
        F.substring(F.lower(word), 1, MAX_BRAND_LENGTH)
    )


def words(text: Column) -> Column:
    """Split text into words on Unicode whitespace."""
    normalised = F.regexp_replace(text, f"[{_SPACE}&&[^ ]]", " ")
    return F.array_remove(F.split(normalised, " "), "")


def tokens(text: Column) -> Column:
    """Extract tokens of two or more letters, numbers or underscores; empty array for null text."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}_]{2,}"), 0
    )


def has_digit(text: Column) -> Column:
    """Check whether the text contains a Unicode decimal digit."""
    return text.rlike(r"\p{Nd}")
