"""Build logo URLs, and SVG data URIs that reports can display without network requests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    trim,
    url_encode,
    when,
)

SVG_PREFIX = "data:image/svg+xml;utf8,"

# Punctuation left unescaped in data URIs, in addition to ASCII letters, digits and spaces.
LITERAL_PUNCTUATION = "=:/;,.-_()~"

# Punctuation that form encoding does not escape.
_FORM_SAFE_CHARS = ".-_*"


def logo_url(base_url: Column, code: Column, variant: Column) -> Column:
    """Return BASE_URL/light/CODE_l.svg for the light variant, otherwise BASE_URL/VARIANT/CODE_d.svg."""
    suffix = when(variant == "light", "_l.svg").otherwise("_d.svg")
    return concat(base_url, lit("/"), variant, lit("/"), code, suffix)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace or U+001C to U+001F with a single space, then trim."""
    return trim(regexp_replace(text, r"[\p{IsWhite_Space}\x1c-\x1f]+", " "))


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes, except ASCII letters, digits, spaces and `LITERAL_PUNCTUATION`."""
    # Spark's url_encode uses form encoding, so replace the sequences that differ from our encoding.
    replacements = {"+": " ", "*": "%2A"}
    replacements |= {
        f"%{ord(char):02X}": char
        for char in LITERAL_PUNCTUATION
        if char not in _FORM_SAFE_CHARS
    }
    encoded = url_encode(text)
    for form_encoded, replacement in replacements.items():
        encoded = replace(encoded, lit(form_encoded), lit(replacement))
    return encoded


def data_uri(text: Column, prefix: str = SVG_PREFIX) -> Column:
    """Collapse whitespace and encode the full text as a data URI."""
    return concat(lit(prefix), percent_encode(collapse_whitespace(text)))
