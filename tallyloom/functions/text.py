"""Unicode-aware label normalisation and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a decimal number with an optional sign and exponent.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case: ``o'neil e-BOOK`` becomes ``O'Neil E-Book``.

    ``initcap`` only starts a new word after a space, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def normalize_label(text: Column | str) -> Column:
    """Trim whitespace and apply title case, so that variants of a label compare equal."""
    return title_case(F.btrim(text, F.lit(WHITE_SPACE)))


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return _extract_matches(text, r"\P{IsWhite_Space}+")


def terms(text: Column | str) -> Column:
    """Extract runs of two or more letters, numbers or underscores from the lowercased text."""
    return _extract_matches(F.lower(text), r"[\p{L}\p{N}_]{2,}")


def extract_words(text: Column | str) -> Column:
    """Extract runs of letters from the lowercased text."""
    return _extract_matches(F.lower(text), r"\p{L}+")


def extract_sentences(text: Column | str) -> Column:
    """Split text into sentences after each word ending in ``.``, ``!`` or ``?``, collapsing whitespace."""
    return F.array_remove(F.split(F.array_join(words(text), " "), r"(?<=[.!?]) "), "")


def parse_finite_number(text: Column) -> Column:
    """Parse text as a double. Return NULL unless it fully matches ``DECIMAL`` and the value is finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(rf"\A{DECIMAL}\z") & (F.abs(value) < float("inf")), value)
