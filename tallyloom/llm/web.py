"""Column expressions for parsing URLs and HTML. NULL is treated as the empty string."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate elements that are not part of the page's main content.
_HIDDEN_ELEMENTS = "script|style|template|nav|footer|aside"


def _part(text: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://``, up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(_part(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?``, ``#`` or the end."""
    return _part(url, "://[^/?#]*([^?#]*)")


def find_first_tag(
    html: Column, name: str, attr_filter: tuple[str, str] | None = None
) -> Column:
    """Return the first opening tag with this name, optionally filtered by an (attribute, value) pair."""
    lookahead = (
        rf"""(?=[^<>]*\s{attr_filter[0]}\s*=\s*["']?{attr_filter[1]}["'\s/>])"""
        if attr_filter
        else ""
    )
    return _part(html, rf"(?i)(<{name}(?=\s){lookahead}[^<>]*>)")


def extract_attribute(tag: Column, name: str) -> Column:
    """Extract a quoted or unquoted attribute value from a tag."""
    value = _part(
        tag, rf"""(?i)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    )
    return F.replace(F.trim(value), F.lit("&amp;"), F.lit("&"))


def strip_boilerplate(html: Column) -> Column:
    """Remove comments, scripts, styles and navigation. An unclosed element is removed through the end of the page."""
    pattern = rf"(?is)<(?:!--.*?(?:-->|\z)|({_HIDDEN_ELEMENTS})[\s>].*?(?:</\1\s*>|\z))"
    return F.regexp_replace(F.coalesce(html, F.lit("")), pattern, " ")


def extract_visible_text(html: Column) -> Column:
    """Extract a page's main text, replacing tags and character references with spaces."""
    return F.regexp_replace(strip_boilerplate(html), r"<[^<>]*>|&#?\w{1,32};", " ")
