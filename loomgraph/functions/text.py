"""String expressions: stripping, slugs, escaping.  All are Catalyst expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomgraph.model import WHITESPACE


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(col != F.lit(""), col)


def slug(col: Column) -> Column:
    """Lower case with every U+0020 turned into one hyphen; nothing else changes."""
    return F.translate(F.lower(col), " ", "-")


def mint_iri(col: Column, base: str) -> Column:
    """Entity IRI of a label or id: the base followed by its slug."""
    return F.concat(F.lit(base), slug(col))


def count_char(col: Column, char: str) -> Column:
    """Number of occurrences of one character."""
    return F.length(col) - F.length(F.replace(col, F.lit(char), F.lit("")))


def escape_html(col: Column) -> Column:
    """Escape '&', '<' and '>' for HTML text, ampersand first."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def escape_attribute(col: Column) -> Column:
    """Escape a value for a double-quoted HTML attribute."""
    return F.replace(escape_html(col), F.lit('"'), F.lit("&quot;"))


def escape_turtle_string(col: Column) -> Column:
    """Escape backslash, double quote, line feed and carriage return for a quoted literal."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


# Characters that may not appear inside a Turtle IRI reference: controls, space and these.
IRI_FORBIDDEN = '<>"{}|^`\\'


def percent_encode_iri(col: Column) -> Column:
    """Percent-encode the characters an IRI reference may not contain, leaving the rest."""
    out = col
    for ch in [chr(c) for c in range(0x21)] + list(IRI_FORBIDDEN):
        out = F.replace(out, F.lit(ch), F.lit("%{:02X}".format(ord(ch))))
    return out
