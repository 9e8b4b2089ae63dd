"""Text normalisation and HTML cell text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_text(c: Column) -> Column:
    """Lower-case, every non-alphanumeric character to a space, runs collapsed, trimmed.

    Letters and digits of any script (accented letters included) are kept.
    """
    lowered = F.lower(c)
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")
    return F.trim(spaced)


def html_text(c: Column) -> Column:
    """Visible text of an HTML fragment.

    Tags removed, ``&nbsp;`` as a space, other entities decoded, white space collapsed
    and trimmed. Entity decoding uses the text-escaping utilities bundled with Spark.
    """
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    nbsp = F.regexp_replace(no_tags, r"(?i)&nbsp;?", " ")
    decoded = F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                              F.lit("unescapeHtml4"), nbsp)
    spaced = F.regexp_replace(decoded, r"[\s ]+", " ")
    return F.trim(spaced)


def form_encode(c: Column) -> Column:
    """Encode as an HTML form value: ``A-Za-z0-9.-*_`` kept, space as ``+``, other UTF-8 bytes ``%XX``."""
    return F.call_function("url_encode", c)
