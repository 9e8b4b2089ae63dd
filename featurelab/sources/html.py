"""Table cells of stored HTML pages, extracted with built-in regular expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from featurelab.functions.text import html_text

TD_PATTERN = r"(?is)<td\b[^>]*>(.*?)</td\s*>"


def td_cells(html: Column) -> Column:
    """Visible text of every ``td`` element, in document order, as an array."""
    raw = F.regexp_extract_all(html, F.lit(TD_PATTERN), 1)
    return F.transform(F.coalesce(raw, F.array().cast("array<string>")), lambda c: html_text(c))
