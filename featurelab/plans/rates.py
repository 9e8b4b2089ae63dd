"""Exchange rates out of stored monthly rate pages, and the list of pages to fetch.

Pages are rows of a table (page id, currency pair, month slug, fetch time, HTML), so the
work is spread over pages; cells never leave their page.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurelab.functions.dates import month_number_es, month_slug
from featurelab.session import output_dir
from featurelab.sources.files import csv_scan, csv_sink
from featurelab.sources.html import td_cells
from featurelab.sources.tables import read_table

HEADER_MARKER = "PEN USD"
DATE_CELL = r"^[^,]*,\s*(\d{1,2}) de (\p{L}+) de (\d{4})$"
RATE_CELL = r"^1 \S+ = (\d+(?:,\d+)?) \S+$"


def page_cells(pages: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """``(page_id, pos, cell)``: every cell's text, header-marker cells dropped, renumbered from 0."""
    kept = F.filter(td_cells(F.col("html")), lambda c: ~c.contains(marker))
    return pages.select("page_id", F.posexplode(kept).alias("pos", "cell")).select(
        "page_id", F.col("pos").cast("int"), "cell")


def rate_rows(pages: DataFrame) -> DataFrame:
    """``(par, date, rate, month, fetched_at, page_id)``: a date cell paired with the cell right
    after it when that one reads ``1 X = N Y`` (decimal comma); everything else is ignored."""
    p = pages.select("par", "fetched_at", "page_id", td_cells(F.col("html")).alias("d"))
    p = p.withColumn("r", F.slice("d", 2, F.size("d")))
    p = p.select("par", "fetched_at", "page_id", F.explode(F.arrays_zip("d", "r")).alias("p"))
    d, r = F.col("p.d"), F.col("p.r")
    day = F.regexp_extract(d, "(?i)" + DATE_CELL, 1)
    mon = month_number_es(F.regexp_extract(d, "(?i)" + DATE_CELL, 2))
    year = F.regexp_extract(d, "(?i)" + DATE_CELL, 3)
    date = F.call_function("try_to_date", F.concat_ws("-", year, F.lpad(mon.cast("string"), 2, "0"),
                                                      F.lpad(day, 2, "0")), F.lit("yyyy-MM-dd"))
    rate = F.regexp_replace(F.regexp_extract(r, RATE_CELL, 1), ",", ".")
    ok = d.rlike("(?i)" + DATE_CELL) & r.rlike(RATE_CELL)
    out = p.where(ok).select("par", date.alias("date"), rate.cast("double").alias("rate"), "fetched_at", "page_id")
    return out.where(F.col("date").isNotNull()).withColumn("month", F.lpad(F.month("date").cast("string"), 2, "0"))


def daily_rates(pages: DataFrame) -> DataFrame:
    """One row per (par, date); when pages disagree the latest fetch, then highest page id, wins."""
    best = F.max(F.struct("fetched_at", "page_id", "rate", "month")).alias("b")
    return rate_rows(pages).groupBy("par", "date").agg(best).select("par", "date", "b.rate", "b.month")


def rate_page_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_cells(read_table(spark, data_dir, "rate_pages"))


def exchange_rate_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             run_date: _dt.date | None = None) -> DataFrame:
    """Extract daily rates and write them as headed CSV named for the run date.

    The output folder is ``exchange_rates_<yyyymmdd>``; a second run on the same day
    overwrites it. Returns the table read back from the CSV.
    """
    out_dir = out_dir or output_dir(spark, "exchange_rate_extraction")
    rates = daily_rates(read_table(spark, data_dir, "rate_pages"))
    path = csv_sink(rates, out_dir, "exchange_rates", run_date)
    return csv_scan(spark, path, schema="par string, date date, rate double, month string")


def fetch_manifest(pages: DataFrame, start: str, end: str, base: str) -> DataFrame:
    """``(par, slug, url, stored)``: one row per stored currency pair and month touched by a
    day in [start, end); ``stored`` tells whether a page for that pair and month exists."""
    months = F.sequence(F.trunc(F.lit(start).cast("date"), "month"),
                        F.trunc(F.date_sub(F.lit(end).cast("date"), 1), "month"), F.expr("interval 1 month"))
    months = F.when(F.lit(start).cast("date") < F.lit(end).cast("date"), months).otherwise(F.array().cast("array<date>"))
    pairs = pages.select("par").distinct()
    grid = pairs.select("par", F.explode(months).alias("m")).select("par", month_slug("m").alias("slug"))
    have = pages.select("par", "slug").distinct().withColumn("stored", F.lit(True))
    out = grid.join(have, ["par", "slug"], "left")
    return out.select("par", "slug", F.concat(F.lit(base), F.lower("par"), F.lit("/"), F.col("slug")).alias("url"),
                      F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))


def rate_page_manifest(spark: SparkSession, data_dir: str, start: str = "2018-01-01", end: str = "2021-03-01",
                       base: str = "https://tasas.example.net/") -> DataFrame:
    return fetch_manifest(read_table(spark, data_dir, "rate_pages"), start, end, base)


RATE_PAGE_MANIFEST_SQL = """
WITH m AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2021-02-01', INTERVAL 1 MONTH))::DATE AS m),
g AS (SELECT DISTINCT par FROM rate_pages),
s AS (SELECT g.par, ['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre',
                     'noviembre','diciembre'][month(m.m)] || '-' || CAST(year(m.m) AS VARCHAR) AS slug FROM g, m)
SELECT s.par, s.slug, 'https://tasas.example.net/' || lower(s.par) || '/' || s.slug AS url,
       EXISTS (SELECT 1 FROM rate_pages r WHERE r.par = s.par AND r.slug = s.slug) AS stored
FROM s
"""
