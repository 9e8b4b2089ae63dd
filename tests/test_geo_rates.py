import datetime as dt
import math

from pyspark.sql import functions as F

from featurelab.functions.geo import project, unproject
from featurelab.plans.geo import rejected_boxes, tile_grid
from featurelab.plans.rates import daily_rates, fetch_manifest, page_cells


def test_tile_grid_example(spark):
    boxes = spark.createDataFrame([(1, -29.44, -52.0, -29.45, -51.98, 18), (2, -29.45, -52.0, -29.44, -51.98, None),
                                   (3, -29.44, -52.0, -29.45, -52.0, 18)],
                                  "box_id long, nw_lat double, nw_lon double, se_lat double, se_lon double, zoom int")
    tiles = tile_grid(boxes).collect()
    assert len(tiles) == 24 and {t["box_id"] for t in tiles} == {1}
    assert {(t["req_w"], t["req_h"]) for t in tiles} == {(622, 568)}
    assert max(t["off_x"] for t in tiles) == 5 * 622 and max(t["off_y"] for t in tiles) == 3 * 536
    assert sorted(r["box_id"] for r in rejected_boxes(boxes).collect()) == [2, 3]


def test_projection_round_trip(spark):
    df = spark.createDataFrame([(-12.05, -77.04), (84.9, 179.0), (0.0, 0.0)], "lat double, lon double")
    z = F.lit(18)
    px, py = project(F.col("lat"), F.col("lon"), z)
    lat, lon = unproject(px, py, z)
    for r in df.select("lat", "lon", lat.alias("a"), lon.alias("b"), px.alias("px")).collect():
        assert math.isclose(r["a"], r["lat"], abs_tol=1e-9) and math.isclose(r["b"], r["lon"], abs_tol=1e-9)
    nw = df.select(px.alias("px"), py.alias("py")).collect()[2]
    assert nw["px"] == 0.0 and abs(nw["py"]) < 1e-6


# made-up rate pages in the stored format: header cells, stray cells, wrapped dates, a re-fetch
PAGE_A = ("<table><tr><td class='hd'>PEN USD</td><td>PEN/USD</td></tr>"
          "<tr><td>lunes, 3 de febrero de 2020</td><td>1 PEN = 0,2965 USD</td></tr>"
          "<tr><td>Sin datos</td></tr>"
          "<tr><td>  <b>Martes, 4 de Febrero de 2020</b>&nbsp;</td><td>1 PEN = 0,2970 USD</td></tr>"
          "<tr><td>mi&eacute;rcoles, 5 de febrero de 2020</td><td></td></tr></table>")
PAGE_B = "<table><tr><td>lunes, 3 de febrero de 2020</td><td>1 PEN = 0,3000 USD</td></tr></table>"


def _pages(spark):
    return spark.createDataFrame([(1, "PEN-USD", "febrero-2020", dt.datetime(2020, 3, 1), PAGE_A),
                                  (2, "PEN-USD", "febrero-2020", dt.datetime(2020, 3, 2), PAGE_B)],
                                 "page_id long, par string, slug string, fetched_at timestamp, html string")


def test_cells_drop_marker_and_renumber(spark):
    cells = [(r["pos"], r["cell"]) for r in page_cells(_pages(spark)).where("page_id = 1").orderBy("pos").collect()]
    assert cells[0] == (0, "PEN/USD") and cells[3] == (3, "Sin datos")
    assert cells[4] == (4, "Martes, 4 de Febrero de 2020") and cells[6] == (6, "miércoles, 5 de febrero de 2020")
    assert cells[7] == (7, "")


def test_rates_pair_within_page_and_latest_fetch_wins(spark):
    got = {(r["date"], r["rate"], r["month"]) for r in daily_rates(_pages(spark)).collect()}
    assert got == {(dt.date(2020, 2, 3), 0.3, "02"), (dt.date(2020, 2, 4), 0.297, "02")}


def test_manifest_months_and_stored_flag(spark):
    m = fetch_manifest(_pages(spark), "2020-01-15", "2020-03-01", "https://x/").collect()
    assert sorted((r["slug"], r["stored"], r["url"]) for r in m) == [
        ("enero-2020", False, "https://x/pen-usd/enero-2020"), ("febrero-2020", True, "https://x/pen-usd/febrero-2020")]
