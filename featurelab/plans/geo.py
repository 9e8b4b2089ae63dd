"""Map jobs: pixel projection of client addresses, tiling of map boxes, image request lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurelab.functions import geo as G
from featurelab.functions.text import form_encode
from featurelab.session import output_dir
from featurelab.sources.tables import read_table

MAX_TILE = 640
LOGO_MARGIN = 16
STREET_BASE = "https://imagery.example.org/streetview?size=1200x800&location="


def project_points(points: DataFrame, zoom: int = 18) -> DataFrame:
    """Pixels at ``zoom`` and the coordinates recovered from them; null outside |lat| <= 85."""
    z = F.lit(zoom)
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.abs(F.col("lat")) <= 85.0)
    px, py = G.project(F.col("lat"), F.col("lon"), z)
    p = points.select("address_id", F.when(ok, px).alias("px"), F.when(ok, py).alias("py"))
    lat, lon = G.unproject(F.col("px"), F.col("py"), z)
    return p.select("address_id", "px", "py", lat.alias("lat_back"), lon.alias("lon_back"))


def _box_pixels(boxes: DataFrame) -> DataFrame:
    z = F.coalesce(F.col("zoom"), F.lit(18))
    nw_px, nw_py = G.project(F.col("nw_lat"), F.col("nw_lon"), z)
    se_px, se_py = G.project(F.col("se_lat"), F.col("se_lon"), z)
    return boxes.select("box_id", z.alias("z"), nw_px.alias("nw_px"), nw_py.alias("nw_py"),
                        (se_px - nw_px).alias("dx"), (nw_py - se_py).alias("dy"))


def rejected_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with no area (zero width or height) or inverted corners."""
    b = _box_pixels(boxes)
    return b.where(~((F.col("dx") > 0) & (F.col("dy") > 0)) | F.col("dx").isNull() | F.col("dy").isNull()) \
        .select("box_id", "dx", "dy")


def tile_grid(boxes: DataFrame, max_tile: int = MAX_TILE, margin: int = LOGO_MARGIN) -> DataFrame:
    """Cut each box into requests of at most ``max_tile`` pixels a side.

    cols = ceil(dx / max), w = ceil(dx / cols), likewise rows and h. Tile (x, y) is centred at
    (nw_px + w(x + 1/2), nw_py - h(y + 1/2) - margin), requested as w x (h + 2 margin) so
    the bottom logo strip can be cropped, and pasted at (x w, y h).
    """
    b = _box_pixels(boxes).where((F.col("dx") > 0) & (F.col("dy") > 0))
    b = b.withColumn("cols", F.ceil(F.col("dx") / max_tile)).withColumn("rows", F.ceil(F.col("dy") / max_tile))
    b = b.withColumn("w", F.ceil(F.col("dx") / F.col("cols"))).withColumn("h", F.ceil(F.col("dy") / F.col("rows")))
    t = b.select("*", F.explode(F.sequence(F.lit(0), F.col("cols").cast("int") - 1)).alias("tile_x"))
    t = t.select("*", F.explode(F.sequence(F.lit(0), F.col("rows").cast("int") - 1)).alias("tile_y"))
    cx = F.col("nw_px") + F.col("w") * (F.col("tile_x") + 0.5)
    cy = F.col("nw_py") - F.col("h") * (F.col("tile_y") + 0.5) - margin
    lat, lon = G.unproject(cx, cy, F.col("z"))
    return t.select("box_id", F.col("tile_x").cast("int"), F.col("tile_y").cast("int"),
                    lat.alias("center_lat"), lon.alias("center_lon"),
                    F.col("w").cast("int").alias("req_w"), (F.col("h") + 2 * margin).cast("int").alias("req_h"),
                    (F.col("tile_x") * F.col("w")).cast("int").alias("off_x"),
                    (F.col("tile_y") * F.col("h")).cast("int").alias("off_y"))


def mercator_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_points(read_table(spark, data_dir, "addresses"), 18)


def map_tile_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tiles of every box; the rejected boxes are written next to the job's output."""
    boxes = read_table(spark, data_dir, "map_boxes")
    out_dir = out_dir or output_dir(spark, "map_tile_grid")
    rejected_boxes(boxes).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/rejected_boxes")
    return tile_grid(boxes)


def street_view_manifest(spark: SparkSession, data_dir: str, base: str = STREET_BASE) -> DataFrame:
    a = read_table(spark, data_dir, "addresses").where(F.col("direccion").isNotNull())
    return a.select("address_id", F.concat(F.lit(base), form_encode(F.col("direccion"))).alias("url"),
                    F.concat(F.col("address_id").cast("string"), F.lit(".jpg")).alias("file_name"))


MERCATOR_PROJECTION_SQL = """
WITH a AS (SELECT address_id, lat, lon, pow(2.0, 26) / (2 * pi()) AS res,
                  lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 85 AS ok FROM addresses),
p AS (SELECT address_id, res, CASE WHEN ok THEN radians(lon) * res END AS px,
             CASE WHEN ok THEN ln(tan(radians(lat) / 2 + pi() / 4)) * res END AS py FROM a)
SELECT address_id, px, py, degrees(2 * atan(exp(py / res)) - pi() / 2) AS lat_back, degrees(px / res) AS lon_back FROM p
"""

MAP_TILE_GRID_SQL = """
WITH b AS (SELECT box_id, coalesce(zoom, 18) AS z, nw_lat, nw_lon, se_lat, se_lon FROM map_boxes),
p AS (SELECT box_id, z, pow(2.0, z + 8) / (2 * pi()) AS res FROM b),
q AS (SELECT b.box_id, p.z, p.res, radians(nw_lon) * p.res AS nw_px, ln(tan(radians(nw_lat) / 2 + pi() / 4)) * p.res AS nw_py,
             radians(se_lon) * p.res - radians(nw_lon) * p.res AS dx,
             ln(tan(radians(nw_lat) / 2 + pi() / 4)) * p.res - ln(tan(radians(se_lat) / 2 + pi() / 4)) * p.res AS dy
      FROM b JOIN p USING (box_id)),
g AS (SELECT *, CAST(ceil(dx / 640) AS BIGINT) AS cols, CAST(ceil(dy / 640) AS BIGINT) AS nrows FROM q WHERE dx > 0 AND dy > 0),
s AS (SELECT *, CAST(ceil(dx / cols) AS BIGINT) AS w, CAST(ceil(dy / nrows) AS BIGINT) AS h FROM g),
t AS (SELECT s.*, x.tile_x, y.tile_y FROM s, LATERAL (SELECT unnest(range(0, s.cols)) AS tile_x) x,
             LATERAL (SELECT unnest(range(0, s.nrows)) AS tile_y) y)
SELECT box_id, CAST(tile_x AS INTEGER) AS tile_x, CAST(tile_y AS INTEGER) AS tile_y,
       degrees(2 * atan(exp((nw_py - h * (tile_y + 0.5) - 16) / res)) - pi() / 2) AS center_lat,
       degrees((nw_px + w * (tile_x + 0.5)) / res) AS center_lon,
       CAST(w AS INTEGER) AS req_w, CAST(h + 32 AS INTEGER) AS req_h,
       CAST(tile_x * w AS INTEGER) AS off_x, CAST(tile_y * h AS INTEGER) AS off_y
FROM t
"""

