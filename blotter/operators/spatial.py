"""Neighborhood polygons and point-in-polygon assignment.

Polygons arrive as vertex rows.  Assignment is an equi-join on a grid cell
instead of a nested loop: a quadtree lists small cells along the borders, with
the edges that can decide about their points, and large cells with one answer
between the borders; each point looks up its own cell.  The containment test
is an even-odd crossing count written with higher-order array functions, so
it runs in the JVM without Python.

Semantics: a point belongs to a polygon when it lies strictly inside the
outer ring of one of the polygon's parts and not inside or on any hole of
that part; points on an edge are outside.  When several polygons contain a
point, the lowest ``polygon_id`` wins; when none does, the result is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.session import new_output_dir

# Grid cell side in the polygons' units (State Plane feet): at 2.1 million points
# over the test polygons, 2500 beat 1000 (bigger index) and 5000 (fewer
# settled cells).
DEFAULT_CELL_SIZE = 2500.0


def polygon_layer(vertices: DataFrame) -> DataFrame:
    """One row per polygon with rings ordered by part then ring, points by ``seq``."""
    rings = (vertices.groupBy("polygon_id", "part", "ring")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("pts")))
    rings = rings.select("polygon_id", "part", "ring",
                         F.transform("pts", lambda p: F.struct(p["x"].alias("x"),
                                                                p["y"].alias("y"))).alias("points"))
    names = vertices.select("polygon_id", "nta_code", "nta_name", "boro_name").dropDuplicates(
        ["polygon_id"])
    grouped = (rings.groupBy("polygon_id")
               .agg(F.array_sort(F.collect_list(F.struct("part", "ring", "points"))).alias("rs")))
    return grouped.join(names, "polygon_id").select(
        "polygon_id", "nta_code", "nta_name", "boro_name",
        F.transform("rs", lambda r: r["points"]).alias("rings"))


def polygon_bounds(vertices: DataFrame) -> DataFrame:
    return (vertices.groupBy("polygon_id")
            .agg(F.first("nta_name").alias("nta_name"),
                 F.min("x").alias("min_x"), F.min("y").alias("min_y"),
                 F.max("x").alias("max_x"), F.max("y").alias("max_y")))


def polygon_edges(vertices: DataFrame) -> DataFrame:
    """Consecutive vertex pairs of every ring (each ring repeats its first vertex at the end)."""
    w = Window.partitionBy("polygon_id", "part", "ring").orderBy("seq")
    return (vertices
            .select("polygon_id", "nta_name", "part", "ring",
                    F.col("x").alias("x1"), F.col("y").alias("y1"),
                    F.lead("x").over(w).alias("x2"), F.lead("y").over(w).alias("y2"))
            .where(F.col("x2").isNotNull()))


def _cells(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def _border_cells(edges: DataFrame, size: float) -> DataFrame:
    """(cx, cy) of every cell of side ``size`` that an edge runs through, row by row along the edge."""
    slope = F.try_divide(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    low, high = F.least("x1", "x2"), F.greatest("x1", "x2")
    at = [F.col("x1") + (F.greatest(F.least("y1", "y2"), F.least(F.greatest("y1", "y2"), y)) - F.col("y1")) * slope
          for y in (F.col("cy") * F.lit(size), (F.col("cy") + 1) * F.lit(size))]
    room = F.lit(size * 1e-6)      # rounding of the crossing points
    first = F.coalesce(F.greatest(low, F.least(*at) - room), low)
    last = F.coalesce(F.least(high, F.greatest(*at) + room), high)
    rows = edges.withColumn("cy", F.explode(_cells(F.least("y1", "y2"), F.greatest("y1", "y2"), size)))
    return rows.select(F.explode(F.when(slope.isNull(), _cells(low, high, size)).otherwise(_cells(first, last, size)))
                       .alias("cx"), "cy").distinct()


def _clear_cells(border: DataFrame, levels: int) -> DataFrame:
    """(level, cx, cy) of the largest cells without an edge beside those with one.

    A cell of one level holds four by four cells of the level below.  Each
    border cell marks its ancestors; what an ancestor leaves unmarked is clear.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))
    marked = border.select(level.alias("level"), "cx", "cy").select(
        "level", *[F.expr(f"shiftright({c}, 2 * level)").alias(c) for c in ("cx", "cy")])
    held = marked.groupBy("level", F.shiftright("cx", 2).alias("px"), F.shiftright("cy", 2).alias("py")).agg(
        F.collect_set((F.pmod("cx", F.lit(4)) * 4 + F.pmod("cy", F.lit(4))).cast("int")).alias("held"))
    clear = held.withColumn("at", F.explode(F.array_except(F.sequence(F.lit(0), F.lit(15)), "held")))
    return clear.select("level", (F.col("px") * 4 + F.floor(F.col("at") / 4)).alias("cx"),
                        (F.col("py") * 4 + F.col("at") % 4).alias("cy"))


def cell_index(vertices: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """A quadtree over the polygons: per cell ``(level, cx, cy)`` its answer, or the candidates to test.

    Cells of level 0 have sides of ``cell_size``, those of each further level
    four times as long ones.  Only cells that an edge runs through are that
    small; the space between borders is covered by the largest cells that fit,
    so the index grows with the length of the borders and not with the area.

    No boundary passes through a clear cell, so all its points share the
    answer for its center: ``settled_name``.  Clear cells outside all polygons
    are left out.  A border cell lists its candidate polygons in
    ``polygon_id`` order.  A candidate carries its parts, each part an outer
    edge list and hole edge lists, trimmed to the edges that a ray running
    right from a point in the cell can cross, or that can hold the point.
    """
    def cell(value: Column) -> Column:
        return F.floor(value / cell_size).cast("long")

    edges = polygon_edges(vertices)
    left = F.min(F.least("x1", "x2")).over(Window.partitionBy("polygon_id"))
    in_rows = edges.select("*", cell(left).alias("from"), cell(F.greatest("x1", "x2")).alias("to"),
                           F.explode(_cells(F.least("y1", "y2"), F.greatest("y1", "y2"), cell_size)).alias("row"))
    border = _border_cells(edges, cell_size)
    side = F.pow(F.lit(4.0), F.col("level")) * F.lit(cell_size)
    tree = border.select(F.lit(0).alias("level"), "cx", "cy", F.lit(False).alias("clear")).unionByName(
        _clear_cells(border, _levels(vertices, cell_size)).withColumn("clear", F.lit(True)))
    tree = tree.withColumns({"mid_x": (F.col("cx") + 0.5) * side, "mid_y": (F.col("cy") + 0.5) * side})
    tree = tree.withColumns({"col": F.when(F.col("clear"), cell(F.col("mid_x"))).otherwise(F.col("cx")),
                             "row": F.when(F.col("clear"), cell(F.col("mid_y"))).otherwise(F.col("cy"))})
    key = ["level", "cx", "cy", "clear", "mid_x", "mid_y"]
    per_ring = (tree.join(in_rows, "row").where(F.col("col").between(F.col("from"), F.col("to")))
                .groupBy(*key, "polygon_id", "nta_name", "part", "ring")
                .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))
    per_part = (per_ring.groupBy(*key, "polygon_id", "nta_name", "part")
                .agg(F.collect_list(F.struct("ring", "edges")).alias("rings")))
    per_part = per_part.select(
        *key, "polygon_id", "nta_name",
        F.struct(
            F.coalesce(F.get(F.transform(F.filter("rings", lambda r: r["ring"] == 0),
                                         lambda r: r["edges"]), 0),
                       F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))
            .alias("outer"),
            F.transform(F.filter("rings", lambda r: r["ring"] > 0),
                        lambda r: r["edges"]).alias("holes")).alias("part"))
    per_poly = (per_part.groupBy(*key, "polygon_id", "nta_name")
                .agg(F.collect_list("part").alias("parts")))
    cells = (per_poly.groupBy(*key)
             .agg(F.array_sort(F.collect_list(F.struct("polygon_id", "nta_name", "parts")))
                  .alias("candidates")))
    return cells.select(
        "level", "cx", "cy", F.when(~F.col("clear"), F.col("candidates")).alias("candidates"),
        F.when(F.col("clear"), containing_name(F.col("candidates"), F.col("mid_x"), F.col("mid_y")))
        .alias("settled_name")).where("candidates IS NOT NULL OR settled_name IS NOT NULL")


def _levels(vertices: DataFrame, cell_size: float) -> int:
    """Levels until one cell is as wide as the whole layer."""
    extent = vertices.agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()[0] or 0.0
    levels = 1
    while cell_size * 4 ** levels < extent:
        levels += 1
    return levels


def _cross_product(e: Column, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def _crosses(e: Column, x: Column, y: Column) -> Column:
    """The ray from (x, y) towards +x crosses edge ``e`` (half-open in y)."""
    return ((e["y1"] > y) != (e["y2"] > y)) & (
        (_cross_product(e, x, y) > 0) == (e["y2"] > e["y1"]))


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return ((_cross_product(e, x, y) == 0)
            & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))


def _odd_crossings(edges: Column, x: Column, y: Column) -> Column:
    return F.size(F.filter(edges, lambda e: _crosses(e, x, y))) % 2 == 1


def _touches(edges: Column, x: Column, y: Column) -> Column:
    return F.exists(edges, lambda e: _on_edge(e, x, y))


def _part_contains(part: Column, x: Column, y: Column) -> Column:
    outer = part["outer"]
    strictly_inside = _odd_crossings(outer, x, y) & ~_touches(outer, x, y)
    in_a_hole = F.exists(part["holes"], lambda h: _odd_crossings(h, x, y) | _touches(h, x, y))
    return strictly_inside & ~in_a_hole


def containing_name(candidates: Column, x: Column, y: Column) -> Column:
    """Name of the first candidate (lowest id) containing the point, else NULL."""
    hits = F.filter(candidates,
                    lambda c: F.exists(c["parts"], lambda p: _part_contains(p, x, y)))
    return F.get(hits, 0)["nta_name"]


# Saved cell indexes of this session, by (application, vertex files and plan, cell size).
_SAVED_INDEXES: dict[tuple, str] = {}


def saved_cell_index(vertices: DataFrame, cell_size: float) -> DataFrame:
    """The cell index, built once per session for the same vertex files and cell size.

    The index is saved to the shared folder (cutting its lineage, so a lost
    executor re-reads it instead of rebuilding it) and reused by later jobs
    of the session over the same polygon files, as long as their sizes and
    modification times stay the same.
    """
    return vertices.sparkSession.read.parquet(_saved_index_path(vertices, cell_size))


def _saved_index_path(vertices: DataFrame, cell_size: float) -> str:
    spark = vertices.sparkSession
    files = () if not vertices.inputFiles() else tuple(sorted(map(tuple, vertices.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect())))
    key = (spark.sparkContext.applicationId, files, vertices.semanticHash(), cell_size)
    path = _SAVED_INDEXES.get(key) if key[1] else None
    if path is None:
        path = new_output_dir(spark, "cell_index")
        cell_index(vertices, cell_size).write.partitionBy("level").parquet(path)
        if key[1]:
            _SAVED_INDEXES[key] = path
    return path


def assign_neighborhood(points: DataFrame, vertices: DataFrame, x: str = "x", y: str = "y",
                        out: str = "neighborhood", cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Left join of points to the polygon containing them; one output row per input row.

    The cell index is built once per session (``saved_cell_index``).  A point
    looks up its cell on each level that holds any and finds at most one.
    Spark broadcasts a level when its size in bytes allows, and otherwise
    shuffles both sides on the cell, splitting a cell that holds a large share
    of the points.  Only level 0 carries edges; the others stay small.
    """
    path = _saved_index_path(vertices, cell_size)
    spark = points.sparkSession
    levels = sorted(r["level"] for r in spark.read.parquet(path).select("level").distinct().collect())
    found = points.withColumns({
        "_cx": F.floor(F.col(x) / cell_size).cast("long"),
        "_cy": F.floor(F.col(y) / cell_size).cast("long"),
        "_settled": F.lit(None).cast("string")})
    kept = list(found.columns)
    for level in reversed(levels):
        carried = ["candidates"] if level == 0 else []
        side = spark.read.parquet(f"{path}/level={level}").select("cx", "cy", "settled_name", *carried).toDF(
            "_at_x", "_at_y", "_name", *[f"_{c}" for c in carried])
        found = found.join(side, (F.shiftright("_cx", 2 * level) == F.col("_at_x"))
                           & (F.shiftright("_cy", 2 * level) == F.col("_at_y")), "left").withColumn(
            "_settled", F.coalesce("_settled", "_name")).select(*kept, *[f"_{c}" for c in carried])
    name = F.col("_settled")
    if 0 in levels:
        name = F.coalesce(name, containing_name(F.col("_candidates"), F.col(x), F.col(y)))
    return found.withColumn(out, name).select(*points.columns, out)


def _distance(e: Column, x: Column, y: Column) -> Column:
    """Distance from (x, y) to the nearest point of edge ``e``."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    along = F.coalesce(F.try_divide((x - e["x1"]) * dx + (y - e["y1"]) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - e["x1"] - along * dx, y - e["y1"] - along * dy)


def nearest_polygon(places: DataFrame, vertices: DataFrame, sizes: tuple[float, ...] = (DEFAULT_CELL_SIZE, 20_000.0),
                    tie: float = 0.001) -> DataFrame:
    """Adds the polygon with the nearest edge to (x, y) rows: ``polygon_id``, ``neighborhood`` and ``distance``.

    Edges are listed under every map cell within one cell of them, so a
    place looks up its own cell and any edge closer than the cell's side is found there.
    What is further away looks again in larger cells, and at last among all edges.
    Polygons within ``tie`` of the smallest distance are equally near; the lowest id wins.
    """
    edges = polygon_edges(vertices).select(
        F.struct("x1", "y1", "x2", "y2", "polygon_id", "nta_name").alias("edge"))
    found = places.withColumn("_near", F.lit(None).cast("struct<distance:double,polygon_id:bigint,nta_name:string>"))
    for size in (*sizes, None):
        if size:
            def near(a: str, b: str) -> Column:
                lo, hi = F.least(f"edge.{a}", f"edge.{b}"), F.greatest(f"edge.{a}", f"edge.{b}")
                return F.explode(_cells(lo - size, hi + size, size))
            listed = edges.withColumn("_cx", near("x1", "x2")).withColumn("_cy", near("y1", "y2"))
            at = [F.floor(F.col(c) / size).cast("long") for c in ("x", "y")]
        else:
            listed, at = edges.withColumns({"_cx": F.lit(0).cast("long"), "_cy": F.lit(0).cast("long")}), [F.lit(0).cast("long")] * 2
        index = listed.groupBy("_cx", "_cy").agg(F.collect_list("edge").alias("_edges"))
        open_ = F.col("_near").isNull()
        keyed = found.withColumns({"_cx": F.when(open_, at[0]), "_cy": F.when(open_, at[1])}).join(index, ["_cx", "_cy"], "left")
        scored = keyed.withColumn("_scored", F.transform("_edges", lambda e: F.struct(
            _distance(e, F.col("x"), F.col("y")).alias("distance"), e["polygon_id"].alias("polygon_id"), e["nta_name"].alias("nta_name"))))
        scored = scored.withColumn("_least", F.array_min("_scored")["distance"])
        first = F.array_min(F.transform(F.filter("_scored", lambda s: s["distance"] <= F.col("_least") + tie),
                                        lambda s: F.struct(s["polygon_id"], s["nta_name"])))
        hit = F.struct(F.col("_least").alias("distance"), first["polygon_id"].cast("bigint").alias("polygon_id"),
                       first["nta_name"].alias("nta_name"))
        sure = F.col("_least") + tie <= size if size else F.col("_least").isNotNull()
        found = scored.withColumn("_near", F.coalesce("_near", F.when(sure, hit))).select(*places.columns, "_near")
    return found.select(*places.columns, "_near.polygon_id", F.col("_near.nta_name").alias("neighborhood"), "_near.distance")
