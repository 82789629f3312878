"""The newest day's flow graph: region to facility to blood type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemaflow.operators.frames import dense_ordinal, empty_like
from hemaflow.operators.lookup import attach_region
from hemaflow.plans.facility import CURRENT_ROWS_SQL, current_rows, newest_day
from hemaflow.session import cut_lineage
from hemaflow.sources.tables import BLOOD_TYPE_COLUMNS

# Node layers in the order their ids are assigned.
LAYERS = ("region", "facility", "blood_type")
BLOOD_TYPES = tuple(c.removeprefix("blood_") for c in BLOOD_TYPE_COLUMNS)


def newest_day_rows(raw: DataFrame, lookup: DataFrame):
    """Current rows of the newest day with their region (null when unmapped).

    The day is a literal, so each use of the slice reads only the row groups
    holding that day.
    """
    day = newest_day(raw)
    if day is None:
        return None
    rows = attach_region(current_rows(raw, BLOOD_TYPE_COLUMNS, first=day, last=day), lookup, "left")
    # One day's rows are read several times below; they are computed once.
    return cut_lineage(rows.select("state", "hospital", *BLOOD_TYPE_COLUMNS))


def _nodes(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    regions = rows.select(F.lit("region").alias("layer"), F.col("state").alias("name")).distinct()
    facilities = rows.select(F.lit("facility").alias("layer"), F.col("hospital").alias("name")).distinct()
    types = spark.createDataFrame([("blood_type", t) for t in BLOOD_TYPES], "layer string, name string")
    layer_order = F.array_position(F.array(*[F.lit(x) for x in LAYERS]), F.col("layer"))
    nodes = regions.unionByName(facilities).unionByName(types).withColumn("_layer_order", layer_order)
    return dense_ordinal(nodes, [F.col("_layer_order").asc(), F.col("name").asc_nulls_last()], "node_id").select(
        "node_id", "layer", "name"
    )


def flow_graph_nodes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Nodes numbered from 0 by layer (region, facility, blood type), then name, null last."""
    rows = newest_day_rows(raw, lookup)
    if rows is None:
        return empty_like(raw.sparkSession, "node_id int, layer string, name string")
    return _nodes(rows)


def flow_graph_edges(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Weighted edges region to facility and facility to blood type; zero weights stay.

    Each facility's inflow (its region edge) equals its outflow (its four type
    edges). Names are matched to nodes null-safely, so the null region keeps
    its node.
    """
    rows = newest_day_rows(raw, lookup)
    if rows is None:
        return empty_like(
            raw.sparkSession, "source_id int, target_id int, source string, target string, donations bigint"
        )
    filled = rows.select("state", "hospital", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in BLOOD_TYPE_COLUMNS])
    inflow = filled.groupBy("state", "hospital").agg(
        F.sum(sum(F.col(c) for c in BLOOD_TYPE_COLUMNS)).cast("bigint").alias("donations")
    ).select(
        F.lit("region").alias("source_layer"), F.col("state").alias("source"),
        F.lit("facility").alias("target_layer"), F.col("hospital").alias("target"), "donations",
    )
    per_type = filled.groupBy("hospital").agg(*[F.sum(c).alias(t) for c, t in zip(BLOOD_TYPE_COLUMNS, BLOOD_TYPES)])
    outflow = per_type.unpivot(["hospital"], list(BLOOD_TYPES), "blood_type", "donations").select(
        F.lit("facility").alias("source_layer"), F.col("hospital").alias("source"),
        F.lit("blood_type").alias("target_layer"), F.col("blood_type").alias("target"),
        F.col("donations").cast("bigint"),
    )
    edges = inflow.unionByName(outflow)
    # Adaptive execution measures the node table once it is built and broadcasts
    # it only when that measured size is under the broadcast threshold.
    nodes = cut_lineage(_nodes(rows))
    src = nodes.select(F.col("node_id").alias("source_id"), F.col("layer").alias("s_layer"), F.col("name").alias("s_name"))
    dst = nodes.select(F.col("node_id").alias("target_id"), F.col("layer").alias("t_layer"), F.col("name").alias("t_name"))
    return (
        edges.join(src, (edges.source_layer == src.s_layer) & edges.source.eqNullSafe(src.s_name))
        .join(dst, (edges.target_layer == dst.t_layer) & edges.target.eqNullSafe(dst.t_name))
        .select("source_id", "target_id", "source", "target", "donations")
    )


# --- DuckDB statements of the same reports, checked by the tests ---------------

_NEWEST_DAY_SQL = f"""WITH {CURRENT_ROWS_SQL},
n AS (SELECT max(date) AS n FROM current_rows),
r AS (SELECT c.*, l.state FROM current_rows c LEFT JOIN facility_region l ON c.hospital = l.hospital, n
      WHERE c.date = n.n),
nodes AS (
    SELECT CAST(row_number() OVER (ORDER BY lo, name NULLS LAST) - 1 AS INTEGER) AS node_id, layer, name FROM (
        SELECT DISTINCT 0 AS lo, 'region' AS layer, state AS name FROM r
        UNION ALL SELECT DISTINCT 1, 'facility', hospital FROM r
        UNION ALL SELECT * FROM (VALUES (2, 'blood_type', 'a'), (2, 'blood_type', 'b'), (2, 'blood_type', 'o'),
                                        (2, 'blood_type', 'ab')) AS t(lo, layer, name)
                  WHERE EXISTS (SELECT 1 FROM r)
    )
)"""

FLOW_GRAPH_NODES_SQL = f"""{_NEWEST_DAY_SQL}
SELECT node_id, layer, name FROM nodes"""

FLOW_GRAPH_EDGES_SQL = f"""{_NEWEST_DAY_SQL},
e AS (
    SELECT 'region' AS sl, state AS s, 'facility' AS tl, hospital AS t,
           sum(coalesce(blood_a, 0) + coalesce(blood_b, 0) + coalesce(blood_o, 0) + coalesce(blood_ab, 0)) AS w
    FROM r GROUP BY state, hospital
    UNION ALL SELECT 'facility', hospital, 'blood_type', 'a', sum(coalesce(blood_a, 0)) FROM r GROUP BY hospital
    UNION ALL SELECT 'facility', hospital, 'blood_type', 'b', sum(coalesce(blood_b, 0)) FROM r GROUP BY hospital
    UNION ALL SELECT 'facility', hospital, 'blood_type', 'o', sum(coalesce(blood_o, 0)) FROM r GROUP BY hospital
    UNION ALL SELECT 'facility', hospital, 'blood_type', 'ab', sum(coalesce(blood_ab, 0)) FROM r GROUP BY hospital
)
SELECT sn.node_id AS source_id, tn.node_id AS target_id, e.s AS source, e.t AS target, CAST(e.w AS BIGINT) AS donations
FROM e JOIN nodes sn ON sn.layer = e.sl AND sn.name IS NOT DISTINCT FROM e.s
       JOIN nodes tn ON tn.layer = e.tl AND tn.name IS NOT DISTINCT FROM e.t"""
