"""Outlet master: change feed, history, validation, clean-up and duplicate detection.

The change feed carries full row images, so the state of an outlet after a
run of changes is decided by its last relevant change alone.  Merges and
as-of reconstructions therefore need one keyed pick per outlet (a window
with a partial group limit) and one join with the snapshot.  Nothing is
replayed row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.geo import EARTH_RADIUS_M, haversine, location_problem
from shelfwise.functions.text import name_key, squeeze_spaces, tidy_channel
from shelfwise.functions.timebounds import ntz

IMAGE_COLUMNS = ["outlet_code", "outlet_name", "area_id", "channel", "latitude", "longitude", "status"]
MASTER_COLUMNS = [
    "outlet_id", "outlet_code", "outlet_name", "area_id", "channel", "latitude", "longitude",
    "opened_on", "status", "updated_at",
]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change_id once; repeated deliveries are identical rows."""
    return changes.dropDuplicates(["change_id"])


def _last_change(changes: DataFrame) -> DataFrame:
    w = Window.partitionBy("outlet_id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _apply_last_change(snapshot: DataFrame, last: DataFrame) -> DataFrame:
    """Combine snapshot rows with each outlet's deciding change (image values or a delete)."""
    snap = snapshot.select(
        "outlet_id", *[F.col(c).alias(f"_s_{c}") for c in IMAGE_COLUMNS], F.col("opened_on"),
        F.col("updated_at").alias("_s_updated_at"), F.lit(True).alias("_in_snapshot"),
    )
    chg = last.select(
        "outlet_id", F.col("op").alias("_op"), F.col("changed_at").alias("_changed_at"),
        *[F.col(c).alias(f"_c_{c}") for c in IMAGE_COLUMNS],
    )
    both = snap.join(chg, "outlet_id", "full")
    has_change = F.col("_op").isNotNull()
    return both.filter(~has_change | (F.col("_op") != "D")).select(
        "outlet_id",
        *[F.when(has_change, F.col(f"_c_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in IMAGE_COLUMNS],
        F.col("opened_on"),
        F.when(has_change, F.col("_changed_at")).otherwise(F.col("_s_updated_at")).alias("updated_at"),
    ).select(*MASTER_COLUMNS)


def merge_outlet_changes(outlets: DataFrame, changes: DataFrame) -> DataFrame:
    """Outlet master after applying the change feed to the snapshot.

    Changes not newer than the snapshot row's ``updated_at`` are stale and
    ignored; 'I' and 'U' upsert the image, 'D' removes, a later upsert
    recreates.  Re-applying the same feed to the result changes nothing.
    """
    snap_times = outlets.select("outlet_id", F.col("updated_at").alias("_snap_updated_at"))
    relevant = (
        distinct_changes(changes)
        .join(snap_times, "outlet_id", "left")
        .filter(F.col("_snap_updated_at").isNull() | (F.col("changed_at") > F.col("_snap_updated_at")))
        .drop("_snap_updated_at")
    )
    return _apply_last_change(outlets, _last_change(relevant))


def outlets_as_of(outlets: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The outlet master as it stood at ``as_of`` (changes up to and including that moment)."""
    until = distinct_changes(changes).filter(F.col("changed_at") <= ntz(as_of))
    last = _last_change(until)
    snap = outlets.filter(F.col("updated_at") <= ntz(as_of))
    merged = _apply_last_change(snap, last)
    opened = outlets.select("outlet_id", F.col("opened_on").alias("_opened"))
    return merged.drop("opened_on").join(opened, "outlet_id", "left").select(
        *[F.col("_opened").alias("opened_on") if c == "opened_on" else F.col(c) for c in MASTER_COLUMNS]
    )


def outlet_area_history(changes: DataFrame) -> DataFrame:
    """Validity periods of each outlet's sales area, built from the change feed.

    Of changes sharing a time only the largest change_id counts.  An upsert
    opens a period unless the open one already has that area (nulls equal);
    opening closes the previous period and a delete closes the open one.
    """
    dedup = distinct_changes(changes)
    same_time = Window.partitionBy("outlet_id", "changed_at").orderBy(F.col("change_id").desc())
    counted = dedup.withColumn("_rn", F.row_number().over(same_time)).filter(F.col("_rn") == 1)
    walk = Window.partitionBy("outlet_id").orderBy("changed_at")
    upsert = F.col("op").isin("I", "U")
    prev_op = F.lag("op").over(walk)
    prev_area = F.lag("area_id").over(walk)
    opens = upsert & (prev_op.isNull() | (prev_op == "D") | ~prev_area.eqNullSafe(F.col("area_id")))
    marked = counted.withColumn("_opens", opens).withColumn("_boundary", F.col("_opens") | (F.col("op") == "D"))
    following = walk.rowsBetween(1, Window.unboundedFollowing)
    closing = F.first(F.when(F.col("_boundary"), F.col("changed_at")), ignorenulls=True).over(following)
    return (
        marked.withColumn("valid_to", closing)
        .filter(F.col("_opens"))
        .select(
            "outlet_id",
            "area_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def validate_outlets(outlets: DataFrame, sales_areas: DataFrame) -> DataFrame:
    """Outlets that cannot be placed in an area or on the map, with the first problem found."""
    known = sales_areas.select("area_id", F.lit(True).alias("_known_area"))
    reason = (
        F.when(F.col("area_id").isNull(), F.lit("null_area"))
        .when(F.col("_known_area").isNull(), F.lit("unknown_area"))
        .otherwise(location_problem(F.col("latitude"), F.col("longitude")))
    )
    return (
        outlets.join(known, "area_id", "left")
        .select("outlet_id", "area_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def clean_outlet_master(outlets: DataFrame, sales_areas: DataFrame) -> DataFrame:
    """Outlet master with tidy names and channels, unknown areas and unusable points set to null."""
    known = sales_areas.select("area_id", F.lit(True).alias("_known_area"))
    # An outlet whose area is missing or unknown keeps its point, from which an area can be proposed.
    bad_point = F.col("_known_area").isNotNull() & location_problem(F.col("latitude"), F.col("longitude")).isNotNull()
    return outlets.join(known, "area_id", "left").select(
        "outlet_id",
        "outlet_code",
        squeeze_spaces(F.col("outlet_name")).alias("outlet_name"),
        F.when(F.col("_known_area"), F.col("area_id")).alias("area_id"),
        tidy_channel(F.col("channel")).alias("channel"),
        F.when(~bad_point, F.col("latitude")).alias("latitude"),
        F.when(~bad_point, F.col("longitude")).alias("longitude"),
        "opened_on",
        "status",
        "updated_at",
    )


def normalize_outlet_names(outlets: DataFrame) -> DataFrame:
    """Every outlet with a matching key: NFKC, case-folded, spacing collapsed."""
    return outlets.select("outlet_id", "outlet_name", name_key(F.col("outlet_name")).alias("name_key"))


# Grid cell edge for the duplicate search, degrees.  Two points within 100 m
# lie in the same or neighbouring cells wherever a degree of longitude spans
# more than 50 km, i.e. below about 63 degrees of latitude; the map area
# served lies between 5 and 21 degrees.
DUPLICATE_CELL_DEG = 0.002
DUPLICATE_MAX_M = 100.0


def _cell(col: Column) -> Column:
    return F.floor(col / F.lit(DUPLICATE_CELL_DEG)).cast("bigint")


def duplicate_outlet_candidates(outlets: DataFrame, sales_areas: DataFrame, max_m: float = DUPLICATE_MAX_M) -> DataFrame:
    """Pairs of outlets in one area with the same name key within ``max_m`` metres.

    A spatial-grid equi-join: each outlet meets only outlets of the same area
    and name key in its own and the eight neighbouring cells, so the join
    never forms pairs beyond the neighbourhood even when a name is common.
    Both sides are dealt by that key: a broadcast would put all outlets into every task.
    """
    problems = validate_outlets(outlets, sales_areas).select("outlet_id")
    usable = (
        outlets.filter(F.col("area_id").isNotNull())
        .join(problems, "outlet_id", "left_anti")
        .select("outlet_id", "area_id", "latitude", "longitude", name_key(F.col("outlet_name")).alias("name_key"))
        .withColumn("cell_lat", _cell(F.col("latitude")))
        .withColumn("cell_lon", _cell(F.col("longitude")))
    )
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    a = (
        usable.select(
            F.col("outlet_id").alias("outlet_id_a"), "area_id", "name_key",
            F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
            "cell_lat", "cell_lon", F.explode(steps).alias("_dlat"),
        )
        .select("*", F.explode(steps).alias("_dlon"))
        .withColumn("cell_lat", F.col("cell_lat") + F.col("_dlat"))
        .withColumn("cell_lon", F.col("cell_lon") + F.col("_dlon"))
        .drop("_dlat", "_dlon")
    )
    b = usable.select(
        F.col("outlet_id").alias("outlet_id_b"), "area_id", "name_key",
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"), "cell_lat", "cell_lon",
    )
    dist = haversine(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), EARTH_RADIUS_M)
    return (
        a.join(b.hint("merge"), ["area_id", "name_key", "cell_lat", "cell_lon"])
        .filter(F.col("outlet_id_a") < F.col("outlet_id_b"))
        .withColumn("distance_m", dist)
        .filter(F.col("distance_m") <= max_m)
        .select("outlet_id_a", "outlet_id_b", "area_id", "name_key", "distance_m")
    )


# Reference SQL (DuckDB) for the outlet master operators.
_LAST_CHANGE_CTE = """changes AS (SELECT DISTINCT * FROM outlet_changes)"""

MERGED_MASTER_SQL = f"""WITH {_LAST_CHANGE_CTE},
relevant AS (
    SELECT c.* FROM changes c LEFT JOIN outlets o USING (outlet_id)
    WHERE o.outlet_id IS NULL OR c.changed_at > o.updated_at),
last AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY outlet_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM relevant) WHERE rn = 1)
SELECT coalesce(l.outlet_id, o.outlet_id) AS outlet_id,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.outlet_code ELSE o.outlet_code END AS outlet_code,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.outlet_name ELSE o.outlet_name END AS outlet_name,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.area_id ELSE o.area_id END AS area_id,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.channel ELSE o.channel END AS channel,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.latitude ELSE o.latitude END AS latitude,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.longitude ELSE o.longitude END AS longitude,
       o.opened_on,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.status ELSE o.status END AS status,
       CASE WHEN l.outlet_id IS NOT NULL THEN l.changed_at ELSE o.updated_at END AS updated_at
FROM outlets o FULL JOIN last l USING (outlet_id)
WHERE l.op IS NULL OR l.op <> 'D'"""

MASTER_AS_OF_2025_07_SQL = f"""WITH {_LAST_CHANGE_CTE},
last AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY outlet_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM changes WHERE changed_at <= TIMESTAMP '2025-07-01') WHERE rn = 1)
SELECT l.outlet_id, l.outlet_code, l.outlet_name, l.area_id, l.channel, l.latitude, l.longitude,
       o.opened_on, l.status, l.changed_at AS updated_at
FROM last l LEFT JOIN outlets o USING (outlet_id) WHERE l.op <> 'D'
UNION ALL
SELECT o.* FROM outlets o
WHERE o.updated_at <= TIMESTAMP '2025-07-01' AND o.outlet_id NOT IN (SELECT outlet_id FROM last)"""

OUTLET_PROBLEMS_SQL = """
SELECT * FROM (
    SELECT o.outlet_id, o.area_id,
           CASE WHEN o.area_id IS NULL THEN 'null_area'
                WHEN a.area_id IS NULL THEN 'unknown_area'
                WHEN o.latitude IS NULL OR o.longitude IS NULL THEN 'no_location'
                WHEN o.latitude = 0.0 AND o.longitude = 0.0 THEN 'zero_location'
                WHEN o.latitude < 5 OR o.latitude > 21 OR o.longitude < 97 OR o.longitude > 106
                     THEN 'out_of_range' END AS reason
    FROM outlets o LEFT JOIN sales_areas a USING (area_id))
WHERE reason IS NOT NULL"""
