"""The nearest stations on the globe, found by cells instead of by comparing all pairs.

A location is a point on the unit sphere, and space is cut into cubes. Whatever lies within a cube's side of a
point is in its own cube or one that touches it, so these give certain neighbours up to that distance. Locations that
find too few there go on with cubes four times as wide. Neither the date line nor the poles need any care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.operators.reference import station_reference
from wxlake.sources.tables import staged

EARTH_KM = 6371.0
#: Sides of cubes, in radii of the globe: from 50 m to one that puts all within reach.
SIDES = tuple(2.0 * 4.0 ** -k for k in range(9))
#: The search begins with the widest cubes that hold at most so many locations.
FULL = 64
_PLACE = ["latitude", "longitude"]
_POINT = ("x", "y", "z")


def located(stations: DataFrame) -> DataFrame:
    """Stations with a usable latitude and longitude."""
    return stations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def _with_point(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(side, shift: str | None = None) -> list[Column]:
    return [(F.floor(F.col(c) / side) + (F.col(f"{shift}{c}") if shift else 0)).alias(f"cell_{c}") for c in _POINT]


def _first_side(places: DataFrame, by: list[str]) -> int:
    """Where to begin in ``SIDES``: with the widest cubes of which none is overfull."""
    sides = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(s).alias("side")) for i, s in enumerate(SIDES)))).alias("s")
    counts = places.select("*", sides).groupBy(*by, "s.i", *_cell(F.col("s.side"))).agg(F.count("*").alias("n"))
    fit = counts.groupBy("i").agg(F.max("n").alias("n")).where(F.col("n") <= FULL).agg(F.min("i")).first()[0]
    return len(SIDES) - 1 if fit is None else fit


def nearest(asking: DataFrame, offering: DataFrame, k: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """For each station of ``asking``, its ``k`` nearest others in ``offering`` with the same values of ``by``.

    Both have ``station_id``, ``latitude`` and ``longitude``, all usable; ``offering`` may have ``value``, which is returned
    with the neighbour. Equal distances go by ``station_id``. Stations at one place are asked for once, and of those
    there, only as many are offered as can be among the nearest. Joins sort both sides: all tables grow with ``asking``
    and pack well in files, so that Spark would take them for small and gather them in the driver.
    """
    by, key = list(by), [*by, *_PLACE]
    value = F.col("value") if "value" in offering.columns else F.lit(None).cast("double")
    at_place = Window.partitionBy(*key).orderBy("station_id")
    offers = staged(_with_point(
        offering.select(*key, "station_id", value.alias("value")).withColumn("n", F.row_number().over(at_place)).where(F.col("n") <= k + 1).drop("n")
    ), "offers")
    open_ = staged(_with_point(asking.select(*key).distinct()), "places")
    found = []
    order = Window.partitionBy(*key).orderBy("chord", "neighbour_id")
    chord = F.sqrt(sum(((F.col(c) - F.col(f"o.{c}")) ** 2 for c in _POINT), F.lit(0.0)))
    for i in range(_first_side(offers.select(*key, *_POINT).distinct(), by), -1, -1):
        side = SIDES[i]
        around = open_
        for c in _POINT:
            around = around.withColumn(f"by_{c}", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
        near = around.select(*key, *_POINT, *_cell(side, "by_")).join(
            offers.select(*by, *_cell(side), F.struct("station_id", "value", *_POINT).alias("o")).hint("merge"), [*by, *(f"cell_{c}" for c in _POINT)]
        ).select(*key, F.col("o.station_id").alias("neighbour_id"), F.col("o.value").alias("value"), chord.alias("chord"))
        # The last cubes reach around the globe, so what they give is all there is.
        certain = near if i == 0 else near.where(F.col("chord") <= side)
        best = staged(certain.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1), "nearest")
        settled = best.where(F.col("n") == k + 1).select(*key) if i else open_.select(*key)
        found.append(best.join(settled.hint("merge"), key, "left_semi"))
        open_ = staged(open_.join(settled.hint("merge"), key, "left_anti"), "places")
        if open_.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    mine = asking.select(*key, "station_id").join(pairs.hint("merge"), key).where("station_id != neighbour_id")
    rank = F.row_number().over(Window.partitionBy(*by, "station_id").orderBy("chord", "neighbour_id"))
    return mine.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        *by, "station_id", "rank", "neighbour_id", (2 * EARTH_KM * F.asin(F.least(F.col("chord") / 2, F.lit(1.0)))).alias("distance_km"), "value"
    )


def station_neighbours(weather: DataFrame, k: int = 5) -> DataFrame:
    """Each station's nearest others, by the locations of the station reference."""
    stations = staged(located(station_reference(weather)).select("station_id", *_PLACE), "stations")
    return nearest(stations, stations, k).drop("value")


def station_day_estimates(days: DataFrame, weather: DataFrame, k: int = 5) -> DataFrame:
    """Each station-day's highest temperature beside the mean of the nearest stations that report one that day.

    ``days`` has ``station_id``, ``record_date`` and ``temperature_max``. Stations without a usable location are left out.
    """
    stations = located(station_reference(weather)).select("station_id", *_PLACE)
    known = staged(days.select("station_id", "record_date", "temperature_max").join(stations, "station_id"), "located-days")
    helpers = nearest(known, known.where("temperature_max IS NOT NULL").withColumnRenamed("temperature_max", "value"), k, by=("record_date",))
    means = helpers.groupBy("station_id", "record_date").agg(
        F.count("*").cast("int").alias("helpers"), F.avg("value").alias("estimated_max"), F.max("distance_km").alias("farthest_km"))
    return known.join(means.hint("merge"), ["station_id", "record_date"], "left").select(
        "station_id", "record_date", "temperature_max", F.coalesce("helpers", F.lit(0)).alias("helpers"), "estimated_max", "farthest_km")
