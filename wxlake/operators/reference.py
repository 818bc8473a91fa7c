"""What is known of each station: name, location, elevation and country.

Stored defaults stand for missing values and never count. Where rows disagree,
the most frequent value wins, the smallest among equally frequent ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake import spec

ATTRIBUTES = ("name", "location", "elevation", "country_code")
_COLUMNS = ("name", "latitude", "longitude", "elevation", "country_code")


def _chosen(rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per ``by``, each attribute as a struct (null without a candidate) and the first and last date.

    Rows are first counted per distinct combination of attributes; all four
    attributes are then voted on in one pass over these counts.
    """
    seen = rows.groupBy(*by, *_COLUMNS).agg(
        F.count("*").alias("n"), F.min("record_date").alias("first"), F.max("record_date").alias("last")
    )
    nothing = F.lit(None).cast("double")
    value = lambda kind, keep, text=F.lit(None).cast("string"), x=nothing, y=nothing: F.when(
        keep, F.struct(F.lit(kind).alias("kind"), text.alias("text"), x.alias("x"), y.alias("y")))
    name, lat, lon, height, country = map(F.col, _COLUMNS)
    candidates = F.array_compact(F.array(
        value("name", name != "", text=name),
        value("location", ~((lat == 0.0) & (lon == 0.0)), x=lat, y=lon),
        value("elevation", (height != 0.0) & ~F.isnan(height), x=height),
        value("country_code", country != spec.COUNTRY_DEFAULT, text=country),
    ))
    votes = seen.select(*by, "n", "first", "last", F.explode_outer(candidates).alias("v")).groupBy(*by, "v").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    best = lambda kind: F.min(F.when(F.col("v.kind") == kind, F.struct(-F.col("n"), "v")))["v"]
    return votes.groupBy(*by).agg(
        *(best(a).alias(a) for a in ATTRIBUTES), F.min("first").alias("first_date"), F.max("last").alias("last_date")
    )


def _plain() -> list:
    """The attributes as columns of their own."""
    return [
        F.col("name.text").alias("name"), F.col("location.x").alias("latitude"), F.col("location.y").alias("longitude"),
        F.col("elevation.x").alias("elevation"), F.col("country_code.text").alias("country_code"),
    ]


def station_reference(weather: DataFrame) -> DataFrame:
    """One row per station with its attributes and its first and last date."""
    return _chosen(weather.where("station_id IS NOT NULL"), ("station_id",)).select(
        "station_id", *_plain(), "first_date", "last_date"
    )


def station_history(weather: DataFrame) -> DataFrame:
    """Dated versions of each station's attributes.

    Each observed day has its own attributes; one without a candidate is filled
    from the latest earlier day that has one, else from the earliest later day.
    A version lasts until a day on which any attribute differs. Windows run over
    a station's days, so the calendar bounds them.
    """
    rows = weather.where("station_id IS NOT NULL AND record_date IS NOT NULL")
    days = _chosen(rows.withColumn("day", F.col("record_date")), ("station_id", "day"))
    order = Window.partitionBy("station_id").orderBy("day")
    earlier = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = days.select("station_id", "day", *(
        F.coalesce(F.last(a, ignorenulls=True).over(earlier), F.first(a, ignorenulls=True).over(later)).alias(a) for a in ATTRIBUTES
    ))
    now = F.struct(*ATTRIBUTES)
    starts = filled.withColumn("same", now.eqNullSafe(F.lag(now).over(order))).where("NOT same")
    return starts.select(
        "station_id", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(order), 1).alias("valid_to"), *_plain()
    )
