"""Records -> rows of the observation table.

Measures pass through single precision and missing ones become 0.0 (NaN
stays NaN); a missing name becomes '' and a missing country 'UNKNOWN'; the
record date is read leniently and gives the year and month partitions.
Columns always come out in table order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.functions.dates import lenient_date
from wxlake.functions.numbers import single_precision

# Number fields of a record and the table column each one fills.
_MEASURES = {
    "tmax": "temperature_max", "tmin": "temperature_min", "prcp": "precipitation",
    "snow": "snow", "elevation": "elevation", "latitude": "latitude", "longitude": "longitude",
}


def conform(records: DataFrame, defaults: dict | None = None, keep: tuple = ()) -> DataFrame:
    """Project decoded or parsed records (the 11 message fields) to the table.

    ``keep`` names extra columns (such as message coordinates) carried in front.
    """
    d = {"number": spec.NUMBER_DEFAULT, "name": spec.NAME_DEFAULT, "country_code": spec.COUNTRY_DEFAULT}
    d.update(defaults or {})
    record_date = lenient_date(F.col("date"))
    cols = {
        "station_id": F.col("ghcn_din"),
        "record_date": record_date,
        "name": F.coalesce(F.col("name"), F.lit(d["name"])),
        "country_code": F.coalesce(F.col("country_code"), F.lit(d["country_code"])),
        "year": F.year(record_date),
        "month": F.month(record_date),
    }
    for field, column in _MEASURES.items():
        cols[column] = F.coalesce(single_precision(F.col(field)), F.lit(float(d["number"])))
    return records.select(*keep, *[cols[c].cast(t.dataType).alias(c) for c, t in zip(spec.TABLE_COLUMNS, spec.TABLE_SCHEMA.fields)])
