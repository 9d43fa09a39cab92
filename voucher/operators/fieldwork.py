"""Where and when specimens were collected: field trips, and specimens far from their species."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucher.functions.dates import is_full_date
from voucher.functions.geo import chord_km, cube, distance_km, in_space
from voucher.functions.text import strip_ws
from voucher.session import work_root

DAY_MICROS = 86_400_000_000


def collecting_trips(catalogue: DataFrame, most_days_apart: int = 3) -> DataFrame:
    """Each collector's trips: runs of collecting days at most ``most_days_apart`` days apart.

    Takes records whose date is known to the day.  Names are those that
    semicolons separate.  Records are first counted per collector and day, so
    ordering a collector's days is small work even for a very busy one.
    """
    names = F.array_distinct(F.filter(F.transform(F.split("collectors", ";"), strip_ws), lambda n: n != ""))
    day = F.date_from_unix_date(F.floor(F.unix_micros("began_ts") / DAY_MICROS).cast("int"))
    taken = catalogue.where(is_full_date(F.col("began_date")) & F.col("began_ts").isNotNull()).select(
        F.explode(names).alias("collector"), day.alias("day"), "species", "spec_locality"
    )
    in_order = Window.partitionBy("collector").orderBy("day")
    opens = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > most_days_apart, F.lit(True))
    days = taken.groupBy("collector", "day").agg(F.count(F.lit(1)).alias("n")).withColumn("opens", F.when(opens, F.col("day")))
    days = days.select("collector", "day", "n", F.max("opens").over(in_order).alias("first_day"))
    trips = days.groupBy("collector", "first_day").agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("n_records"))
    told = taken.select("collector", "day", F.inline(F.array(
        F.struct(F.lit("species").alias("kind"), F.col("species").alias("text")), F.struct(F.lit("locality").alias("kind"), F.col("spec_locality").alias("text"))
    ))).where("text is not null").distinct()
    told = told.join(days.select("collector", "day", "first_day"), ["collector", "day"]).select("collector", "first_day", "kind", "text").distinct()
    counted = told.groupBy("collector", "first_day").agg(*[F.count_if(F.col("kind") == k).alias(n) for k, n in (("species", "n_species"), ("locality", "n_localities"))])
    return trips.join(counted, ["collector", "first_day"], "left").fillna(0, ["n_species", "n_localities"])


def isolated_specimens(catalogue: DataFrame, km: float = 1000.0) -> DataFrame:
    """Located records whose nearest other record of the same species is more than ``km`` away.

    Space is cut into cubes whose corners are less than ``km`` apart, so only
    a species' sole record in a cube can be isolated.  It is measured against
    one record of each other cube; then only against all records of those
    cubes that may hold a nearer one.  Neither all pairs of a species nor all
    its records ever meet.
    """
    work_root(catalogue.sparkSession)
    side = 0.999 * chord_km(km) / math.sqrt(3)
    placed = catalogue.where("lat is not null and lon is not null").where(strip_ws(F.col("species")) != "").select(
        "specimen_id", "guid", "species", "lat", "lon", in_space(F.col("lat"), F.col("lon")).alias("point")
    )
    cubes = placed.withColumn("cube", cube(F.col("point"), side)).groupBy("species", "cube").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("specimen_id", "guid", "lat", "lon", "point")).alias("one")
    ).checkpoint()
    sizes = cubes.groupBy("species").agg(F.sum("n").alias("n_located"))
    others = cubes.select("species", F.col("cube").alias("other"), F.col("n").alias("n_other"), F.col("one.point").alias("there"))
    sole = cubes.where("n = 1").select("species", "cube", "one")
    known = F.min(distance_km(F.col("one.point"), F.col("there"))).alias("known")
    alone = sole.join(others, "species").where("cube != other").groupBy("species", "cube").agg(known).where(F.col("known") > km)
    alone = alone.join(sole, ["species", "cube"]).checkpoint()
    gaps = [
        F.greatest(F.lit(0.0), F.get("other", F.lit(i)) * side - F.get("one.point", F.lit(i)), F.get("one.point", F.lit(i)) - (F.get("other", F.lit(i)) + 1) * side)
        for i in range(3)
    ]
    # The straight way to a cube's nearest side is never longer than that to a record in it.
    least = F.sqrt(gaps[0] ** 2 + gaps[1] ** 2 + gaps[2] ** 2)
    nearer = alone.join(others.where("n_other > 1"), "species").where((F.col("cube") != F.col("other")) & (least <= F.col("known")))
    search = nearer.select("species", "one", F.col("other").alias("cube"))
    found = placed.select("species", "point", cube(F.col("point"), side).alias("cube")).join(search, ["species", "cube"])
    found = found.groupBy("species", F.col("one.specimen_id").alias("specimen_id")).agg(F.min(distance_km(F.col("one.point"), F.col("point"))).alias("found"))
    nearest = alone.select("species", "one.*", "known").join(found, ["species", "specimen_id"], "left").join(sizes, "species")
    return nearest.withColumn("nearest_km", F.least("known", "found")).where(F.col("nearest_km") > km).select(
        "specimen_id", "guid", "species", "lat", "lon", "nearest_km", "n_located"
    )
