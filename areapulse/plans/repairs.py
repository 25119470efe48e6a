"""Jobs that fill gaps in incident records from what other incidents tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions import trimmed_double, trimmed_int
from areapulse.plans import base
from areapulse.session import materialize
from areapulse.sources import write_table

SQUARE_FEET = 2_640
#: A clue counts as if it also had been seen in this many incidents spread over the city like all others.
SPREAD = 1.0
#: How likely an inferred area must be before it is filled in.
SURE = 0.95


def inferred_areas(current: DataFrame) -> DataFrame:
    """(incident_id, community, area, probability): the likeliest area of every incident that names none.

    An area is missing where ``community`` is blank, 0 or doesn't read.  Beat, ward and
    half-mile square of the map are the clues.  Each makes an area more likely by
    how much oftener it occurs there than in the city as a whole, and the clues'
    factors are multiplied.  Area and probability are null where no clue has been
    seen before.

    Counts are combined before they are shuffled, and each combination of clues is
    judged once, so the work after that depends on the map and not on the number
    of incidents.
    """
    area = trimmed_int("community")
    square = [F.floor(trimmed_double(c) / SQUARE_FEET) for c in ("x_coordinate", "y_coordinate")]
    place = F.when(square[0].isNotNull() & square[1].isNotNull(), F.concat_ws(" ", *square))
    clues = F.struct(
        trimmed_int("beat").cast("string").alias("beat"), trimmed_int("ward").cast("string").alias("ward"), place.alias("square")
    )
    rows = materialize(current.select("incident_id", "community", F.when(area != 0, area).alias("area"), clues.alias("clues")))
    each = F.inline(F.array(*(F.struct(F.lit(c).alias("clue"), F.col(f"clues.{c}").alias("value")) for c in ("beat", "ward", "square"))))

    known = rows.where("area is not null").groupBy("area", "clues").agg(F.count(F.lit(1)).alias("n"))
    areas = known.groupBy("area").agg(F.sum("n").alias("of_area"))
    # one row for each area, so the window is small
    shares = areas.select("area", (F.col("of_area") / F.sum("of_area").over(Window.partitionBy())).alias("share"))
    seen = known.select("area", "n", each).where("value is not null").groupBy("clue", "value", "area").agg(F.sum("n").alias("n"))
    factors = seen.join(shares, "area").withColumn("factor", F.ln(1 + F.col("n") / (SPREAD * F.col("share"))))

    missing = rows.where("area is null").drop("area")
    asked = missing.select("clues").distinct().select("clues", each)
    # rounded, so that ties don't depend on the order of the sum
    together = F.exp(F.round(F.sum("factor"), 9))
    weights = asked.join(factors, ["clue", "value"]).groupBy("clues", "area", "share").agg((F.col("share") * together).alias("weight"))
    # areas in which none of the clues occurs keep their share as weight
    judged = weights.groupBy("clues").agg(
        F.max_by("area", F.struct("weight", -F.col("area"))).alias("area"),
        (F.max("weight") / (F.sum("weight") + 1 - F.sum("share"))).alias("probability"),
    )
    return missing.join(judged, "clues", "left").select("incident_id", "community", "area", "probability")


def infer_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`inferred_areas` of the current incidents."""
    return inferred_areas(base.current(spark, data_dir))


def fill_areas(current: DataFrame, sure: float = SURE) -> DataFrame:
    """Current incidents with ``community`` filled in where it is missing and its area is at least as likely as ``sure``."""
    found = inferred_areas(current).where(F.col("probability") >= sure).select("incident_id", F.col("area").cast("string").alias("_area"))
    filled = current.join(found, "incident_id", "left").withColumn("community", F.coalesce("_area", "community"))
    return filled.select(*current.columns)


def run_fill_areas(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the current incidents with missing areas filled in, for jobs that count by area."""
    write_table(fill_areas(base.current(spark, data_dir)), out)
