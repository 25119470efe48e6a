"""Areas inferred for incidents that name none; all rows are made up or have their area taken away."""

import pytest
from pyspark.sql import functions as F

from areapulse.plans import base, repairs
from rows import incident, incidents_df


def placed(i, community, beat=None, ward=None, x=None, y=None):
    return incident(i, community=community, beat=beat, ward=ward, x_coordinate=x, y_coordinate=y)


def test_clues_worked_out_by_hand(spark):
    rows = [placed(i, "7", "0111", "2") for i in range(3)] + [placed(3, " 8", "0111", "3", "100", "100")]
    rows += [
        placed(10, None, "0111"), placed(11, "0", "111", "3"), placed(12, "08A", "04B", " ", "2639", "0"),
        placed(13, "", "9999", None, "-1", "0"), placed(14, " "),
    ]
    found = {r.incident_id: (r.community, r.area, r.probability) for r in repairs.inferred_areas(incidents_df(spark, rows)).collect()}
    # areas 7 and 8 hold 3/4 and 1/4 of the known incidents; a clue seen n times in an area weighs 1 + n / share
    seven, eight = 3 / 4 * (1 + 3 / (3 / 4)), 1 / 4 * (1 + 1 / (1 / 4))
    both = eight * (1 + 1 / (1 / 4))
    assert found == {
        10: (None, 7, pytest.approx(seven / (seven + eight))),
        11: ("0", 8, pytest.approx(both / (both + seven))),
        12: ("08A", 8, pytest.approx(eight / (eight + 3 / 4))),
        13: ("", None, None),
        14: (" ", None, None),
    }


def test_without_known_areas_nothing_is_inferred(spark):
    assert repairs.inferred_areas(incidents_df(spark, [])).count() == 0
    (row,) = repairs.inferred_areas(incidents_df(spark, [placed(1, None, "0111", "2")])).collect()
    assert tuple(row) == (1, None, None, None)


def test_areas_taken_away_are_found_again(spark, data_root):
    rows = base.current(spark, f"{data_root}/sf0.01").where("try_cast(trim(community) as int) > 0")
    rows = rows.withColumn("whole", F.col("community")).withColumn("community", F.when(F.col("incident_id") % 4 != 0, F.col("community")))
    filled = repairs.fill_areas(rows)
    assert filled.columns == rows.columns and filled.count() == rows.count()
    right, wrong, left = filled.where("incident_id % 4 = 0").agg(
        F.count_if(F.trim("whole") == F.col("community")), F.count_if(F.trim("whole") != F.col("community")), F.count_if(F.col("community").isNull())
    ).first()
    assert right > 0.9 * (right + wrong + left) and wrong < 0.01 * right
    assert filled.where("incident_id % 4 != 0 and community != whole").count() == 0
