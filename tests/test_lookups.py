import pytest

from areapulse.operators.panel import OffenceLookupError, validate_offence_types
from areapulse.sources import OFFENCE_TYPE_SCHEMA


@pytest.mark.parametrize(
    "rows",
    [
        [(0, "THEFT"), (1, "THEFT")],
        [(0, "THEFT"), (0, "BATTERY")],
        [(0, "THEFT"), (36, "BATTERY")],
        [(None, "THEFT")],
        [(-1, "THEFT")],
    ],
)
def test_bad_lookup_fails(spark, rows):
    with pytest.raises(OffenceLookupError):
        validate_offence_types(spark.createDataFrame(rows, OFFENCE_TYPE_SCHEMA))


def test_names_compare_exactly(spark):
    rows = [(0, "THEFT"), (1, "Theft"), (2, "THEFT ")]
    out = validate_offence_types(spark.createDataFrame(rows, OFFENCE_TYPE_SCHEMA))
    assert out.count() == 3


def test_rules_on_the_given_lookup(spark, sf_dir):
    from areapulse.plans.features import load_offence_types

    df = load_offence_types(spark, sf_dir)
    rows = df.collect()
    assert len({r.ct_id for r in rows}) == len(rows) == len({r.ct_name for r in rows})
    assert all(0 <= r.ct_id <= 35 for r in rows)
