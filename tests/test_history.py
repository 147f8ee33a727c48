"""Features as they stood when a forecast was written, on a few rows."""

import datetime as dt

from depletion.plans.history import known_features

DAY = dt.date(2025, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def at(n, hour=6):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=n)


def test_later_rows_and_corrections_are_unknown(spark):
    versions = [(1, day(0), at(1), 4.0), (1, day(0), at(1), 4.0), (1, day(0), at(3), 9.0), (1, day(1), at(2), float("nan")),
                (1, day(2), at(9), 1.0), (1, day(3), at(4), 2.0), (2, day(0), at(1), 5.0), (None, day(0), at(1), 1.0)]
    extract = spark.createDataFrame(versions, "itemsku long, daydate date, extracted_at timestamp_ntz, DailyBOH double")
    forecasts = [(1, day(1), at(2)), (1, day(0), at(0)), (1, day(0), at(1)), (1, day(3), at(4)), (2, day(5), at(0)), (3, day(5), at(9))]
    wanted = spark.createDataFrame(forecasts, "itemsku long, daydate date, written_at timestamp_ntz")
    found = {(r.itemsku, r.daydate): tuple(r)[2:] for r in known_features(wanted, extract).collect()}
    nothing = (None,) * 6 + (False,)
    assert found == {
        (1, day(1)): (day(1), None, 4.0, 0.0, 4.0, 0.0, False),
        (1, day(0)): (day(0), 4.0, 4.0, 0.0, 4.0, 0.0, True),
        (1, day(3)): (day(3), 2.0, 5.5, 24.5**0.5, 5.5, 24.5**0.5, False),
        (2, day(5)): nothing, (3, day(5)): nothing}
    # Whatever is extracted later changes nothing but ``revised``.
    later = spark.createDataFrame([(1, day(3), at(20), 8.0), (2, day(1), at(20), 8.0)], extract.schema)
    again = {(r.itemsku, r.daydate): tuple(r)[2:] for r in known_features(wanted, extract.unionByName(later)).collect()}
    assert again == found | {(1, day(3)): found[1, day(3)][:-1] + (True,)}
    assert known_features(wanted.limit(0), extract).isEmpty()
