"""Forecasts beat or equal a plain mean on periods they have not seen, and never look ahead."""

from datetime import date, timedelta

import pytest

from tests.stays import admissions_frame, ts
from wardstat import jobs
from wardstat.plans.forecast import admissions_forecast
from wardstat.sources.schemas import HOSPITALS


def squared_errors(duck, folder, got, as_of):
    """Of the forecasts, and of each hospital's mean daily count over the year before."""
    counts = dict(((h, d), n) for h, d, n in duck.execute(
        "SELECT hospital_id, admission_date::DATE, count(DISTINCT admission_id) FROM admissions GROUP BY ALL").fetchall())
    year = {}
    for (h, d), n in counts.items():
        if as_of - timedelta(days=365) <= d < as_of:
            year[h] = year.get(h, 0) + n
    ours = sum((r.forecast - counts.get((r.hospital_id, r.forecast_date), 0)) ** 2 for r in got)
    plain = sum((year.get(r.hospital_id, 0) / 365 - counts.get((r.hospital_id, r.forecast_date), 0)) ** 2 for r in got)
    return ours, plain


@pytest.mark.parametrize("as_of", ["2024-12-01", "2024-09-01", "2024-05-15"])
def test_error_stays_near_or_below_a_plain_mean(spark, sf001, as_of):
    from tests.compare import duckdb_over
    got = jobs.admissions_forecast(spark, sf001, as_of).collect()
    ours, plain = squared_errors(duckdb_over(sf001), sf001, got, date.fromisoformat(as_of))
    assert ours <= 1.1 * plain and all(r.forecast >= 0 for r in got)


def test_later_stays_change_nothing_and_weekdays_are_learned(spark):
    """Made-up hospital: four admissions every Monday, none on other days; another has never had any."""
    hospitals = spark.createDataFrame([(i, *[None] * 11) for i in (1, 2)], HOSPITALS)
    stays = admissions_frame(spark, [{"admission_id": 10 * w + i, "patient_id": i, "admission_date": ts(7 * w)}
                                     for w in range(60) for i in range(4)])  # the first day is a Monday
    as_of = ts(7 * 40)
    got = {(r.hospital_id, r.forecast_date): r.forecast for r in admissions_forecast(hospitals, stays, as_of).collect()}
    past = stays.where(stays.admission_date < as_of)
    assert got == {(r.hospital_id, r.forecast_date): r.forecast
                   for r in admissions_forecast(hospitals, past, as_of).collect()}
    assert len(got) == 60
    for (hospital, day), forecast in got.items():  # the last 90 days hold 12 or 13 Mondays
        assert forecast == pytest.approx(4 if hospital == 1 and day.weekday() == 0 else 0, abs=0.4)
