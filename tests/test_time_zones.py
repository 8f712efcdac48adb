"""Zone-less trip times must give the same answers whatever the session time
zone is."""

import os

import pytest

from tests.sql_compare import compare
from tripforge.plans import green_job, warehouse_questions, yellow_job, yellow_questions

ZONE_SENSITIVE = [
    (yellow_questions.seven_day_bins, yellow_questions.SEVEN_DAY_BINS_SQL),
    (yellow_questions.calendar_weeks, yellow_questions.CALENDAR_WEEKS_SQL),
    (yellow_questions.duration_by_weekend, yellow_questions.DURATION_BY_WEEKEND_SQL),
    (yellow_job.yellow_prepare_job, yellow_job.YELLOW_PREPARE_JOB_SQL),
    (warehouse_questions.rush_hour_fare, warehouse_questions.RUSH_HOUR_FARE_SQL),
    (green_job.green_raw_ingest, green_job.GREEN_RAW_INGEST_SQL),
]


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query, sql", ZONE_SENSITIVE, ids=[q.__name__ for q, _ in ZONE_SENSITIVE])
def test_answers_do_not_depend_on_session_zone(far_zone, data_root, query, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    compare(query(far_zone, data_dir), sql, data_dir)
