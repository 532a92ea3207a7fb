"""Reports that first ingest the topic, and the counts of its micro-batches."""

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import feed, ingest, questions
from roadpulse.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(df):
    return sorted((r.question, str(r.subject), r.value) for r in df.collect())


def test_portions_and_session_zone_do_not_matter(spark, root, scratch):
    whole = _rows(questions.feed_traffic_report(spark, root))
    assert whole
    records = tables.feed_records(spark, root)
    middle = records.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for part in (F.col("timestamp") <= F.lit(middle), F.col("timestamp") > F.lit(middle)):
            ingest.run_ingest(spark, records.where(part), scratch)
        assert _rows(questions.stored_traffic_report(spark, scratch)) == whole
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
