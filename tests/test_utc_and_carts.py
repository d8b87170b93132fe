"""UTC text in any session zone, and quotes that name no cart."""

from tallyhouse.functions.dates import utc_text


def test_utc_text_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist on New York's clocks.
        ts = spark.sql("select timestamp_seconds(1772937000) as ts union all select null")
        assert {row[0] for row in ts.select(utc_text("ts")).collect()} == {"2026-03-08 02:30:00", None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
