"""Jobs stamped with the run clock equal their reference SQL at a pinned clock."""

from datetime import datetime, timezone

from frames import duck, rows_of_duck, rows_of_spark, same_rows
from ledgerspark.plans import ingest, reference_sql as R, status

CLOCK = datetime(2026, 7, 20, 6, 30, tzinfo=timezone.utc)


def _sql(template):
    return template.replace("$clock", CLOCK.isoformat())


def test_system_stats(spark, sf001):
    df = status.system_stats_job(spark, sf001, clock=CLOCK)
    cols, expected = rows_of_duck(duck(sf001), _sql(R.SYSTEM_STATS_SQL_AT_CLOCK))
    assert df.columns == cols
    ok, msg = same_rows(rows_of_spark(df), expected)
    assert ok, msg


def test_backfill_rows_and_ids(spark, sf001):
    df = ingest.backfill_transfers(spark, sf001, clock=CLOCK)
    cols, expected = rows_of_duck(duck(sf001), _sql(R.BACKFILL_ROWS_SQL_AT_CLOCK))
    ok, msg = same_rows(rows_of_spark(df.select(*cols)), expected)
    assert ok, msg
    rows = sorted(df.collect(), key=lambda r: (r["block_number"], r["log_index"]))
    ids = [r["transfer_id"] for r in rows]
    stored_max = duck(sf001).execute("SELECT max(transfer_id) FROM transfers").fetchall()[0][0]
    assert len(set(ids)) == len(ids) and ids == sorted(ids) and min(ids) > stored_max
