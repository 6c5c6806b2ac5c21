"""Test that logs landed in batches are compressed and sync to the warehouse unchanged."""

from __future__ import annotations

from tallyhouse.sources.landing import Landing, write_landing_log
from tallyhouse.sync.logs import LOG_TIME_COLUMNS, sync_logs
from tests.support import make_raw_df, rows, utc
from tests.test_compressed_files import read_compressed_files


def test_landed_batches_are_compressed_and_partitioned_by_month(
    spark, warehouse, tmp_path
):
    name = "not_found_domains"
    root = tmp_path / "landing"
    landed_records = []
    for timestamp in map(utc, ["2025-04-30T23:59:59.999999", "2025-05-01T00:00"]):
        batch = [
            {"domain": f"{n}.test" if n else None, "created_at": timestamp}
            for n in range(500)
        ]
        write_landing_log(
            make_raw_df(spark, name, batch).coalesce(1),
            str(root),
            name,
            LOG_TIME_COLUMNS[name],
        )
        assert sync_logs(warehouse, Landing(spark, str(root)), [name]) == {
            name: len(batch)
        }
        landed_records += batch

    assert rows(warehouse.read(name)) == rows(make_raw_df(spark, name, landed_records))
    for month in ("2025-04-01", "2025-05-01"):
        assert (
            len(read_compressed_files(root / f"{name}.jsonl" / f"event_month={month}"))
            == 1
        )
