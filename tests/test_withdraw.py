"""A warehouse from which files were withdrawn equals one that never loaded them."""

import pytest
from pyspark.sql import functions as F

from aqflow import config, jobs
from aqflow.plans.load import run_load
from aqflow.plans.withdraw import exported_again, withdraw_exports
from aqflow.sources.tables import Tables
from compare import assert_same_rows
from helpers import tables_dir

STEPS = ("stations", "batch", "readings", "daily_summary")


def contents(wh):
    """Readings by station name and time, and daily summaries by station name."""
    names = {r.station_id: r.station_name for r in wh.stations().collect()}
    rows = wh.readings().collect()
    values = {(names.get(r.station_id, r.station_id), r.ts): tuple(r[m] for m in config.MEASURES) for r in rows}
    assert len(values) == len(rows)
    return values, [(str(names.get(r.station_id, r.station_id)), *r[1:]) for r in wh.stored_daily.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawn_files_leave_no_trace(spark, folder, scratch_dir):
    base = tables_dir(folder)
    t = Tables(spark, base)
    landed = t.export_rows, t.export_files, t.site_registry
    wh = jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    run_load(spark, wh, *landed, steps=STEPS)
    loaded = contents(wh)[0]
    # The default, and then the file that most readings came from.
    for i, more in enumerate((None, wh.batches().groupBy("source_file").count().orderBy(F.desc("count")).first()[0])):
        chosen = exported_again(t.export_files) if more is None else t.export_files.where(F.col("source_file") == more)
        before = contents(wh)[0]
        found = withdraw_exports(spark, wh, *landed, None if more is None else chosen).collect()
        gone = [r.source_file for r in exported_again(t.export_files).collect()] + ([more] if more else [])
        kept = [df.where(~F.col("source_file").isin(gone)) for df in landed[:2]]
        never = jobs.open_warehouse(spark, base, f"{scratch_dir}/never{i}")
        run_load(spark, never, *kept, t.site_registry, steps=STEPS)
        readings, daily = contents(wh)
        want_readings, want_daily = contents(never)
        assert readings == want_readings
        assert_same_rows(daily, want_daily, "summaries")

        names = {r.station_id: r.station_name for r in wh.stations().collect()}
        assert {(names[r.station_id], r.ts) for r in found} >= {k for k in before if before[k] != readings.get(k)}
        for r in found:
            now = readings.get((names[r.station_id], r.ts))
            assert (r.action, tuple(r[m] for m in config.MEASURES)) == (("restored", now) if now else ("removed", (None,) * 18))
        assert found or more is None
        assert withdraw_exports(spark, wh, *landed, None if more is None else chosen).count() == 0
    assert len(contents(wh)[0]) < len(loaded)
    assert run_load(spark, wh, *landed, steps=STEPS).appended_readings().count() == 0
