"""Corrections of a warehouse, and loads reported per file or station, against plain computations over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from aqflow import config, jobs
from aqflow.operators import cleaning, summary
from aqflow.plans.load import run_load
from aqflow.plans.merge import merge_split_stations
from aqflow.plans.revise import apply_revisions
from aqflow.sources.tables import Tables
from compare import assert_same_rows
from helpers import READING_SCHEMA, tables_dir

VALUES = list(config.MEASURES)


def by_key(readings):
    return {(r.station_id, r.ts): tuple(r[m] for m in VALUES) for r in readings.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_newest_delivery_replaces_stored_readings(spark, folder, scratch_dir):
    base = tables_dir(folder)
    t, wh = Tables(spark, base), jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    before = by_key(t.stored_readings)
    found = apply_revisions(spark, wh, t.export_rows, t.export_files, t.site_registry)
    columns, rows = found.columns, found.collect()

    ids = {r.station_name: r.station_id for r in wh.stations().collect()}
    assert not any(name.endswith(")") and name not in {r.station_name for r in t.stored_stations.collect()} for name in ids)
    arrived = {r.source_file: r.arrived_at for r in t.export_files.collect()}
    newest = {}
    for r in cleaning.cleaned_readings(t.export_rows, t.export_files, t.site_registry, ignore_copy_mark=True).collect():
        rank = (arrived[r.source_file], r.source_file.encode(), r.row_no)
        key = (ids[r.station_name], r.ts)
        if key not in newest or rank > newest[key][0]:
            newest[key] = rank, tuple(r[m] for m in VALUES)
    final = before | {k: v for k, (_, v) in newest.items()}
    assert by_key(wh.readings()) == final and wh.readings().count() == len(final)

    days, revised, added = {(s, ts.date()) for s, ts in newest}, Counter(), Counter()
    for (s, ts), (_, values) in newest.items():
        if (s, ts) not in before:
            added[s, ts.date()] += 1
        elif before[s, ts] != values:
            revised[s, ts.date()] += 1
    assert revised or added
    frame = spark.createDataFrame([(*k, *v) for k, v in final.items()], READING_SCHEMA)
    names = {i: n for n, i in ids.items()}
    fresh = {(r.station_id, r.summary_date): r for r in summary.daily_summary(frame).collect()}
    assert_same_rows(rows, [(names[d[0]], *fresh[d][1:], revised[d], added[d]) for d in days], "revised days")
    stored = {(r.station_id, r.summary_date): tuple(r) for r in wh.stored_daily.collect()}
    assert all(stored[d] == tuple(fresh[d]) for d in days) and len(stored) == wh.stored_daily.count()

    # A second run reports the same days and writes nothing.
    corrections = len(wh._replacements("readings")), len(wh._replacements("daily_summary"))
    again = apply_revisions(spark, wh, t.export_rows, t.export_files, t.site_registry)
    assert_same_rows(again.collect(), [(*r[:-2], 0, 0) for r in rows], "second run")
    assert corrections == (len(wh._replacements("readings")), len(wh._replacements("daily_summary"))) and columns == again.columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stations_of_one_site_are_merged(spark, folder, scratch_dir):
    base = tables_dir(folder)
    t, wh = Tables(spark, base), jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    run_load(spark, wh, t.export_rows, t.export_files, t.site_registry)
    stations, before = wh.stations().collect(), by_key(wh.readings())
    found = {r.station_id: r for r in merge_split_stations(wh).collect()}

    kept = {}
    for r in stations:
        same = [s.station_id for s in stations if s.source_site == r.source_site]
        kept[r.station_id] = min(same) if r.source_site not in (None, "unknown") else r.station_id
    want, moved, dropped = {}, Counter(), Counter()
    for (s, ts), values in sorted(before.items()):
        key = (kept.get(s, s), ts)
        new = key not in want
        want.setdefault(key, values)
        if key[0] != s:
            (moved if new else dropped)[s] += 1
    assert any(i != k for i, k in kept.items()) and by_key(wh.readings()) == want and wh.readings().count() == len(want)
    assert {i: (r.kept_id, r.moved, r.dropped) for i, r in found.items()} == {i: (k, moved[i], dropped[i]) for i, k in kept.items()}
    assert {r.station_id for r in wh.stations().collect()} == set(kept.values())
    gone = {i for i, k in kept.items() if i != k}
    daily = {(r.station_id, r.summary_date): r for r in wh.stored_daily.collect()}
    assert not any(s in gone for s, _ in daily)
    counts = defaultdict(int)
    for (s, ts), values in want.items():
        counts[s, ts.date()] += values[0] is not None
    grown = {(kept[s], ts.date()) for s, ts in before if s in gone and want[kept[s], ts] == before[s, ts] and (kept[s], ts) not in before}
    assert all(daily[d].readings_count == counts[d] for d in grown)

    # Later files of a merged name go to the kept station, and nothing is left to merge.
    again = run_load(spark, wh, t.export_rows, t.export_files, t.site_registry)
    assert again.appended_readings().count() == 0 and again.added_stations().count() == 0
    assert all(r.moved == r.dropped == 0 and r.kept_id == r.station_id for r in merge_split_stations(wh).collect())


def test_a_load_reports_what_each_file_added(spark, scratch_dir):
    base, t = tables_dir("odd"), Tables(spark, tables_dir("odd"))
    first = jobs.run_load_command(spark, base, target=scratch_dir + "/wh").collect()
    wh = jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    appended = wh.readings().where("load_id != 'seed'").count()
    assert sum(r.inserted for r in first) == appended > 0 and len(first) == t.export_files.count()
    kept = Counter(r.source_file for r in cleaning.cleaned_readings(t.export_rows, t.export_files, t.site_registry).select("source_file").collect())
    names = {r.station_id: r.station_name for r in wh.stations().collect()}
    for r in first:
        assert r.rows_kept == kept[r.source_file] == r.inserted + r.skipped
        assert r.station_name == names.get(r.station_id)
    assert all(r.inserted == 0 for r in jobs.run_load_command(spark, base, target=scratch_dir + "/wh").collect())

    busiest = max(first, key=lambda r: r.inserted).source_file
    only, = jobs.run_load_command(spark, base, busiest).collect()
    assert only.source_file == busiest and only.inserted > 0
    with pytest.raises(FileNotFoundError):
        jobs.run_load_command(spark, base, "no such file.csv")


def test_the_station_report_covers_what_was_loaded(spark, scratch_dir):
    base = tables_dir("odd")
    rows = jobs.station_report_after_load(spark, base, scratch_dir + "/wh").collect()
    wh = jobs.open_warehouse(spark, base, scratch_dir + "/wh")
    readings, daily = by_key(wh.readings()), wh.stored_daily.collect()
    assert {r.station_id for r in rows} == {r.station_id for r in wh.stations().collect()}
    for r in rows:
        own = {ts: v for (s, ts), v in readings.items() if s == r.station_id}
        pm25 = [v[0] for v in own.values() if v[0] is not None]
        means = [d.avg_pm25 for d in daily if d.station_id == r.station_id and d.avg_pm25 is not None]
        dates = [ts.date() for ts in own] or [None]
        assert (r.readings, r.first_date, r.last_date) == (len(own), min(dates), max(dates))
        assert r.avg_pm25 == pytest.approx(sum(pm25) / len(pm25)) if pm25 else r.avg_pm25 is None
        assert (r.summary_days, r.exceed_days) == (len(means), sum(m > 60 for m in means))
    assert any(isinstance(r.first_date, dt.date) for r in rows)


def test_the_command_prints_what_a_load_added(spark, scratch_dir, capfd):
    import load_exports
    base = tables_dir("odd")
    busiest = max(jobs.run_load_command(spark, base).collect(), key=lambda r: r.inserted).source_file
    load_exports.main([base, scratch_dir + "/wh", "--landed", "--file", busiest, "--registry", base + "/site_registry.parquet"])
    printed = capfd.readouterr().out
    assert busiest in printed and "readings_inserted" in printed and "days_skipped" in printed and "|    1|" in printed
