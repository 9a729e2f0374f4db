"""Trends over the years, revisions of monthly means and copied exports, against plain computations."""

import statistics
from collections import defaultdict
from itertools import combinations

import pytest

from aqflow import config, jobs
from aqflow.operators import cleaning
from aqflow.operators.copies import find_copied_exports
from aqflow.operators.trends import long_term_trend
from aqflow.sources.tables import Tables
from compare import assert_same_rows
from helpers import readings, tables_dir


def plain_trend(rows):
    months, out = defaultdict(list), []
    for r in rows:
        if r.pm25 is not None:
            months[r.station_id, r.ts.month, r.ts.year].append(r.pm25)
    means = {k: sum(v) / len(v) for k, v in months.items()}
    for s in {k[0] for k in means}:
        own = sorted(k for k in means if k[0] == s)
        changes = [(means[b] - means[a]) / (b[2] - a[2]) for a, b in combinations(own, 2) if a[1] == b[1]]
        out.append((s, len(changes), statistics.median(changes) if changes else None, sum(c > 0 for c in changes), sum(c < 0 for c in changes)))
    return out


def test_trend_over_the_years(spark):
    rows = [{"station_id": s, "ts": f"{y}-{m:02}-{d:02} 00:00", "pm25": (y * 7 + m * s * 3 + d * y) % 50 + 0.25}
            for s in (1, 2) for y in (2019, 2020, 2022, 2023) for m in (1, 2, 7) for d in (1, 2) if (y + m + s) % 4]
    rows += [{"station_id": 3, "ts": "2020-01-01 00:00", "pm25": 1.0}, {"station_id": 4, "ts": "2020-01-01 00:00"}]
    df = readings(spark, rows)
    found = long_term_trend(df).collect()
    assert_same_rows(found, plain_trend(df.collect()), "trend")
    assert {r.station_id for r in found} == {1, 2, 3} and max(r.pairs for r in found) > 5


def test_trend_covers_what_a_load_added(spark, scratch_dir):
    base = tables_dir("odd")
    found = jobs.long_term_trend(spark, base, scratch_dir + "/wh").collect()
    assert_same_rows(found, plain_trend(jobs.open_warehouse(spark, base, scratch_dir + "/wh").readings().collect()), "trend")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_of_monthly_means(spark, folder):
    base = tables_dir(folder)
    t = Tables(spark, base)
    names = {r.station_id: r.station_name for r in t.stored_stations.collect()}
    known = defaultdict(dict)
    for r in t.stored_readings.collect():
        if r.station_id in names:
            known[names[r.station_id], f"{r.ts:%Y-%m}"][r.ts] = r.pm25
    last = {}
    for r in cleaning.cleaned_readings(t.export_rows, t.export_files, t.site_registry, ignore_copy_mark=True).collect():
        key = r.source_file, r.station_name, r.ts
        last[key] = max(last.get(key, (-1, None)), (r.row_no, r.pm25), key=lambda x: x[0])
    files = defaultdict(lambda: defaultdict(dict))
    for (file, name, ts), (_, pm25) in last.items():
        files[file][name, f"{ts:%Y-%m}"][ts] = pm25

    def mean(month):
        values = [v for v in month.values() if v is not None]
        return len(values), sum(values) / len(values) if values else None

    want, revisions = [], defaultdict(int)
    for f in sorted(t.export_files.collect(), key=lambda f: (f.arrived_at, f.source_file.encode())):
        for key, new in files[f.source_file].items():
            before = mean(known[key])[1]
            known[key].update(new)
            revisions[key] += 1
            want.append((*key, f.source_file, revisions[key], f.arrived_at, *mean(known[key]), before))
    assert_same_rows(jobs.monthly_mean_revisions(spark, base).collect(), want, "revisions")
    assert max(revisions.values()) > 1


def plain_copies(rows):
    values, sites = defaultdict(lambda: defaultdict(set)), {}
    for r in rows:
        own = tuple(r[m] for m in config.REQUIRED_MEASURES)
        if None not in own:
            values[r.source_file][r.ts].add(own)
            sites[r.source_file] = r.site_token
    for a, b in combinations(sorted(values), 2):
        shared = values[a].keys() & values[b].keys()
        equal = sum(bool(values[a][t] & values[b][t]) for t in shared)
        if equal and equal * 10 >= len(shared):
            yield a, b, sites[a] == sites[b] != "unknown", len(shared), equal


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copied_exports_are_found(spark, folder):
    base = tables_dir(folder)
    want = list(plain_copies(jobs.cleaned_readings(spark, base).collect()))
    assert want
    assert_same_rows(jobs.find_copied_exports(spark, base).collect(), want, "copies")


def test_files_with_several_rows_for_a_time(spark):
    times = readings(spark, [{"ts": f"2024-01-0{d} 0{h}:00"} for d in (1, 2) for h in range(6)]).select("ts").collect()
    # File n has the values i // n and, at every other time, i as well; 0 and 1 often meet twice.
    rows = [(f"{f}.csv", f"site_{f % 2}" if f else "unknown", ts, *[float(v)] * 6)
            for f in range(5) for i, (ts,) in enumerate(times) for v in {i // (f + 1), *([i] if i % 2 or f < 2 else [])} for _ in range(2)]
    rows.append(("9.csv", "unknown", times[0][0], None, *[0.0] * 5))
    columns = ", ".join(["source_file string", "site_token string", "ts timestamp_ntz", *(f"{m} double" for m in config.REQUIRED_MEASURES)])
    df = spark.createDataFrame(rows, columns)
    want = list(plain_copies(df.collect()))
    assert len(want) > 5
    assert_same_rows(find_copied_exports(df).collect(), want, "copies")
    assert find_copied_exports(df.limit(0)).collect() == []
