"""Files written and read back: CSV binding, landing, publishing, upserts and stream restarts.

Every CSV row below is made up for the tests.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from blotter.operators import normalize
from blotter.plans import landing, publishing, versions
from blotter.session import scratch_database
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, IncidentSources, read_feed
from blotter.sources.seeds import read_seed
from blotter.streaming import jobs
from tests.conftest import rows_of


def _scratch():
    return tempfile.mkdtemp(prefix="blotter-test-")


SD_HEADER = "incident_num,date_time,day_of_week,address_number_primary,address_dir_primary,address_road_primary,address_sfx_primary,address_dir_intersecting,address_road_intersecting,address_sfx_intersecting,call_type,disposition,beat,priority\n"


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_binds_by_position_and_tracks_files(spark):
    folder = _scratch()
    # Made-up LA rows; the header names differ from ours on purpose (binding is by position).
    header = ",".join(f"col{i}" for i in range(28)) + "\n"
    row = '200100001,01/02/2020 12:00:00 AM,01/02/2020 12:00:00 AM,2130,1,Central,101,1,510,"VEHICLE, STOLEN",0344,30,F,K,101,STREET,,,IC,Invest Cont,510,,,,100  MAIN ST,,34.0522,-118.2437\n'
    _write(os.path.join(folder, "la_incidents_2010_to_2019.csv"), header + row)
    _write(os.path.join(folder, "la_incidents_2020_to_present.csv"), header + row.replace("200100001", "200100002"))
    df = read_feed(spark, os.path.join(folder, "*.csv"), LOS_ANGELES)
    rows = sorted(df.collect(), key=lambda r: r.DR_NO)
    assert [r.DR_NO for r in rows] == [200100001, 200100002]
    assert rows[0].Crm_Cd_Desc == "VEHICLE, STOLEN"
    assert rows[0].LAT == 34.0522 and rows[0].Weapon_Used_Cd is None
    assert {r.file_name for r in rows} == {"la_incidents_2010_to_2019.csv", "la_incidents_2020_to_present.csv"}


def test_seed_codes_stay_text(spark):
    folder = _scratch()
    path = os.path.join(folder, "calltypes.csv")
    # Made-up lookup rows with codes that look numeric and a blank extra column.
    _write(path, 'call_type,description,\n05,"ALARM, AUDIBLE",\n10-28,CHECK ,\n05,"ALARM, AUDIBLE",\n')
    df = read_seed(spark, path, {"call_type": "string", "description": "string"})
    assert df.columns == ["call_type", "description"]
    assert [tuple(r) for r in df.collect()] == [("05", "ALARM, AUDIBLE"), ("10-28", "CHECK "), ("05", "ALARM, AUDIBLE")]


def test_landing_twice_equals_once(spark, sf001):
    target = os.path.join(_scratch(), "landing")
    source = IncidentSources(spark, sf001).path(AUSTIN.table)
    landing.land_austin(spark, source, target)
    first = rows_of(spark.read.parquet(target))
    landing.land_austin(spark, source, target)
    again = spark.read.parquet(target)
    assert rows_of(again) == first
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) == 24


def test_reload_one_year_leaves_other_years(spark, sf001):
    target = os.path.join(_scratch(), "sd")
    source = IncidentSources(spark, sf001).path(SAN_DIEGO.table)
    landing.land_sd(spark, source, target)
    before = {y: sorted(os.listdir(os.path.join(target, y))) for y in os.listdir(target) if y.startswith("source_year=")}
    landing.land_sd(spark, source, target, years=[2019])
    after = {y: sorted(os.listdir(os.path.join(target, y))) for y in os.listdir(target) if y.startswith("source_year=")}
    assert set(before) == set(after)
    for year, files in before.items():
        if year != "source_year=2019":
            assert after[year] == files
    assert len([f for f in after["source_year=2019"] if f.endswith(".parquet")]) == 4


def test_calls_without_a_source_year_land_and_vanished_years_go(spark):
    # Made-up calls: two source years and one file without a year.
    calls = [(f"E{i}", dt.datetime(2020, 1, 1), f"sd_calls_{2019 + i % 2}.csv" if i % 10 else "calls.csv") for i in range(100)]
    columns = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SAN_DIEGO.schema.fields if f.name not in ("incident_num", "date_time")]
    feed = spark.createDataFrame(calls, "incident_num string, date_time timestamp_ntz, file_name string").selectExpr("*", *columns)
    base = _scratch()
    feed.write.parquet(f"{base}/all")
    feed.where("file_name NOT LIKE '%2019%'").write.parquet(f"{base}/fewer")
    target = f"{base}/landed"
    assert landing.land_sd(spark, f"{base}/all", target) == [None, 2019, 2020]
    assert landing.read_landed_sd(spark, target).where("source_year IS NULL").count() == 10
    assert len([f for f in os.listdir(f"{target}/source_year=2020") if f.endswith(".parquet")]) == 4
    landing.land_sd(spark, f"{base}/fewer", target, files_per_year=2, replace_all=True)
    landed = landing.read_landed_sd(spark, target)
    assert landed.count() == feed.where("file_name NOT LIKE '%2019%'").count()
    assert len([f for f in os.listdir(f"{target}/source_year=2020") if f.endswith(".parquet")]) == 2


def test_csv_with_quotes_commas_and_line_breaks(spark):
    # Made-up report: its address holds a comma, doubled quotes and a line break.
    base = _scratch()
    os.makedirs(base, exist_ok=True)
    names = AUSTIN.schema.names
    values = ["7" if n == "Incident_Number" else '"SAID ""STOP"", RAN\nOFF"' if n == "Address" else "" for n in names]
    with open(f"{base}/reports.csv", "w") as out:
        out.write(",".join(names) + "\n" + ",".join(values) + "\n")
    landing.land_austin(spark, f"{base}/reports.csv", f"{base}/landed", 1, multiLine=True)
    row = spark.read.parquet(f"{base}/landed").collect()
    assert [(r.Incident_Number, r.Address, r.Location) for r in row] == [(7, 'SAID "STOP", RAN\nOFF', None)]


def test_upsert_twice_equals_once(spark, sf001):
    db = "upsert_test_" + os.path.basename(_scratch()).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{_scratch()}'")
    base = spark.createDataFrame(
        [(1, "a"), (2, "b")], "incident_num bigint, status string"
    )
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "incident_num bigint, status string")
    location = _scratch()
    versions.upsert_table(spark, f"{db}.t", base, "incident_num", ["status"], location)
    once = rows_of(versions.upsert_table(spark, f"{db}.t", batch, "incident_num", ["status"], location))
    twice = rows_of(versions.upsert_table(spark, f"{db}.t", batch, "incident_num", ["status"], location))
    assert once == twice == [(1, "a", "existing"), (2, "B", "incoming"), (3, "c", "incoming")]
    assert rows_of(versions.upsert_table(spark, f"{db}.t", batch.limit(0), "incident_num", ["status"], location)) == [
        (1, "a", "existing"), (2, "B", "existing"), (3, "c", "existing")
    ]


def test_upsert_rewrites_only_touched_buckets(spark):
    db = "upsert_test_" + os.path.basename(_scratch()).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{_scratch()}'")
    rows = spark.range(500).selectExpr("id AS incident_num", "'old' AS status")
    location = _scratch()

    def files():
        table = spark.table(f"{db}.t")
        return {(r.bucket, r.file) for r in table.select("bucket", F.input_file_name().alias("file")).distinct().collect()}

    versions.upsert_table(spark, f"{db}.t", rows, "incident_num", ["status"], location, buckets=16)
    before = files()
    batch = spark.createDataFrame([(7, "new"), (1000, "new")], "incident_num bigint, status string")
    merged = versions.upsert_table(spark, f"{db}.t", batch, "incident_num", ["status"], location, buckets=16)
    assert merged.count() == 501
    assert rows_of(merged.where("source = 'incoming'")) == [(1000, "new", "incoming"), (7, "new", "incoming")]
    assert len({bucket for bucket, _ in before}) == 16
    assert len({bucket for bucket, _ in files() - before}) <= 2


def _sd_csv(rows):
    return SD_HEADER + "".join(",".join(r) + "\n" for r in rows)


def _sd_row(i, when="2020-01-02 10:15:00", call_type="459A"):
    return [f"E2001{i:07d}", when, "5", "100", "", "MAIN", "ST", "", "", "", call_type, "A", "111.0", "1.0"]


def test_stream_ingest_restart_has_no_loss_or_repeats(spark):
    root = _scratch()
    source, output, checkpoint = (os.path.join(root, p) for p in ("in", "out", "ck"))
    os.makedirs(source)
    # Made-up call files arriving in two rounds.
    _write(os.path.join(source, "sd_calls_2019.csv"), _sd_csv([_sd_row(1), _sd_row(2)]))
    jobs.stream_ingest(spark, source, output, checkpoint)
    _write(os.path.join(source, "sd_calls_2020.csv"), _sd_csv([_sd_row(3), _sd_row(3)]))
    jobs.stream_ingest(spark, source, output, checkpoint)
    jobs.stream_ingest(spark, source, output, checkpoint)
    streamed = rows_of(spark.read.parquet(output))
    batch = rows_of(normalize.normalize_sd(read_feed(spark, os.path.join(source, "*.csv"), SAN_DIEGO)))
    assert streamed == batch and len(streamed) == 4


def test_stream_hourly_windows_counts_late_rows(spark):
    root = _scratch()
    source, output, checkpoint = (os.path.join(root, p) for p in ("in", "out", "ck"))
    os.makedirs(source)
    table = f"{scratch_database(spark, 'hours')}.hours"
    _write(os.path.join(source, "a.csv"), _sd_csv([_sd_row(1, "2020-01-02 10:15:00"), _sd_row(2, "2020-01-02 10:59:59")]))
    jobs.stream_hourly_windows(spark, source, table, output, checkpoint)
    # A row years older than anything seen still updates its window.
    _write(os.path.join(source, "b.csv"), _sd_csv([_sd_row(3, "2015-06-01 00:00:00"), _sd_row(4, "2020-01-02 10:00:00")]))
    jobs.stream_hourly_windows(spark, source, table, output, checkpoint)
    got = rows_of(spark.table(table))
    assert got == [
        (dt.datetime(2015, 6, 1, 0, 0), dt.datetime(2015, 6, 1, 1, 0), 1),
        (dt.datetime(2020, 1, 2, 10, 0), dt.datetime(2020, 1, 2, 11, 0), 3),
    ]


def test_stream_dedupe_keeps_first_arrival(spark):
    root = _scratch()
    source, output, checkpoint = (os.path.join(root, p) for p in ("in", "out", "ck"))
    os.makedirs(source)
    header = ",".join(AUSTIN.schema.names) + "\n"

    def report(num, status):
        values = [""] * 27
        values[0], values[18] = num, status
        return ",".join(values) + "\n"

    # Made-up report rows: number 1 arrives twice across files, one row has no number.
    _write(os.path.join(source, "r1.csv"), header + report("1", "C") + report("2", "N") + report("", "O"))
    jobs.stream_dedupe_reports(spark, source, output, checkpoint)
    _write(os.path.join(source, "r2.csv"), header + report("1", "N") + report("3", "O"))
    jobs.stream_dedupe_reports(spark, source, output, checkpoint)
    got = rows_of(spark.read.parquet(output).select("incident_num", "clearance_status"))
    assert got == [(1, "Arrested"), (2, "Not cleared"), (3, "Exception")]


def test_full_refresh_rerun_is_clean(spark, sf001):
    targets = publishing._targets(spark, sf001, "refresh_test")
    first = rows_of(publishing.full_refresh(spark, targets))
    again = rows_of(publishing.full_refresh(spark, targets))
    assert first == again
    assert dict(((c, layer), n) for c, layer, n in first)[("San Diego", "landing")] == spark.read.parquet(
        os.path.join(sf001, "sd_calls.parquet")
    ).count()


def test_stream_upsert_keeps_latest_version(spark):
    root = _scratch()
    source, output, checkpoint = (os.path.join(root, p) for p in ("in", "out", "ck"))
    os.makedirs(source)
    header = ",".join(AUSTIN.schema.names) + "\n"

    def report(num, reported, status):
        values = [""] * 27
        values[0], values[7], values[18] = num, reported, status
        return ",".join(values) + "\n"

    db = "upsert_stream_" + os.path.basename(root).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{_scratch()}'")
    table = f"{db}.latest"
    # Made-up reports: number 1 is corrected in the second file, then re-sent in its old form.
    _write(os.path.join(source, "a.csv"), header + report("1", "01/02/2020 10:00:00 AM", "N") + report("2", "01/03/2020 10:00:00 AM", "N"))
    jobs.stream_upsert_reports(spark, source, table, output, checkpoint)
    _write(os.path.join(source, "b.csv"), header + report("1", "01/05/2020 09:00:00 AM", "C") + report("3", "01/04/2020 10:00:00 AM", "O"))
    jobs.stream_upsert_reports(spark, source, table, output, checkpoint)
    _write(os.path.join(source, "c.csv"), header + report("1", "01/02/2020 10:00:00 AM", "N"))
    jobs.stream_upsert_reports(spark, source, table, output, checkpoint)
    jobs.stream_upsert_reports(spark, source, table, output, checkpoint)
    got = rows_of(spark.table(table).select("incident_num", "report_datetime", "clearance_status"))
    assert got == [
        (1, dt.datetime(2020, 1, 5, 9, 0), "Arrested"),
        (2, dt.datetime(2020, 1, 3, 10, 0), "Not cleared"),
        (3, dt.datetime(2020, 1, 4, 10, 0), "Exception"),
    ]


def test_stream_upsert_rewrites_only_touched_buckets(spark):
    root = _scratch()
    source, output, checkpoint = (os.path.join(root, p) for p in ("in", "out", "ck"))
    os.makedirs(source)
    header = ",".join(AUSTIN.schema.names) + "\n"
    table = f"{scratch_database(spark, 'buckets')}.latest"

    def files():
        return {r.bucket: r.file for r in spark.table(table).selectExpr("bucket", "_metadata.file_path AS file").distinct().collect()}

    # Made-up report numbers: many at first, then one more.
    _write(os.path.join(source, "a.csv"), header + "".join(f"{n}{',' * 26}\n" for n in range(1, 60)))
    jobs.stream_upsert_reports(spark, source, table, output, checkpoint, buckets=8)
    before = files()
    _write(os.path.join(source, "b.csv"), header + f"1000{',' * 26}\n")
    jobs.stream_upsert_reports(spark, source, table, output, checkpoint, buckets=8)
    after = files()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert spark.table(table).count() == spark.table(table).select("incident_num").distinct().count() == 60
