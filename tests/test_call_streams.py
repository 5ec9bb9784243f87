"""Episodes and repeats of calls, also over files that arrive late, twice and after a restart."""

import datetime as dt
import os
import tempfile

import pytest
from blotter.session import scratch_database
from blotter.sources.feeds import SAN_DIEGO
from blotter.streaming import jobs
from tests.conftest import rows_of


@pytest.fixture
def folders():
    root = tempfile.mkdtemp(prefix="blotter-test-")
    paths = [os.path.join(root, name) for name in ("in", "out", "checkpoint")]
    os.makedirs(paths[0])
    return paths


def arrive(folder, name, *calls):
    """Write made-up calls, as (number, time), to a new file."""
    values = {"address_number_primary": "5", "address_road_primary": "ELM", "call_type": "T1", "beat": "7.0"}
    with open(os.path.join(folder, name), "w") as out:
        out.write(",".join(SAN_DIEGO.schema.names) + "\n")
        for number, time in calls:
            row = values | {"incident_num": number, "date_time": f"2020-01-02 {time}"}
            out.write(",".join(row.get(column, "") for column in SAN_DIEGO.schema.names) + "\n")


def at(time):
    return dt.datetime.fromisoformat(f"2020-01-02 {time}")


def test_late_call_joins_two_episodes(spark, folders):
    source, output, checkpoint = folders
    table = f"{scratch_database(spark, 'episodes')}.episodes"
    arrive(source, "a.csv", ("E1", "10:00:00"), ("E2", "11:00:00"), ("E2", "11:00:00"), ("E4", "12:00:01"))
    jobs.stream_call_episodes(spark, source, table, output, checkpoint)
    assert spark.table(table).count() == 3
    arrive(source, "b.csv", ("E3", "10:30:00"), ("E5", "11:30:00"))
    jobs.stream_call_episodes(spark, source, table, output, checkpoint)
    jobs.stream_call_episodes(spark, source, table, output, checkpoint)
    assert rows_of(spark.table(table).drop("bucket")) == [(7, "T1", at("10:00:00"), at("11:30:00"), 4), (7, "T1", at("12:00:01"), at("12:00:01"), 1)]


@pytest.mark.parametrize("latest", [None, "1 day"])
def test_repeats_across_files_and_restarts(spark, folders, latest):
    source, output, checkpoint = folders
    arrive(source, "a.csv", ("E2", "11:00:00"), ("E3", "12:00:01"))
    jobs.stream_repeat_calls(spark, source, output, checkpoint, hours=1, latest=latest)
    arrive(source, "b.csv", ("E1", "10:00:00"), ("E2", "11:00:00"), ("E4", "11:00:00"))
    jobs.stream_repeat_calls(spark, source, output, checkpoint, hours=1, latest=latest)
    jobs.stream_repeat_calls(spark, source, output, checkpoint, hours=1, latest=latest)
    pairs = [(r.incident_num, r.earlier_incident_num) for r in spark.read.parquet(output).collect()]
    assert sorted(pairs) == [("E2", "E1"), ("E4", "E1")]


def test_repeats_meet_by_address_and_stretch_of_time(spark):
    # Made-up calls of one address, every seven hours for 100 days.
    start = dt.datetime(2020, 1, 1)
    calls = [("5 ELM", f"E{i}", start + dt.timedelta(hours=7 * i)) for i in range(343)]
    pairs = jobs.calls_with_earlier(spark.createDataFrame(calls, "address string, incident_num string, call_time timestamp_ntz"), 21)
    want = sorted((f"E{i}", f"E{i - k}") for i in range(343) for k in (1, 2, 3) if i >= k)
    assert sorted((r.incident_num, r.earlier_incident_num) for r in pairs.collect()) == want
    joined = next(line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "stretch#" in joined.split("]")[0]
