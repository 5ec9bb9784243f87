import random

import pytest
from pyspark.sql import functions as F

from blotter.plans import updates
from blotter.plans.model import IncidentModel
from blotter.session import run_dir, scratch_database
from blotter.sources.feeds import IncidentSources
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_update_matches_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same(updates.daily_update(spark, root), root, updates.DAILY_UPDATE_SQL)


def new_store(spark):
    database = scratch_database(spark, "store")
    return updates.ReportStore(spark, f"{database}.reports", f"{database}.counts", run_dir(spark, "store"), buckets=4)


def files_by_month(store):
    rows = store.spark.table(store.counts).select("crime_month", "_metadata.file_path").distinct().collect()
    return {r.crime_month: r.file_path for r in rows}


def version(number, date, status="Not cleared", fetched="2023-01-01 00:00:00", page=1):
    return (number, fetched, page, 0, None, status, 7, None, date, 78701)


SCHEMA = (
    "incident_num long, fetched_at string, page_id long, position int, report_datetime string, clearance_status string, "
    "crime_code int, clearance_date string, crime_date string, zip_code int"
)


def versions(spark, *rows):
    df = spark.createDataFrame(list(rows), SCHEMA)
    times = {n: F.col(n).cast("timestamp_ntz") for n in ("fetched_at", "report_datetime")}
    return df.withColumns(times | {n: F.col(n).cast("date") for n in ("clearance_date", "crime_date")})


def test_correction_takes_back_the_old_count_and_leaves_other_months(spark):
    # Made-up reports: number 1 moves from January to February, which leaves January without any.
    store = new_store(spark)
    store.merge(versions(spark, version(1, "2022-01-05"), version(2, "2022-02-05"), version(3, "2022-03-05"), version(4, None)))
    before = files_by_month(store)
    store.merge(versions(spark, version(1, "2022-02-07", fetched="2023-01-02 00:00:00")))
    assert [(str(r.crime_month), r.reports) for r in store.monthly_counts().orderBy("crime_month").collect()] == [("2022-02-01", 2), ("2022-03-01", 1)]
    after = files_by_month(store)
    changed = {str(m) for m in after if after[m] != before[m]}
    assert changed == {"2022-02-01"}


def test_order_and_repeats_of_pages_do_not_matter(spark, odd):
    published = updates.published_versions(IncidentModel.at(spark, odd).normalized_austin())
    pages = IncidentSources(spark, odd).api_pages()
    batches = [updates.downloaded_versions(pages.where(F.col("page_id") % 3 == k)) for k in range(3)]
    results = []
    for seed in (1, 2):
        steps = [published, *batches, batches[seed]]
        random.Random(seed).shuffle(steps)
        store = new_store(spark)
        for step in steps:
            store.merge(step)
        results.append(rows_of(store.monthly_counts()))
    assert results[0] == results[1]


def test_update_that_stopped_midway_is_finished_by_the_next(spark, monkeypatch):
    store = new_store(spark)
    store.merge(versions(spark, version(1, "2022-01-05"), version(2, "2022-02-05")))
    correction = versions(spark, version(1, "2022-02-07", fetched="2023-01-02 00:00:00"))
    write = updates.replace_partitions

    def stops(df, table, *rest):
        if table == store.reports:
            raise OSError("made-up failure")
        write(df, table, *rest)

    monkeypatch.setattr(updates, "replace_partitions", stops)
    with pytest.raises(OSError):
        store.merge(correction)
    monkeypatch.setattr(updates, "replace_partitions", write)
    store.merge(correction)
    assert [(str(r.crime_month), r.reports) for r in store.monthly_counts().collect()] == [("2022-02-01", 2)]


def test_empty_batch(spark):
    store = new_store(spark)
    store.merge(versions(spark, version(1, "2022-01-05")))
    store.merge(versions(spark).limit(0))
    assert store.monthly_counts().count() == 1
