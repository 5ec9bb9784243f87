import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import audits, marts
from blotter.plans import csv_load
from blotter.plans.layers import FACT_INCIDENTS_SQL
from blotter.session import run_dir, scratch_database
from blotter.sources.csv_documents import read_documents
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, IncidentSources
from tests.conftest import _key, _norm, duck, rows_of

SPECS = (AUSTIN, LOS_ANGELES, SAN_DIEGO)


def test_records_and_fields(spark):
    # Made-up documents: a mark before the header, quotes around commas, quotes and line breaks, odd field counts.
    body = '﻿"a,\nb",c,d,e\r\n1,"say ""hi"", he\r\nsaid",2020-01-02 03:04:05,x\r\n\r\n 2, y ,2020-01-02,\r\nz,""\r\n4,"",,w,surplus'
    docs = spark.createDataFrame([(1, body), (2, "a,b\n"), (3, ""), (4, None), (5, "h\n5")], "id int, body string")
    got = read_documents(docs, T.StructType.fromDDL("n int, t string, at timestamp_ntz, u string"), keep=("id",))
    assert [(r.id, r.n, r.t, r["at"] and r["at"].isoformat(), r.u) for r in got.collect()] == [
        (1, 1, 'say "hi", he\r\nsaid', "2020-01-02T03:04:05", "x"),
        (1, 2, " y ", None, None),
        (1, None, None, None, None),
        (1, 4, None, None, "w"),
        (5, 5, None, None, None),
    ]


def test_stray_quotes_agree_with_python(spark):
    """Random documents with quotes in plain fields and after closing ones."""
    rng = random.Random(11)

    def field():
        plain = "".join(rng.choice('a5" ') for _ in range(rng.randrange(5)))
        inner = "".join(rng.choice(['a', ",", "\n", '""', " "]) for _ in range(rng.randrange(5)))
        return plain.lstrip('"') if rng.random() < 0.6 else f'"{inner}"' + rng.choice(["", "", "x", 'x"y'])

    bodies = [rng.choice(["\n", "\r\n"]).join(["head", *(",".join(field() for _ in range(3)) for _ in range(8))]) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    got = read_documents(docs, T.StructType.fromDDL("a string, b string, c string"), keep=("id",))
    want = [(k, *(v or None for v in r)) for k, body in enumerate(bodies) for r in records(body)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_values_of_another_form_are_null(spark):
    docs = spark.createDataFrame([("h\n1.5d,7\n1.5,7.9\n-2e1,+7\nNaN,0x7\n.5, 7 ",)], "body string")
    got = read_documents(docs, T.StructType.fromDDL("x double, n int"))
    assert [tuple(r) for r in got.collect()] == [(None, 7), (1.5, None), (-20.0, 7), (None, None), (0.5, 7)]


def records(body):
    """The data records of a document, by Python's CSV reader."""
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r][1:]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_of_exports_matches_sql(spark, which, request, tmp_path):
    """The exports, read by Python and stored as feed tables, give the same fact by SQL."""
    root = request.getfixturevalue(which)
    con = duck(root)
    for spec in SPECS:
        names = spec.schema.names
        path = tmp_path / f"{spec.table}.csv"
        with open(path, "w", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(names)
            for (body,) in con.execute("SELECT body FROM read_parquet(?) WHERE city = ?", [os.path.join(root, "feed_csv_files.parquet"), spec.city]).fetchall():
                writer.writerows((r + [""] * len(names))[: len(names)] for r in records(body))
        types = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}
        columns = ", ".join(f"TRY_CAST({f.name} AS {types.get(f.dataType.simpleString(), f.dataType.simpleString())}) AS {f.name}" for f in spec.schema)
        con.execute(f"CREATE OR REPLACE VIEW {spec.table} AS SELECT {columns} FROM read_csv('{path}', header = true, all_varchar = true, quote = '\"', escape = '\"')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(FACT_INCIDENTS_SQL).fetchall()), key=_key)
    got = rows_of(csv_load.csv_to_fact(spark, root))
    assert len(got) == len(want) > 1000
    assert got == want


def test_cutting_documents_changes_nothing(spark, sf001):
    """Every document cut into several, each with the header, loads to the same fact."""
    sources = IncidentSources(spark, sf001)
    exports = sources.table("feed_csv_files")
    facts = []
    for k, docs in enumerate((exports, spark.createDataFrame(pieces_of(exports, 170), "city string, file_name string, body string"))):
        table = f"{scratch_database(spark, 'cut')}.fact"
        csv_load.load_exports(spark, docs, sources, run_dir(spark, "cut"), table)
        facts.append(spark.table(table).groupBy("city").agg(F.count(F.lit(1)), F.sum(F.hash("*").cast("long"))))
    assert rows_of(facts[0]) == rows_of(facts[1])


def pieces_of(exports, size):
    """Every document cut into several, each with a header."""
    pieces = []
    for row in exports.select("city", "file_name", "body").collect():
        rows = records(row.body)
        for at in range(0, len(rows), size):
            out = io.StringIO(newline="")
            csv.writer(out).writerows([["header"], *rows[at : at + size]])
            pieces.append((row.city, row.file_name, out.getvalue()))
    return pieces


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_accounts_for_every_record(spark, which, request):
    root = request.getfixturevalue(which)
    sources = IncidentSources(spark, root)
    exports = sources.table("feed_csv_files")
    lookups = marts.dim_call_types(sources.call_types()), marts.dim_dispositions(sources.dispositions()), marts.dim_areas(sources.beats())
    got = {(r.city, r.file_name): r for r in csv_load.load_audit(spark, root).collect()}

    width = {spec.city: len(spec.schema) for spec in SPECS}
    counted = {}
    for row in exports.collect():
        rows = records(row.body)
        n, odd = counted.get((row.city, row.file_name), (0, 0))
        counted[row.city, row.file_name] = n + len(rows), odd + sum(len(r) != width[row.city] for r in rows)
    assert {k: (r.records, r.malformed) for k, r in got.items()} == counted
    assert all(r.records - r.dropped + r.added == r.fact_rows for r in got.values())
    assert all(r.dropped == r.added == 0 for r in got.values() if r.city != "San Diego")
    fact = dict(csv_load.csv_to_fact(spark, root).groupBy("city").count().collect())
    assert fact == {city: sum(r.fact_rows for r in got.values() if r.city == city) for city in width}

    cut = spark.createDataFrame(pieces_of(exports, 230), "city string, file_name string, body string")
    assert rows_of(audits.load_audit(cut, *lookups)) == rows_of(spark.createDataFrame(list(got.values())))


def test_audit_of_made_up_files(spark):
    """Lost values, dropped and repeated calls, and files without records."""
    austin = ["h", "12x,a,7,,13/40/2020 09:00:00 AM,01/02/2020,,,2020-01-02", "5,,1.5"]
    la = ["h", "1,01/02/2020 12:00:00 AM,01/02/2020 12:00:00 AM,2561", "2,x,y,2561"]
    calls = ["h", "P12,2020-01-02 03:04:05,3,,,,,,,,T,K,11,1", "Pxy,2020-01-02,3,,,,,,,,T,K,11.0,1", "P7,,,,,,,,,,U,K,11,1", "P8,,,,,,,,,,T,,11,1,more"]
    docs = [("Austin", "a", austin), ("Los Angeles", None, la), ("San Diego", "s", calls), ("San Diego", "empty", ["h"]), ("Elsewhere", "e", ["h", "1"])]
    exports = spark.createDataFrame([(city, name, "\n".join(lines)) for city, name, lines in docs], "city string, file_name string, body string")
    call_types = spark.createDataFrame([("T", "one"), ("T", "two")], "call_type string, description string")
    dispositions = spark.createDataFrame([("K", "done")], "dispo_code string, description string")
    areas = spark.createDataFrame([(11, "north")], "area_code long, area_name string")
    got = {(r.city, r.file_name): tuple(r)[2:] for r in audits.load_audit(exports, call_types, dispositions, areas).collect()}
    assert got == {
        ("Austin", "a"): (2, 2, 4, 0, 0, 2),
        ("Los Angeles", None): (2, 2, 3, 0, 0, 2),
        ("San Diego", "s"): (4, 1, 2, 2, 2, 4),
        ("San Diego", "empty"): (0, 0, 0, 0, 0, 0),
        ("Elsewhere", "e"): (0, 0, 0, 0, 0, 0),
    }
