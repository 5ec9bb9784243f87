"""Command line for the scheduled jobs, meant for ``spark-submit``.

Examples (package the library with ``zip -r blotter.zip blotter``)::

    spark-submit --py-files blotter.zip blotter/cli.py refresh --input-root s3://feeds/raw --output-root s3://crime/warehouse
    spark-submit --py-files blotter.zip blotter/cli.py marts --input-root s3://feeds/raw --database crime --location s3://crime/marts
    spark-submit --py-files blotter.zip blotter/cli.py query monthly_counts --input-root s3://feeds/raw --output s3://crime/reports/monthly

Locally, ``python -m blotter.cli ...`` does the same.

``--input-root`` holds the feeds and lookups as ``<table>.parquet`` (or
pass per-city CSV locations to ``refresh``). Outputs are replaced on every
run, so a failed run is simply started again.
"""

from __future__ import annotations

import argparse
import json

from blotter.plans import city_reports, comparisons, csv_load, dashboard, histories, marts_build, patterns, publishing
from blotter.session import build_session
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, IncidentSources

REPORTS = {
    **{name: getattr(dashboard, name) for name in (
        "monthly_counts", "daily_counts", "yearly_trend", "city_comparison", "top_areas", "seasonal_profile",
        "crime_type_correlation", "same_month_last_year", "rolling_30d_counts", "hour_weekday_profile",
        "top_crime_types", "area_anomalies", "crime_rate_per_capita", "dashboard_cube",
    )},
    **{name: getattr(comparisons, name) for name in ("final_count_estimate", "near_repeats", "comparable_crime_types")},
    **{name: getattr(csv_load, name) for name in ("csv_to_fact", "load_audit")},
    **{name: getattr(patterns, name) for name in ("trend_breaks", "mocode_patterns", "address_spellings", "emerging_hotspots")},
    **{name: getattr(histories, name) for name in ("clearance_curve", "report_history")},
    **{name: getattr(city_reports, name) for name in (
        "clearance_rates", "clearance_by_category", "family_violence_share", "la_part_mix", "clearance_time_quantiles", "report_delay_stats", "late_reports", "victim_profile",
        "mocode_frequency", "weapon_by_area", "priority_mix", "disposition_mix", "la_grid_density", "top_addresses",
        "approx_distinct_addresses", "approx_top_addresses",
    )},
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="land all feeds and publish the normalized city tables")
    refresh.add_argument("--input-root", required=True)
    refresh.add_argument("--output-root", required=True)
    refresh.add_argument("--austin-csv", help="Austin CSV file(s) instead of the columnar extract")
    refresh.add_argument("--la-csv", help="Los Angeles CSV glob instead of the columnar extract")
    refresh.add_argument("--sd-csv", help="San Diego yearly CSV glob instead of the columnar extract")
    refresh.add_argument(
        "--landing-files",
        type=int,
        default=24,
        help="files per landed Austin and Los Angeles feed; 0 lets adaptive execution size them (large feeds)",
    )

    refresh.add_argument("--files-per-year", type=int, default=4, help="files per landed San Diego source year")
    refresh.add_argument(
        "--csv-option", action="append", default=[], metavar="NAME=VALUE", help="option for reading the CSV files, such as multiLine=true"
    )

    marts = sub.add_parser("marts", help="build dimensions, staging views and facts into a namespace")
    marts.add_argument("--input-root", required=True)
    marts.add_argument("--database", required=True)
    marts.add_argument("--location", required=True)
    marts.add_argument("--limit", type=int, help="test run: cut each staging view to this many rows")

    query = sub.add_parser("query", help="run one report and write it as Parquet")
    query.add_argument("name", choices=sorted(REPORTS))
    query.add_argument("--input-root", required=True)
    query.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = build_session("blotter-" + args.command)
    if args.command == "refresh":
        sources = IncidentSources(spark, args.input_root)
        csv = {AUSTIN.city: args.austin_csv, LOS_ANGELES.city: args.la_csv, SAN_DIEGO.city: args.sd_csv}
        targets = [
            publishing.CityTargets(
                spec.city,
                csv[spec.city] or sources.path(spec.table),
                f"{args.output_root}/landing/{spec.table}",
                f"{args.output_root}/normalized/{spec.table}",
                "csv" if csv[spec.city] else None,
                args.landing_files or None,
                args.files_per_year,
                dict(option.split("=", 1) for option in args.csv_option),
            )
            for spec in (AUSTIN, LOS_ANGELES, SAN_DIEGO)
        ]
        result = publishing.full_refresh(spark, targets)
    elif args.command == "marts":
        result = marts_build.build_marts(
            spark, IncidentSources(spark, args.input_root), args.database, args.location, args.limit
        )
    else:
        REPORTS[args.name](spark, args.input_root).write.mode("overwrite").parquet(args.output)
        return
    for row in result.collect():
        print(json.dumps(row.asDict(), default=str))


if __name__ == "__main__":
    main()
