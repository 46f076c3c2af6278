"""Plan shape: no Python UDF, no Cartesian product or nested-loop join, no unpartitioned window."""

from __future__ import annotations

import pytest

from navette import jobs

# Jobs whose plan can be inspected without writing anything.
PLANNED = [
    "scan_source_tables", "line_co2", "line_drivers", "line_vehicles", "line_delay_stats",
    "line_trips", "stop_links", "stop_schedules", "line_stops", "normalize_geojson",
    "impute_units", "sensor_readings", "build_lines", "build_districts", "build_sensors",
    "flatten_line_trips", "flatten_sensor_readings", "summary_rollup", "network_delay",
    "summary_consistency", "sensor_daily_means", "reading_quantiles_approx",
    "geo_near_sensors", "geo_near_districts", "geo_within_districts",
    *[f"rel_{n}" for n in (
        "line_delay", "daily_passengers", "incident_rate", "vehicle_co2", "noisiest_districts",
        "late_without_incident", "punctuality", "district_stops", "delay_vs_co2",
        "line_temperature", "driver_delay", "electric_share", "pollution_level", "ridership_class")],
    *[f"doc_{n}" for n in (
        "line_delay", "daily_passengers", "incident_rate", "vehicle_co2", "noisiest_districts",
        "late_without_incident", "punctuality", "district_stops", "delay_vs_co2",
        "line_temperature", "driver_delay", "electric_share", "pollution_level", "ridership_class")],
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_slow_path(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name}: {marker}"
    assert "Window [" not in plan or "Exchange SinglePartition" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = jobs.rel_electric_share(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,Bus)" in plan
    assert "ReadSchema: struct<id_ligne:bigint,nom_ligne:string,type:string>" in plan


def test_documents_built_for_a_question_read_only_what_it_needs(spark, sf0001):
    def scans(name):
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        return " ".join(line for line in plan.splitlines() if "ReadSchema: " in line)

    assert "description" not in scans("doc_line_delay") + scans("doc_late_without_incident")
    assert scans("doc_line_delay").count("ReadSchema") == 2
    assert "horodatage" not in scans("doc_pollution_level") and "unite" not in scans("doc_pollution_level")
    assert "geojson" not in scans("doc_daily_passengers")
