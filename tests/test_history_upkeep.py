"""Withdrawn files, zone revenue and trip facts, on small files made for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from test_history import write_month, y
from tripyard.plans import history as H
from tripyard.plans import zone_revenue
from tripyard.plans.history_queries import stored_history
from tripyard.plans.trip_facts import FACT_COLUMNS, build_trip_facts
from tripyard.plans.withdrawal import withdraw_month_file
from tripyard.schemas import GREEN
from tripyard.sources import history_store as store

FILES = {"2021-01": [y(), y(vendor="2"), y(vendor="2", tip="3.00"), y(vendor="9")],
         "2021-02": [y(vendor="2", tip="4.00"), y(vendor="2"), y(vendor="3"), y(vendor="5", pax="xx")],
         "2021-03": [y(vendor="2", tip="5.00"), y(vendor="2", tip="5.00"), y(vendor="4"), y(vendor="9", puz="")],
         "2021-04": [y(vendor="2", tip="6.00"), y(), y(vendor="4", tip="7.00")]}


def stored_rows(spark, db):
    return Counter(tuple(r) for r in spark.table(f"{db}.yellow_tripdata").collect())


@pytest.mark.parametrize("stop", [None, "commit", "register"])
def test_withdrawn_file_might_never_have_come(spark, tmp_dir, monkeypatch, stop):
    """February is rejected, so trips of January come back from March and April."""
    db, without = f"hist_withdraw_{stop}".lower(), f"hist_never_{stop}".lower()
    for month, lines in FILES.items():
        write_month(f"{tmp_dir}/all", "yellow", month, lines)
        if month != "2021-01":
            write_month(f"{tmp_dir}/some", "yellow", month, lines)
    write_month(f"{tmp_dir}/all", "green", "2021-01", [])
    H.backfill(spark, f"{tmp_dir}/all", months=list(FILES), history_db=db)
    H.backfill(spark, f"{tmp_dir}/some", months=list(FILES), history_db=without)
    before = stored_rows(spark, db)

    def stopping(*args):
        if stop == "register" or args[1].endswith(store.COMMIT):
            raise InterruptedError
        return write(*args)

    write = store.write_text
    if stop:
        with monkeypatch.context() as m, pytest.raises(InterruptedError):
            m.setattr(store, "register" if stop == "register" else "write_text", stopping)
            withdraw_month_file(spark, f"{tmp_dir}/all", "yellow", "2021-01", db)
        assert stored_rows(spark, db) == before
    report = {r.filename[-11:-4]: (r.rows_before, r.rows_after)
              for r in withdraw_month_file(spark, f"{tmp_dir}/all", "yellow", "2021-01", db).collect()}
    if stop != "register":  # else the withdrawal was completed before the count
        assert report == {"2021-01": (4, 0), "2021-03": (2, 4), "2021-04": (0, 1)}
    assert stored_rows(spark, db) == stored_rows(spark, without)
    for month in ("2021-01", "2021-02", "2020-12"):
        unchanged = withdraw_month_file(spark, f"{tmp_dir}/all", "yellow", month, db).collect()
        assert all(r.rows_before == r.rows_after > 0 for r in unchanged) and len(unchanged) == 2
    again = H.backfill(spark, f"{tmp_dir}/all", ["yellow"], list(FILES), history_db=db).collect()
    assert [r.status for r in again] == ["withdrawn", "rejected", "loaded", "loaded"]
    assert stored_rows(spark, db) == stored_rows(spark, without)


def revenue_of(spark, db):
    """The same summary of the whole history, in plain Python."""
    groups = {}
    for r in spark.table(f"{db}.yellow_tripdata").collect():
        at = r.tpep_pickup_datetime
        groups.setdefault(("yellow", at and at.strftime("%Y-%m"), r.PULocationID), []).append(r)
    return {key: (len(rows), sum(r.total_amount for r in rows), sum(r.tip_amount for r in rows), max(r.filename for r in rows))
            for key, rows in groups.items()}


def test_zone_revenue_follows_every_load(spark, tmp_dir, monkeypatch):
    db, taken = "hist_revenue", []
    take = zone_revenue._take_files

    def watched(spark, service, table, loads, by_file):
        taken.extend(name[-11:-4] for name in loads)
        take(spark, service, table, loads, by_file)
        if len(taken) == 2:
            raise InterruptedError

    monkeypatch.setattr(zone_revenue, "_take_files", watched)
    for month, lines in FILES.items():
        write_month(tmp_dir, "yellow", month, [*lines, y(vendor=month, pu="2020-12-31 23:59:59")])
        H.backfill(spark, tmp_dir, ["yellow"], [month], db)
        try:
            zone_revenue.update_zone_revenue(spark, db)
        except InterruptedError:
            zone_revenue.update_zone_revenue(spark, db)
        for _ in range(2):
            found = {(r.service, r.pickup_month, r.PULocationID): (r.trips, r.total_amount, r.tip_amount, r.last_filename)
                     for r in zone_revenue.update_zone_revenue(spark, db).collect()}
            assert {k: (v[0], pytest.approx(v[1]), pytest.approx(v[2]), v[3]) for k, v in revenue_of(spark, db).items()} == found
    assert taken == ["2021-01", "2021-03", "2021-04"]
    withdraw_month_file(spark, tmp_dir, "yellow", "2021-01", db)
    found = {(r.service, r.pickup_month, r.PULocationID): r.trips for r in zone_revenue.update_zone_revenue(spark, db).collect()}
    assert found == {k: v[0] for k, v in revenue_of(spark, db).items()}


def test_trip_facts(spark, tmp_dir):
    """Zone 142 is listed twice, zone 43 not at all."""
    green = dict.fromkeys(GREEN.names, "") | {"VendorID": "2", GREEN.pickup: "2021-01-01 00:00:00", "trip_type": "1", "PULocationID": "7"}
    write_month(tmp_dir, "yellow", "2021-01", [y(), y()])
    write_month(tmp_dir, "green", "2021-01", [",".join(green.values())])
    H.backfill(spark, tmp_dir, months=["2021-01"], history_db="hist_facts")
    zones = spark.createDataFrame([(142, "B", None, None), (142, "A", "Pier", None), (142, None, "Acre", None), (7, None, "Mill", None)],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    for _ in range(2):
        facts = build_trip_facts(stored_history(spark, "hist_facts"), zones, "hist_facts.trip_facts")
        assert tuple(facts.columns) == FACT_COLUMNS
        rows = sorted((r.service, r.pickup_datetime, r.pickup_zone, r.pickup_borough, r.dropoff_zone, r.trip_type, r.tip_amount)
                      for r in facts.collect())
        assert rows == [("green", datetime(2021, 1, 1), "Mill", None, None, 1, None)] + [
            ("yellow", datetime(2021, 1, 5, 10), "Acre", "A", None, None, 1.0)] * 2
