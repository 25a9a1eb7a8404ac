"""Tests for rolling up an asset's rows into one record, using synthetic reports."""

from datetime import datetime

from gridwear.operators import assets
from gridwear.sources.scratch import materialize

_COLUMNS = (
    "row_no long, asset_id string, asset_type string, brand string, city string, "
    "latitude double, installed_at timestamp_ntz, started_at timestamp_ntz"
)


def test_rollup_resolves_conflicting_column_values_in_one_scan(frame, capsys):
    days = [datetime(2024, 1, day) for day in range(1, 9)]
    reports = [
        (1, "a", "Hat", None, None, None, days[1], days[5]),
        (2, "a", "Trafo", "y", "Old", 38.0, days[1], days[2]),
        (3, "a", "Hat", None, None, 37.0, days[0], days[3]),
        (4, "a", "Trafo", "x", "New", 39.0, days[1], days[7]),
        (5, "a", "Trafo", None, "New", None, days[1], days[4]),
    ]
    register = frame(_COLUMNS, [(1, "a", None, None, None, None, days[1], None)]).drop(
        "started_at"
    )
    rollup = assets.roll_up_assets(materialize(frame(_COLUMNS, reports)), register)
    rollup.explain()
    plan = capsys.readouterr().out
    assert sorted(rollup.drop("brand", "city", "latitude").collect()) == [
        ("faults", "a", "Trafo", days[0], 5, days[2], days[7]),
        ("register", "a", None, days[1], 0, None, None),
    ]
    resolved = rollup.orderBy("origin").select("brand", "city", "latitude").collect()
    assert resolved == [("x", "Old", 38.0), (None, None, None)]
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
