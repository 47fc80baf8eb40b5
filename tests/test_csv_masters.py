"""CSV masters are read by header name."""

from __future__ import annotations

from fleetline.schemas import DRIVERS_SCHEMA
from fleetline.sources.tables import read_master, source_path


def test_extra_missing_and_reordered_columns(spark, tmp_path):
    """The driver is made up."""
    path = tmp_path / "drivers.csv"
    path.write_text(
        "phone,notes,driver_id,joining_date,driver_name\n"
        '+999000000001,"a ""quoted"" note, with comma",D1,2024-02-03,"Doe, Jo"\n'
        ',,D2,,"two\nlines"\n'
    )
    assert source_path(spark, str(tmp_path), "drivers") == str(path)
    assert source_path(spark, f"file://{tmp_path}", "drivers") == f"file://{path}"
    assert source_path(spark, str(tmp_path), "trips").endswith("trips.parquet")
    one, two = read_master(spark, str(path), DRIVERS_SCHEMA).orderBy("driver_id").collect()
    assert (one.driver_id, one.driver_name, one.phone, str(one.joining_date)) == ("D1", "Doe, Jo", "+999000000001", "2024-02-03")
    assert one.license_number is None and one.vehicle_id is None
    assert (two.driver_name, two.phone) == ("two\nlines", None)
