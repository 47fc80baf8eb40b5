"""fleetline: fleet telemetry analytics on Spark DataFrames.

Raw GPS pings and the vehicle, driver, customer and trip masters go in; a
cleaned, deduplicated ping table, per-ping motion metrics, three anomaly
detectors, a star schema of four dimensions and three facts, a data-quality
log and a set of operational reports come out.  Every step is a lazy
``DataFrame -> DataFrame`` transform built from Spark's own functions, so the
same code runs on a laptop session or a large cluster.
"""

from fleetline.config import FleetConfig, DEFAULT_CONFIG

__all__ = ["FleetConfig", "DEFAULT_CONFIG"]
