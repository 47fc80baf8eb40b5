"""DuckDB SQL stating the report queries over the source and fleet tables they read."""


GPS_JUMP_RATE_BY_VEHICLE_SQL = """
SELECT vehicle_id, COUNT(*) AS pings,
       COUNT(*) FILTER (WHERE calc_speed_kmph > 200 OR isnan(calc_speed_kmph)) AS jumps,
       (COUNT(*) FILTER (WHERE calc_speed_kmph > 200 OR isnan(calc_speed_kmph)))::DOUBLE / COUNT(*) AS jump_rate,
       ROUND(COALESCE(SUM(raw_dist_km) FILTER (WHERE calc_speed_kmph > 200 OR isnan(calc_speed_kmph)), 0), 3)
           AS suppressed_km
FROM metrics GROUP BY vehicle_id"""

DEVICE_HEALTH_REPORT_SQL = """
SELECT vehicle_id, COUNT(*) AS raw_pings,
       COUNT(*) FILTER (WHERE event_timestamp IS NULL) AS null_timestamp,
       COUNT(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_position,
       COUNT(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_position,
       COUNT(*) FILTER (WHERE speed_kmph < 0) AS negative_speed,
       COUNT(*) FILTER (WHERE speed_kmph IS NULL) AS null_speed,
       COUNT(*) FILTER (WHERE ignition_status IS NULL) AS null_ignition,
       COUNT(*) FILTER (WHERE ignition_status IS NOT NULL AND ignition_status NOT IN ('ON', 'OFF'))
           AS odd_ignition,
       MIN(battery_level) AS min_battery, MAX(gps_accuracy) AS max_gps_accuracy
FROM telemetry_events WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id"""

LATE_ARRIVING_PINGS_SQL = """
SELECT CAST(strftime(event_timestamp, '%Y%m%d') AS INTEGER) AS date_id, COUNT(*) AS pings,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) > 600 * 1000000)
           AS late_pings,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(event_timestamp AS DATE))
           AS next_day_pings,
       CAST(trunc(MAX(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1000000.0) AS BIGINT)
           AS max_lag_secs
FROM telemetry_events WHERE event_timestamp IS NOT NULL GROUP BY ALL"""

SPEED_HISTOGRAM_BY_TYPE_SQL = """
WITH types AS (SELECT DISTINCT vehicle_id, vehicle_type FROM vehicles
          WHERE vehicle_id IS NOT NULL AND vehicle_type IS NOT NULL)
SELECT t.vehicle_type, CAST(floor(c.speed_kmph / 10) * 10 AS BIGINT) AS speed_bin, COUNT(*) AS pings
FROM clean c JOIN types t ON c.vehicle_id = t.vehicle_id GROUP BY ALL"""

CUSTOMER_DAILY_SUMMARY_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, vehicle_id FROM dim_vehicle WHERE customer_id IS NOT NULL)
SELECT p.customer_id, f.date_id, COUNT(*) AS vehicles,
       ROUND(SUM(f.total_distance_km), 3) AS total_distance_km,
       ROUND(SUM(f.running_hours), 3) AS running_hours, ROUND(SUM(f.idle_hours), 3) AS idle_hours,
       CAST(SUM(f.anomaly_count) AS BIGINT) AS anomaly_count
FROM fact_daily_vehicle_summary f JOIN pairs p ON f.vehicle_id = p.vehicle_id GROUP BY ALL"""

DRIVER_ANOMALY_SCORECARD_SQL = """
WITH s AS (
    SELECT driver_id,
           COUNT(*) FILTER (WHERE anomaly_type = 'OVERSPEEDING') AS overspeeding,
           COUNT(*) FILTER (WHERE anomaly_type = 'GPS_JUMP') AS gps_jumps,
           COUNT(*) FILTER (WHERE anomaly_type = 'EXCESSIVE_IDLING') AS excessive_idling,
           COUNT(*) AS total_anomalies,
           COUNT(*) FILTER (WHERE severity = 'HIGH') AS high_severity,
           COUNT(DISTINCT vehicle_id) AS vehicles
    FROM fact_anomaly_events WHERE driver_id IS NOT NULL GROUP BY driver_id
)
SELECT * FROM s"""

ANOMALY_HOUR_WEEKDAY_MATRIX_SQL = """
WITH s AS (SELECT anomaly_type, day_of_week, hour_of_day, COUNT(*) AS anomalies,
             COUNT(DISTINCT vehicle_id) AS vehicles
      FROM fact_anomaly_events GROUP BY ALL)
SELECT * FROM s"""

VEHICLE_TYPE_OVERSPEED_RATE_SQL = """
WITH types AS (SELECT DISTINCT v.vehicle_id, v.vehicle_type, l.threshold
          FROM dim_vehicle v JOIN limits l ON v.vehicle_type = l.vehicle_type)
SELECT t.vehicle_type, COUNT(DISTINCT c.vehicle_id) AS vehicles, COUNT(*) AS pings,
       COUNT(*) FILTER (WHERE c.speed_kmph > t.threshold) AS overspeed_pings,
       (COUNT(*) FILTER (WHERE c.speed_kmph > t.threshold))::DOUBLE / COUNT(*) AS overspeed_rate
FROM clean c JOIN types t ON c.vehicle_id = t.vehicle_id GROUP BY t.vehicle_type"""

ANOMALY_SEVERITY_DAILY_SQL = """
WITH s AS (SELECT date_id, anomaly_type, severity, COUNT(*) AS anomalies,
             COUNT(DISTINCT vehicle_id) AS vehicles,
             CAST(SUM(duration_secs) AS BIGINT) AS total_duration_secs
      FROM fact_anomaly_events GROUP BY ALL)
SELECT * FROM s"""

TOP_OVERSPEEDING_VEHICLES_SQL = """
WITH c AS (SELECT date_id, vehicle_id, COUNT(*) AS overspeed_count,
             COUNT(*) FILTER (WHERE severity = 'HIGH') AS high_count
      FROM fact_anomaly_events WHERE anomaly_type = 'OVERSPEEDING' GROUP BY ALL),
r AS (SELECT date_id, CAST(ROW_NUMBER() OVER (PARTITION BY date_id
             ORDER BY overspeed_count DESC, vehicle_id) AS INTEGER) AS rank,
             vehicle_id, overspeed_count, high_count FROM c)
SELECT * FROM r WHERE rank <= 10"""

IDLE_HOTSPOTS_SQL = """
WITH s AS (SELECT CAST(floor(lat * 100) AS BIGINT) AS lat_cell, CAST(floor(long * 100) AS BIGINT) AS lon_cell,
             COUNT(*) AS episodes, CAST(SUM(duration_secs) AS BIGINT) AS total_idle_secs,
             COUNT(DISTINCT vehicle_id) AS vehicles
      FROM idling GROUP BY ALL)
SELECT * FROM s"""

CUSTOMER_OVERSPEED_RATE_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, vehicle_id FROM dim_vehicle WHERE customer_id IS NOT NULL),
d AS (SELECT p.customer_id, ROUND(SUM(f.total_distance_km), 3) AS distance_km
      FROM fact_daily_vehicle_summary f JOIN pairs p ON f.vehicle_id = p.vehicle_id GROUP BY ALL),
e AS (SELECT p.customer_id, COUNT(*) AS n
      FROM fact_anomaly_events a JOIN pairs p ON a.vehicle_id = p.vehicle_id
      WHERE a.anomaly_type = 'OVERSPEEDING' GROUP BY ALL)
SELECT d.customer_id, d.distance_km, CAST(COALESCE(e.n, 0) AS BIGINT) AS overspeed_events,
       CASE WHEN d.distance_km = 0 THEN NULL ELSE COALESCE(e.n, 0) * 1000.0 / d.distance_km END
           AS events_per_1000_km
FROM d LEFT JOIN e ON d.customer_id = e.customer_id"""

ANOMALIES_PER_TRIP_SQL = """
WITH s AS (SELECT trip_id,
             COUNT(*) FILTER (WHERE anomaly_type = 'OVERSPEEDING') AS overspeeding,
             COUNT(*) FILTER (WHERE anomaly_type = 'GPS_JUMP') AS gps_jumps,
             COUNT(*) FILTER (WHERE anomaly_type = 'EXCESSIVE_IDLING') AS excessive_idling,
             MIN(start_time) AS first_anomaly_at, COUNT(DISTINCT vehicle_id) AS vehicles
      FROM fact_anomaly_events WHERE trip_id IS NOT NULL GROUP BY trip_id)
SELECT * FROM s"""

ORPHAN_VEHICLE_PINGS_SQL = """
SELECT vehicle_id, COUNT(*) AS pings, MIN(event_timestamp) AS first_seen, MAX(event_timestamp) AS last_seen
FROM telemetry_events
WHERE vehicle_id IS NOT NULL
  AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id"""

DRIVER_VEHICLE_MISMATCH_SQL = """
WITH pairs AS (SELECT vehicle_id, driver_id, COUNT(*) AS pings, MIN(event_timestamp) AS first_seen,
                 MAX(event_timestamp) AS last_seen
          FROM clean WHERE driver_id IS NOT NULL GROUP BY ALL)
SELECT p.vehicle_id, p.driver_id, p.pings, p.first_seen, p.last_seen,
       p.driver_id IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) AS known_driver
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driver_id = p.driver_id AND d.vehicle_id = p.vehicle_id)"""

TRIP_SCHEDULE_ADHERENCE_SQL = """
WITH s AS (SELECT trip_id, vehicle_id, status,
             CAST(date_diff('second', planned_start, actual_start) AS BIGINT) AS start_delay_secs,
             CAST(date_diff('second', planned_end, actual_end) AS BIGINT) AS end_delay_secs,
             CAST(date_diff('second', planned_start, planned_end) AS BIGINT) AS planned_duration_secs,
             CAST(date_diff('second', actual_start, actual_end) AS BIGINT) AS actual_duration_secs
      FROM fact_trip_summary WHERE planned_start IS NOT NULL)
SELECT * FROM s"""

PLANNED_TRIPS_WITHOUT_TELEMETRY_SQL = """
WITH s AS (SELECT * FROM clean_trips t
      WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.trip_id = t.trip_id))
SELECT * FROM s"""

UNPLANNED_TRIP_TELEMETRY_SQL = """
WITH s AS (SELECT b.trip_id, b.vehicle_id, b.driver_id, b.actual_start, b.actual_end, b.actual_distance_km,
             (SELECT COUNT(*) FROM clean c WHERE c.trip_id = b.trip_id) AS pings
      FROM trip_measures b WHERE b.trip_id NOT IN (SELECT trip_id FROM clean_trips))
SELECT * FROM s"""

TRIP_DETOUR_RATIO_SQL = """
WITH t AS (SELECT trip_id,
             FIRST(latitude ORDER BY event_timestamp, event_id NULLS FIRST) AS a_lat,
             FIRST(longitude ORDER BY event_timestamp, event_id NULLS FIRST) AS a_lon,
             LAST(latitude ORDER BY event_timestamp, event_id NULLS FIRST) AS b_lat,
             LAST(longitude ORDER BY event_timestamp, event_id NULLS FIRST) AS b_lon,
             SUM(COALESCE(dist_to_prev_km, 0)) AS driven_km
      FROM metrics WHERE trip_id IS NOT NULL GROUP BY trip_id),
s AS (SELECT trip_id,
             2.0 * 6371.0 * ASIN(SQRT(
                POWER(SIN((RADIANS(b_lat) - RADIANS(a_lat)) / 2.0), 2)
                + COS(RADIANS(a_lat)) * COS(RADIANS(b_lat))
                  * POWER(SIN((RADIANS(b_lon) - RADIANS(a_lon)) / 2.0), 2))) AS straight_km,
             driven_km FROM t)
SELECT trip_id, straight_km, driven_km,
       CASE WHEN straight_km = 0 THEN NULL ELSE driven_km / straight_km END AS detour_ratio
FROM s"""

DRIVER_TRIP_TOTALS_SQL = """
WITH s AS (SELECT driver_id, COUNT(*) AS trips, COUNT(DISTINCT vehicle_id) AS vehicles,
             ROUND(SUM(actual_distance_km), 3) AS total_distance_km,
             ROUND(SUM(idle_time_mins), 2) AS total_idle_mins, MAX(max_speed) AS max_speed
      FROM trip_measures WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT * FROM s"""

DRIVER_DAILY_HOURS_SQL = """
SELECT CAST(strftime(event_timestamp, '%Y%m%d') AS INTEGER) AS date_id, driver_id,
       ROUND(CAST(SUM(CASE WHEN ignition_status = 'ON' THEN COALESCE(time_to_prev_secs, 0) ELSE 0 END)
             AS DOUBLE) / 3600.0, 3) AS running_hours,
       ROUND(SUM(COALESCE(dist_to_prev_km, 0)), 3) AS distance_km,
       COUNT(DISTINCT vehicle_id) AS vehicles
FROM metrics WHERE driver_id IS NOT NULL GROUP BY ALL"""

FLEET_UTILIZATION_DAILY_SQL = """
WITH s AS (SELECT date_id, COUNT(*) AS active_vehicles,
             ROUND(SUM(total_distance_km), 3) AS total_distance_km,
             ROUND(SUM(running_hours), 3) AS total_running_hours,
             ROUND(SUM(idle_hours), 3) AS total_idle_hours,
             CASE WHEN SUM(running_hours) = 0 THEN NULL ELSE SUM(idle_hours) / SUM(running_hours) END
                 AS idle_share,
             COUNT(*) FILTER (WHERE anomaly_count > 0) AS vehicles_with_anomalies
      FROM fact_daily_vehicle_summary GROUP BY date_id)
SELECT * FROM s"""

VEHICLE_WEEKLY_SUMMARY_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start, vehicle_id,
             COUNT(DISTINCT CAST(event_timestamp AS DATE)) AS days_active,
             ROUND(SUM(COALESCE(dist_to_prev_km, 0)), 3) AS total_distance_km,
             ROUND(CAST(SUM(CASE WHEN ignition_status = 'ON' THEN COALESCE(time_to_prev_secs, 0) ELSE 0 END)
                   AS DOUBLE) / 3600.0, 3) AS running_hours,
             ROUND(CAST(SUM(CASE WHEN ignition_status = 'ON' AND speed_kmph = 0
                   THEN COALESCE(time_to_prev_secs, 0) ELSE 0 END) AS DOUBLE) / 3600.0, 3) AS idle_hours,
             COUNT(DISTINCT trip_id) AS trips
      FROM metrics GROUP BY ALL),
a AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, vehicle_id, COUNT(*) AS n
      FROM fact_anomaly_events GROUP BY ALL)
SELECT w.week_start, w.vehicle_id, w.days_active, w.total_distance_km, w.running_hours, w.idle_hours,
       w.trips, CAST(COALESCE(a.n, 0) AS BIGINT) AS anomalies
FROM w LEFT JOIN a ON w.week_start = a.week_start AND w.vehicle_id = a.vehicle_id"""

VEHICLE_CUMULATIVE_DISTANCE_SQL = """
WITH s AS (SELECT vehicle_id, date_id, total_distance_km AS day_distance_km,
             ROUND(SUM(total_distance_km) OVER w, 3) AS cumulative_km,
             COUNT(*) OVER w AS days_so_far
      FROM fact_daily_vehicle_summary
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM s"""

VEHICLE_LAST_KNOWN_POSITION_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vehicle_id
             ORDER BY event_timestamp DESC, event_id DESC NULLS LAST) AS rn FROM clean)
SELECT vehicle_id, event_id, event_timestamp, latitude, longitude, speed_kmph, ignition_status,
       driver_id, trip_id
FROM r WHERE rn = 1"""

MASTER_REJECT_COUNTS_SQL = """
SELECT 'vehicles' AS source, COUNT(*) AS raw_records,
       COUNT(*) FILTER (WHERE vehicle_id IS NOT NULL AND vehicle_type IS NOT NULL) AS clean_records,
       COUNT(*) FILTER (WHERE vehicle_id IS NULL OR vehicle_type IS NULL) AS rejected_records
FROM vehicles
UNION ALL
SELECT 'drivers', COUNT(*), COUNT(driver_id), COUNT(*) - COUNT(driver_id) FROM drivers
UNION ALL
SELECT 'customers', COUNT(*), COUNT(customer_id), COUNT(*) - COUNT(customer_id) FROM customers
UNION ALL
SELECT 'trips', COUNT(*),
       COUNT(*) FILTER (WHERE trip_id IS NOT NULL AND vehicle_id IS NOT NULL),
       COUNT(*) FILTER (WHERE trip_id IS NULL OR vehicle_id IS NULL)
FROM trips"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH valid AS (
    SELECT event_id, vehicle_id, driver_id, trip_id, event_timestamp, latitude, longitude,
           speed_kmph, heading, gps_accuracy, ignition_status, battery_level
    FROM telemetry_events
    WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL AND speed_kmph >= 0
      AND vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
)
SELECT event_id, COUNT(*) AS valid_rows, COUNT(DISTINCT event_timestamp) AS distinct_timestamps,
       MIN(event_timestamp) AS kept_timestamp, MAX(event_timestamp) AS last_timestamp,
       COUNT(DISTINCT (vehicle_id, driver_id, trip_id, event_timestamp, latitude, longitude, speed_kmph,
                       heading, gps_accuracy, ignition_status, battery_level)) = 1 AS identical
FROM valid GROUP BY event_id HAVING COUNT(*) >= 2"""


CUSTOMER_WEEKLY_SUMMARY_SQL = """
SELECT p.customer_id, v.week_start, COUNT(*) AS active_vehicles, CAST(SUM(v.days_active) AS BIGINT) AS vehicle_days,
       ROUND(SUM(v.total_distance_km), 3) AS total_distance_km, ROUND(SUM(v.running_hours), 3) AS running_hours,
       ROUND(SUM(v.idle_hours), 3) AS idle_hours, CAST(SUM(v.trips) AS BIGINT) AS trips,
       CAST(SUM(v.anomalies) AS BIGINT) AS anomalies
FROM (""" + VEHICLE_WEEKLY_SUMMARY_SQL + """) v
JOIN (SELECT DISTINCT customer_id, vehicle_id FROM dim_vehicle
      WHERE customer_id IS NOT NULL) p ON v.vehicle_id = p.vehicle_id
GROUP BY p.customer_id, v.week_start"""
