"""DuckDB SQL stating the stop-episode and shift-session queries.

Plain unsliced windows per vehicle or driver give the same result as the
time-sliced Spark plans.
"""

TRIP_STOP_EPISODES_SQL = """
WITH p AS (SELECT *, COALESCE(ignition_status = 'OFF' AND speed_kmph = 0, FALSE) AND trip_id IS NOT NULL
                    AS in_stop
      FROM metrics),
l AS (SELECT *, LAG(in_stop) OVER w AS p_in, LAG(trip_id) OVER w AS p_trip FROM p
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_timestamp, event_id NULLS FIRST)),
n AS (SELECT *, SUM(CASE WHEN in_stop AND NOT (COALESCE(p_in, FALSE) AND p_trip IS NOT DISTINCT FROM trip_id)
                         THEN 1 ELSE 0 END)
                    OVER (PARTITION BY vehicle_id ORDER BY event_timestamp, event_id NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_num
      FROM l)
SELECT vehicle_id, trip_id, CAST(episode_num AS BIGINT) AS episode_num,
       MIN(event_timestamp) AS start_time, MAX(event_timestamp) AS end_time,
       CAST(DATE_DIFF('second', MIN(event_timestamp), MAX(event_timestamp)) AS BIGINT) AS duration_secs,
       COUNT(*) AS stopped_pings,
       FIRST(driver_id ORDER BY event_timestamp, event_id NULLS FIRST) AS driver_id,
       FIRST(latitude ORDER BY event_timestamp, event_id NULLS FIRST) AS latitude,
       FIRST(longitude ORDER BY event_timestamp, event_id NULLS FIRST) AS longitude
FROM n WHERE in_stop GROUP BY vehicle_id, trip_id, episode_num"""

DRIVER_SHIFT_SESSIONS_SQL = """
WITH r AS (SELECT driver_id, vehicle_id, event_id, event_timestamp, dist_to_prev_km FROM metrics
      WHERE ignition_status = 'ON' AND driver_id IS NOT NULL),
l AS (SELECT *, LAG(event_timestamp) OVER (PARTITION BY driver_id
                    ORDER BY event_timestamp, event_id NULLS FIRST, vehicle_id) AS prev_ts
      FROM r),
o AS (SELECT *, prev_ts IS NULL OR DATE_DIFF('second', prev_ts, event_timestamp) > 1800 AS opens FROM l),
n AS (SELECT *, SUM(CASE WHEN opens THEN 1 ELSE 0 END)
                    OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id NULLS FIRST, vehicle_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_num
      FROM o)
SELECT driver_id, CAST(session_num AS BIGINT) AS session_num,
       MIN(event_timestamp) AS start_time, MAX(event_timestamp) AS end_time,
       CAST(DATE_DIFF('second', MIN(event_timestamp), MAX(event_timestamp)) AS BIGINT) AS duration_secs,
       COUNT(*) AS running_pings, COUNT(DISTINCT vehicle_id) AS vehicles,
       ROUND(SUM(CASE WHEN opens THEN 0.0 ELSE COALESCE(dist_to_prev_km, 0) END), 3) AS distance_km
FROM n GROUP BY driver_id, session_num"""
