-- The box spanned by each line's located stops.
WITH located AS (
    SELECT COALESCE(line_id, 0) AS line_id, stop_id,
           arg_min(struct_pack(lon := lon, lat := lat),
                   struct_pack(a := ts IS NULL, b := ts, c := vehicle_id IS NULL, d := vehicle_id,
                               e := lon IS NULL, f := lon, g := lat IS NULL, h := lat)) AS pos
    FROM pings
    WHERE at_stop = 1 AND stop_id IS NOT NULL
    GROUP BY COALESCE(line_id, 0), stop_id
)
SELECT line_id, COUNT(*) AS n_stops, MIN(pos.lon) AS min_lon, MAX(pos.lon) AS max_lon,
       MIN(pos.lat) AS min_lat, MAX(pos.lat) AS max_lat
FROM located GROUP BY line_id
