-- Each line's stops located from the earliest at-stop report (uncleaned input).
WITH located AS (
    SELECT COALESCE(line_id, 0) AS line_id, stop_id,
           arg_min(struct_pack(lon := lon, lat := lat),
                   struct_pack(a := ts IS NULL, b := ts, c := vehicle_id IS NULL, d := vehicle_id,
                               e := lon IS NULL, f := lon, g := lat IS NULL, h := lat)) AS pos
    FROM pings
    WHERE at_stop = 1 AND stop_id IS NOT NULL
    GROUP BY COALESCE(line_id, 0), stop_id
)
SELECT line_id, stop_id, pos.lon AS lon, pos.lat AS lat FROM located
