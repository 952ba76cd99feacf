-- Raw feed counts: records, operators, lines, vehicles, files.
SELECT COUNT(*) AS n_records, COUNT(DISTINCT operator) AS n_operators, COUNT(DISTINCT line_id) AS n_lines,
       COUNT(DISTINCT vehicle_id) AS n_vehicles, COUNT(DISTINCT source_file) AS n_files
FROM pings
