-- Documents that each export holds, adds and lacks compared with all earlier ones.
WITH held AS (
    SELECT DISTINCT snapshot_date, _id FROM landing_typed WHERE _id IS NOT NULL
),
days AS (
    SELECT snapshot_date,
        count(*) FILTER (NOT (json_valid(line) AND coalesce(json_type(CASE WHEN json_valid(line) THEN line END) IN ('OBJECT', 'ARRAY'), false))) AS unreadable_lines
    FROM landing_lines GROUP BY snapshot_date
)
SELECT snapshot_date,
    (SELECT count(*) FROM held h WHERE h.snapshot_date = d.snapshot_date) AS documents,
    (SELECT count(*) FROM (SELECT _id FROM held h WHERE h.snapshot_date = d.snapshot_date
        EXCEPT SELECT _id FROM held h WHERE h.snapshot_date < d.snapshot_date)) AS added,
    (SELECT count(*) FROM (SELECT _id FROM held h WHERE h.snapshot_date < d.snapshot_date
        EXCEPT SELECT _id FROM held h WHERE h.snapshot_date = d.snapshot_date)) AS lost,
    unreadable_lines
FROM days d
