-- Distinct log positions per validation outcome, all four outcomes present.
SELECT r.reason, count(p.reason) AS messages
FROM (VALUES ('accepted'), ('malformed'), ('missing_key'), ('bad_type')) r(reason)
LEFT JOIN (SELECT DISTINCT topic, partition, "offset", reason FROM msg_classified) p ON p.reason = r.reason
GROUP BY r.reason
