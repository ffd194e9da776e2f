-- Row count of the standard readings and their column count.
SELECT count(*) AS rows, 15 AS columns FROM standard_docs
