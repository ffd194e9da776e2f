-- Fetch time of every provider reply truncated to the whole second.
SELECT response_id, date_trunc('second', fetched_at) AS created_at FROM api_responses
