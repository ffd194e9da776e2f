-- Month, day of month and hour of every stored reading.
SELECT _id, created_at, month(created_at)::INTEGER AS month, day(created_at)::INTEGER AS day, hour(created_at)::INTEGER AS hour FROM parsed_docs
