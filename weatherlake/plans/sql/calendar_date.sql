-- Calendar date of every stored reading.
SELECT _id, CAST(created_at AS DATE) AS date FROM parsed_docs
