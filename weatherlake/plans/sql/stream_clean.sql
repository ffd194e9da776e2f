-- Standard-shape rows for every distinct accepted position of the observation topic.
SELECT * FROM stream_clean_rows
