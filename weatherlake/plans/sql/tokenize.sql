-- One row per space-separated token of every message text.
SELECT partition, "offset", generate_subscripts(string_split(text, ' '), 1)::INTEGER AS pos, unnest(string_split(text, ' ')) AS word
FROM msg_text WHERE text IS NOT NULL
