-- Count of every space-separated token over all message texts.
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM msg_text WHERE text IS NOT NULL AND topic = 'weather.current')
GROUP BY word
