-- Run-date and report-date labels of every export date.
SELECT DISTINCT snapshot_date, strftime(snapshot_date, '%Y%m%d') AS run_label, strftime(snapshot_date, '%d/%m/%y') AS report_label
FROM landing_lines
