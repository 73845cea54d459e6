SELECT delivery_id, min(l.received_at) AS first_received, count(status) AS n_lines,
       count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status <> 'ok') AS n_rejected
FROM (SELECT DISTINCT * FROM delivery_lines) l LEFT JOIN $parsed_lines USING (delivery_id, line_no)
GROUP BY delivery_id
