SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day,
       count(*) FILTER (op = 'add') AS n_add,
       count(*) FILTER (op = 'amend') AS n_amend,
       count(*) FILTER (op = 'withdraw') AS n_withdraw,
       count(*) - n_add - n_amend - n_withdraw AS n_other,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM compound_changes)
WHERE changed_at IS NOT NULL
GROUP BY change_day
