SELECT *, count(*) OVER (PARTITION BY id) AS n_changes
FROM (SELECT DISTINCT * FROM compound_changes)
WHERE id <> '' AND changed_at IS NOT NULL AND op IN ('add', 'amend', 'withdraw')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
