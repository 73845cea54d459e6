WITH RECURSIVE links AS MATERIALIZED $analog_links, reached(db_index, member) AS (
    SELECT db_index, db_index FROM $usable_compounds
    UNION
    SELECT db_index, b FROM reached JOIN links ON member = a
)
SELECT db_index, min(member) AS family_key, count(*) AS family_size FROM reached GROUP BY db_index
