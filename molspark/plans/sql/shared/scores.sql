-- Every usable query with every usable compound.
SELECT *, printf('%.4f', common / greatest(either, 1))::DOUBLE AS score
FROM (
    SELECT q.* EXCLUDE (vector), c.* EXCLUDE (vector),
           bit_count(q.vector) AS query_size, bit_count(c.vector) AS compound_size,
           bit_count(q.vector & c.vector) AS common, bit_count(q.vector | c.vector) AS either
    FROM $usable_queries q, $usable_compounds c
)
