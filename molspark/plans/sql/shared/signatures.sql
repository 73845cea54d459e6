-- The signature of each fingerprint in use, as a BIT value.
SELECT fingerprints,
       string_agg(if(array_inner_product(flags, signs) > 0, '1', '0'), '' ORDER BY xor(j, 7))::BIT
           AS signature
FROM (SELECT fingerprints, flags::FLOAT[1024] AS flags FROM $dense), (
    SELECT j,
           list(if(contains('02468ace', md5(concat_ws(':', 42, i, j))[8]), 1, -1) ORDER BY i)
               ::FLOAT[1024] AS signs
    FROM range(1024) AS inputs(i), range(1024) AS outputs(j)
    GROUP BY j
)
GROUP BY fingerprints
