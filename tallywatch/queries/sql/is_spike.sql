-- Whether `cents` is a spike over `n` months that cost `total`.
CASE WHEN cents >= 1000000 THEN 2 * cents * n >= 3 * total
     WHEN cents >= 100000 THEN cents * n >= 3 * total
     WHEN cents >= 10000 THEN cents * n >= 6 * total
     ELSE false END
