-- Each non-null region of the lookup with its codes.
WITH g AS (SELECT region, list_sort(list(DISTINCT noc)) AS codes FROM committees
           WHERE region IS NOT NULL GROUP BY region)
SELECT region, codes, CAST(len(codes) AS INTEGER) AS code_count FROM g
