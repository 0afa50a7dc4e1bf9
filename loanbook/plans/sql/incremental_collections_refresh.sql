-- uses: daily_collections, later_daily_collections
SELECT *, false AS changed FROM (FROM later_daily_collections INTERSECT FROM daily_collections)
UNION ALL
SELECT *, true FROM (FROM later_daily_collections EXCEPT FROM daily_collections)
