-- uses: daily_collections
SELECT * FROM daily_collections
