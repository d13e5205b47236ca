-- with: shards
SELECT * FROM shards
