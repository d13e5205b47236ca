SELECT bucket, INTERVAL (585 + 15 * bucket) MINUTE AS opens, opens + INTERVAL 15 MINUTE AS closes,
       CAST(TIME '00:00:00' + opens AS VARCHAR) AS bucket_start
FROM range(26) AS numbers(bucket)
