-- with: session_feed, in_force, shards
SELECT * FROM session_feed JOIN in_force USING (download_date) JOIN shards USING (list_date, symbol)
