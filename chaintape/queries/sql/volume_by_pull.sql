-- with: pulls
SELECT download_date, symbol, download_ts, volume, row_count FROM pulls
