-- with: buckets
SELECT * FROM option_snapshots JOIN buckets
  ON download_ts - download_date::TIMESTAMP > opens AND download_ts - download_date::TIMESTAMP <= closes
