-- with: stored_sums
SELECT * FROM stored_sums WHERE volume_sum IS NOT NULL
