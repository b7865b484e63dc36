-- The distinct gas observations.
-- uses: typed_snapshots
SELECT DISTINCT * EXCLUDE (landed_at) FROM typed_snapshots
