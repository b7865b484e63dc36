-- uses: observations
SELECT "timestamp", carbon_monoxide, ozone, sulphur_dioxide, nitrogen_dioxide
FROM observations
ORDER BY "timestamp" DESC, carbon_monoxide DESC, nitrogen_dioxide DESC, ozone DESC, sulphur_dioxide DESC
LIMIT 1
