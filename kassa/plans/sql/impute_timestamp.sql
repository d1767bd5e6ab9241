-- Lines with the median instant in place of a missing time.
SELECT line_id, coalesce(created_on, (SELECT make_timestamp(CAST(floor(quantile_cont(epoch_us(created_on), 0.5)) AS BIGINT)) FROM lines)) AS created_on
FROM lines
