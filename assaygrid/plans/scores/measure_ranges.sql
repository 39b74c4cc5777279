WITH ${items}
SELECT measure,
    count(amount) AS present_rows,
    count(*) - count(amount) AS missing_rows,
    count(*) FILTER (amount = 0) AS zero_rows,
    count(*) FILTER (amount < 0) AS negative_rows,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    avg(amount) AS mean_amount,
    stddev_samp(amount) AS sd_amount
FROM amounts GROUP BY measure
