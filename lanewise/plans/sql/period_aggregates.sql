-- The paid rows and mean amounts of the two periods, as select-list items.
count(paid_usd) FILTER (period = 'prior') AS count_prior,
count(paid_usd) FILTER (period = 'last') AS count_last,
avg(paid_usd) FILTER (period = 'prior') AS mean_prior,
avg(paid_usd) FILTER (period = 'last') AS mean_last
