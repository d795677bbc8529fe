SELECT count(cents) AS n, round_even(avg(cents) / 100, 0)::BIGINT AS mean_pay,
       round_even(stddev_samp(cents) / 100, 0)::BIGINT AS std_pay, round_even(min(cents) / 100, 0)::BIGINT AS min_pay,
       round_even(quantile_cont(cents, 0.25) / 100, 0)::BIGINT AS p25,
       round_even(quantile_cont(cents, 0.5) / 100, 0)::BIGINT AS p50,
       round_even(quantile_cont(cents, 0.75) / 100, 0)::BIGINT AS p75,
       round_even(max(cents) / 100, 0)::BIGINT AS max_pay,
       (SELECT round_even(median(cents) / 100, 0)::BIGINT FROM released_people) AS overall_median
FROM released_people WHERE sole_teacher
