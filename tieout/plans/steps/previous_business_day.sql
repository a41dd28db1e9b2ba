SELECT posted_at::DATE AS run_date, count(*) AS count,
       run_date - if(dayname(run_date) = 'Monday', 3, 1) AS business_date
FROM position_history
GROUP BY run_date
