SELECT as_of_date, count(*) AS count,
       strftime(as_of_date, '%Y%m%d') AS output_stamp,
       strftime(as_of_date, '%y%m%d') AS feed_stamp
FROM position_history
GROUP BY as_of_date
