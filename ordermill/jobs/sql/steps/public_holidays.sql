SELECT calendar_dt FROM dim_dates WHERE day_of_the_week_num BETWEEN 1 AND 5 AND NOT working_day
