SELECT * REPLACE (round_even(total_revenue * 100, 0) / 100 AS total_revenue) FROM {{daily_revenue_live}}
