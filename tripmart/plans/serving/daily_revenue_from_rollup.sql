SELECT * FROM {{daily_revenue_live}}
