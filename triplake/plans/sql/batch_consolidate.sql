{{daily_passenger_stats}}
