SELECT DISTINCT restaurant_id, name, category, city, average_rating, active_status, prep_time_min,
       current_localtimestamp() AS dwh_load_dt
FROM restaurants_master
