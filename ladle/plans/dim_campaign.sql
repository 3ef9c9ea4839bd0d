SELECT DISTINCT campaign_id, campaign_name, start_date, end_date, campaign_type, objective, channel,
       budget, cost_model, targeting_strategy, is_active,
       current_localtimestamp() AS dwh_load_dt
FROM campaign_master
