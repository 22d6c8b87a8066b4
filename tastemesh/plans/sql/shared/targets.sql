SELECT DISTINCT user_id FROM target_users
