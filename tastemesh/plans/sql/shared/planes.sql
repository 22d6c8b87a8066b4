SELECT user_id, plane::INT AS plane,
    CASE WHEN md5(user_id || ':' || plane || ':42')[1] < '8' THEN 1 ELSE -1 END AS plane_sign
FROM (SELECT DISTINCT user_id FROM matrix), range(60) p(plane)
