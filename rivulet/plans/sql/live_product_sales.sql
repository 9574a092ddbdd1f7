WITH e AS (SELECT DISTINCT ON (event_id) * FROM user_events WHERE event_type IN ('cart_add', 'purchase')),
p AS (SELECT event_type, event_time, user_id, unnest(list_distinct(sku_list)) AS sku FROM e)
SELECT sku, count_if(event_type = 'cart_add') AS carts, count_if(event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers, max(event_time) FILTER (event_type = 'purchase') AS last_purchase
FROM p WHERE sku IS NOT NULL GROUP BY sku
