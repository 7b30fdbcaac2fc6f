SELECT customer_id, min(is_target) AS is_target
FROM ab_test_ref listed
WHERE customer_id IS NOT NULL AND listed.is_target IN ('target', 'control')
GROUP BY customer_id HAVING count(DISTINCT listed.is_target) = 1
