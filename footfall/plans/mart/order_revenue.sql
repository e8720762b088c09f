-- Each transaction's greatest account id and amount.
-- uses: window_log, logged_amounts
SELECT transaction_id, max(user_id) AS user_id, max(amount)::BIGINT AS revenue
FROM window_log
LEFT JOIN logged_amounts USING (value)
WHERE event_name = 'ecommerce_purchase'
GROUP BY ALL
