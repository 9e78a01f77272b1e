SELECT customer_id, name, '**PII**' AS mobile, '**EMAIL**' AS email, login_by_using, '**PII**' AS gender,
       '**PII**' AS dob, anniversary, preferences
FROM current_customer
