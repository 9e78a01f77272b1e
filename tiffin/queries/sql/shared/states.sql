-- State names with their code, whether they are a union territory, and their capitals.
SELECT * FROM (VALUES
    ('Andhra Pradesh', 'AP', false, ['Amaravati']),
    ('Arunachal Pradesh', 'AR', false, ['Itanagar']),
    ('Assam', 'AS', false, ['Dispur']),
    ('Bihar', 'BR', false, ['Patna']),
    ('Chhattisgarh', 'CG', false, ['Naya Raipur']),
    ('Goa', 'GA', false, ['Panaji']),
    ('Gujarat', 'GJ', false, ['Gandhinagar']),
    ('Haryana', 'HR', false, ['Chandigarh']),
    ('Himachal Pradesh', 'HP', false, ['Shimla']),
    ('Jharkhand', 'JH', false, ['Ranchi']),
    ('Karnataka', 'KA', false, ['Bangalore']),
    ('Kerala', 'KL', false, ['Thiruvananthapuram']),
    ('Madhya Pradesh', 'MP', false, ['Bhopal']),
    ('Maharashtra', 'MH', false, ['Mumbai']),
    ('Manipur', 'MN', false, ['Imphal']),
    ('Meghalaya', 'ML', false, ['Shillong']),
    ('Mizoram', 'MZ', false, ['Aizawl']),
    ('Nagaland', 'NL', false, ['Kohima']),
    ('Odisha', 'OR', false, ['Bhubaneswar']),
    ('Punjab', 'PB', false, ['Chandigarh']),
    ('Rajasthan', 'RJ', false, ['Jaipur']),
    ('Sikkim', 'SK', false, ['Gangtok']),
    ('Tamil Nadu', 'TN', false, ['Chennai']),
    ('Telangana', 'TG', false, ['Hyderabad']),
    ('Tripura', 'TR', false, ['Agartala']),
    ('Uttar Pradesh', 'UP', false, ['Lucknow']),
    ('Uttarakhand', 'UK', false, ['Dehradun']),
    ('West Bengal', 'WB', false, ['Kolkata']),
    ('Andaman and Nicobar Islands', 'AN', true, []),
    ('Chandigarh', 'CH', true, ['Chandigarh']),
    ('Dadra and Nagar Haveli and Daman and Diu', 'DN', true, []),
    ('Delhi', 'DL', true, ['New Delhi']),
    ('Jammu and Kashmir', 'JK', true, ['Srinagar', 'Jammu']),
    ('Ladakh', 'LA', true, ['Leh']),
    ('Lakshadweep', 'LD', true, ['Kavaratti']),
    ('Puducherry', 'PY', true, ['Puducherry']),
    ('Andaman & Nicobar Islands', NULL, false, ['Sri Vijaya Puram']),
    ('Dadra & Nagar Haveli and Daman & Diu', NULL, false, ['Daman']),
    ('New Delhi', NULL, true, [])
) AS known (name, code, is_territory, capitals)
