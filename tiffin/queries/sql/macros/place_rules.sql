(SELECT code FROM states WHERE states.name = state) AS state_code,
(SELECT count(*) > 0 FROM states WHERE states.name = state AND is_territory) AS is_union_territory,
(SELECT count(*) > 0 FROM states WHERE states.name = state AND list_contains(capitals, city)) AS capital_city_flag,
CASE WHEN city IN ('Ahmedabad', 'Bengaluru', 'Chennai', 'Delhi', 'Hyderabad', 'Kolkata', 'Mumbai', 'Pune')
     THEN 'TIER-1'
     WHEN city IN ('Agra', 'Bhopal', 'Chandigarh', 'Coimbatore', 'Guwahati', 'Indore', 'Jaipur', 'Kanpur', 'Lucknow',
                   'Ludhiana', 'Meerut', 'Nagpur', 'Nashik', 'Patna', 'Raipur', 'Ranchi', 'Vadodara')
     THEN 'Tier-2'
     ELSE 'Tier-3' END AS city_tier
