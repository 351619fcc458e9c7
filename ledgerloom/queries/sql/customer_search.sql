SELECT customer_id, name, email, city, segment, risk_rating, status
FROM stgCustomerProfiles
WHERE segment IN ('premium', 'private') AND risk_rating IN ('medium', 'high') AND regexp_matches(name, '[rR][aA][nN]')
