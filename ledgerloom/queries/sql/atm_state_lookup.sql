SELECT atm_id, city, CASE WHEN states = 1 THEN any_state END AS state, coalesce(states, 0) AS candidate_states
FROM stgAtmLocations
LEFT JOIN (SELECT city, count(DISTINCT state) AS states, max(state) AS any_state
           FROM stgBranches GROUP BY city) USING (city)
