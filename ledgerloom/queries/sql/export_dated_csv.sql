SELECT nullif(COLUMNS(* EXCLUDE (created_date, status)), ''), created_date, nullif(status, '') AS status
FROM stgCustomerProfiles
