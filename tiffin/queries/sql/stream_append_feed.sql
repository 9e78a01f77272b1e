SELECT * EXCLUDE (tie_rank, is_valid) FROM typed_menu WHERE is_valid
