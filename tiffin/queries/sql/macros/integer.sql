TRY_CAST(@number($1, 38, 0) AS BIGINT)
