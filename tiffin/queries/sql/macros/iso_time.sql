CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?')
          AND $1 >= '0001'
     THEN TRY_CAST(left(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) END
