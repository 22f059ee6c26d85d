-- An expression: the UTC instant that the column time_text names, or null if it is unreadable.
CASE
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?')
        THEN TRY_CAST(time_text AS TIMESTAMP)
    WHEN regexp_full_match(
        time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    ) THEN TRY_CAST(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
END
