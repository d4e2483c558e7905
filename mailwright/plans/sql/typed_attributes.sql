-- Every audience row with the numbers in its attributes; null where they are unreadable.
SELECT *,
       try_cast(regexp_extract(attrs['send_count'], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS send_count,
       try_cast(regexp_extract(attrs['model_id'], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS model_id,
       try_cast(
           regexp_extract(attrs['model_score'], '^ *([\d.eE+-]+|[+-]?Infinity) *$', 1) AS DOUBLE
       ) AS model_score
FROM ${audience_rows}
