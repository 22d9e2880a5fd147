-- Every data record of both feeds, read by its own file's header.
-- uses: csv_records
WITH named AS (
    SELECT r.file_id, r.feed,
           nullif(r.fields[list_position(h.fields, 'REGION')], '') AS region,
           nullif(r.fields[list_position(h.fields, 'INDUSTRY')], '') AS industry,
           nullif(r.fields[list_position(h.fields, 'INDEX')], '') AS index_code,
           nullif(r.fields[list_position(h.fields, 'TIME_PERIOD')], '') AS time_period,
           r.fields[list_position(h.fields, 'OBS_VALUE')] AS written,
           nullif(r.fields[list_position(h.fields, 'OBS_STATUS')], '') AS obs_status,
           nullif(r.fields[list_position(h.fields, 'OBS_COMMENT')], '') AS obs_comment
    FROM csv_records r JOIN csv_records h ON h.file_id = r.file_id AND h.record = 1
    WHERE r.record > 1
)
SELECT *,
       CASE WHEN regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(written AS DOUBLE))
            THEN TRY_CAST(written AS DOUBLE) END AS obs_value
FROM named
