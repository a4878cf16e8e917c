-- uses: numbered_calls
SELECT
    phone_number,
    tags[1] AS tag1, ends[1] AS data_tag1, tags[2] AS tag2, ends[2] AS data_tag2,
    tags[3] AS tag3, ends[3] AS data_tag3, tags[4] AS tag4, ends[4] AS data_tag4,
    tags[5] AS tag5, ends[5] AS data_tag5, tags[6] AS tag6, ends[6] AS data_tag6,
    tags[7] AS tag7, ends[7] AS data_tag7, tags[8] AS tag8, ends[8] AS data_tag8,
    tags[9] AS tag9, ends[9] AS data_tag9, tags[10] AS tag10, ends[10] AS data_tag10
FROM (
    SELECT phone_number, list(disposition_nivel_1 ORDER BY place) AS tags, list(end_agent_date ORDER BY place) AS ends
    FROM numbered_calls
    GROUP BY phone_number
)
