WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number, list(bare) OVER three AS content, list(number) OVER three AS numbers
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, width, content[1:width] AS content, numbers[1:width] AS numbers
    FROM windows JOIN (VALUES (1), (2), (3)) AS widths(width) ON width <= len(windows.content)
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS gone
    FROM (SELECT * FROM runs
          QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
              AND (width = 3 OR length(array_to_string(content, '')) >= 40
                  OR (width = 1 AND count(*) OVER (PARTITION BY content) >= 10)))
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), ''),
        NULL) AS text,
    coalesce(list(number::INT ORDER BY number) FILTER (gone), []) AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
