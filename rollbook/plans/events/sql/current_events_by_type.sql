-- uses: timeline
-- uses: payload_fields
SELECT lower(rtrim(tipo, ' ')) AS tipo, lower(rtrim(origen, ' ')) AS origen, count(*) AS events,
    sum(opened)::BIGINT AS versions
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS opened FROM timeline WHERE op <> 'delete')
JOIN payload_fields USING (change_id)
WHERE valid_to IS NULL GROUP BY 1, 2
