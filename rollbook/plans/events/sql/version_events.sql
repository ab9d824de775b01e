-- uses: timeline
SELECT change_id, event_id, payload, valid_from,
    coalesce(strftime(t.valid_to, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999999')
        AS valid_to,
    t.valid_to IS NULL AS is_current
FROM timeline t WHERE op <> 'delete'
