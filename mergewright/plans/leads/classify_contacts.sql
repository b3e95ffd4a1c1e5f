SELECT crm_id,
       CASE WHEN coalesce(person_email, '') = '' THEN 'none'
            WHEN list_bool_or([contains(lower(person_email), '@' || provider || '.') FOR provider IN [
                'gmail', 'googlemail', 'hotmail', 'yahoo', 'outlook', 'live', 'icloud', 'msn', 'aol', 'protonmail',
                'uol', 'bol', 'terra', 'ig', 'r7', 'globo', 'zipmail', 'oi.com', 'superig', 'ibest'
            ]]) THEN 'personal'
            ELSE 'corporate' END AS email_type,
       coalesce(len(regexp_extract_all(person_phone, '[0-9]'))
                - if(person_phone LIKE '55%' OR person_phone LIKE '+55%', 2, 0) IN (10, 11), false) AS phone_valid
FROM deals
