SELECT crm_id,
       coalesce(json_array_length(CASE WHEN json_valid(notes) THEN notes END), 0)::INTEGER AS notes_count,
       if(org_name != '', 15, 0) AS org_points,
       if(person_name != '', 15, 0) AS contact_points,
       CASE email_type WHEN 'corporate' THEN 40 WHEN 'personal' THEN 20 ELSE if(phone_valid, 15, 0) END AS email_points,
       if(phone_valid, 10, 0) AS phone_points,
       if(activities_count > 0 OR notes_count > 0, 10, 0) AS activity_points,
       if(NOT regexp_matches(lower(title), 'neg[oó]cio|lead'), 10, 0) AS title_points,
       org_points + contact_points + email_points + phone_points + activity_points + title_points AS score
FROM deals JOIN ${classify_contacts} USING (crm_id)
