SELECT id,
       if(list_contains(all_job_titles, 'CFO'), 1, 0)
       + if(list_contains(all_job_titles, 'Diretor Financeiro'), 1, 0) AS titles_held,
       titles_held = 2 AS holds_all
FROM executives
WHERE titles_held > 0
