-- Each page view once, with the digits of the profile that it opens.
SELECT DISTINCT *, nullif(regexp_extract(path, '^/executives/([0-9]+)([/?]|\z)', 1), '') AS profile_digits
FROM page_views
