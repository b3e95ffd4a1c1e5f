SELECT * EXCLUDE (org_name) FROM ${upsert_landing_leads}
