SELECT activity_date, active_executives, active_companies FROM ${daily_actives}
