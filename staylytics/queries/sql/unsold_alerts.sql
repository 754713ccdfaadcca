SELECT * EXCLUDE (dates) FROM ${vacancy_alerts} WHERE dates = 8
