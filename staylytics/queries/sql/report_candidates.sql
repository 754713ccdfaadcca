SELECT property_id, month, recipient, report_key FROM ${monthly_report_run} WHERE outcome = 'produced'
