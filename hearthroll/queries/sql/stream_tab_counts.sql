SELECT tab_name, survivors, overdue FROM site_scorecard
