CASE WHEN local_hour <= 6 THEN '12am-6am'
     WHEN local_hour <= 11 THEN local_hour || 'am'
     WHEN local_hour = 12 THEN '12pm'
     WHEN local_hour <= 18 THEN (local_hour - 12) || 'pm'
     WHEN local_hour <= 23 THEN '7pm-11pm' END
