-- Each change request once.
SELECT DISTINCT * FROM change_requests
