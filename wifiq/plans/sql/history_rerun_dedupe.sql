-- Each distinct client-hour row once.
SELECT DISTINCT * FROM client_hour_history
