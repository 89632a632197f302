SELECT *, count(*) AS n_copies
FROM geolocation
GROUP BY ALL
HAVING n_copies > 1
