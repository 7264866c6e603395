-- uses: new_desktop_clients
SELECT f.source, f.medium, f.campaign, count(DISTINCT client_id) AS new_clients,
    count(DISTINCT client_id) FILTER (d.day - f.day <= 6 AND d.visited) AS activated,
    count(DISTINCT client_id) FILTER (d.day - f.day BETWEEN 21 AND 27) AS retained,
    retained / new_clients AS retention
FROM new_desktop_clients f JOIN desktop_days d USING (client_id)
WHERE f.day <= last_day - 27
GROUP BY 1, 2, 3
