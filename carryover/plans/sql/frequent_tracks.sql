SELECT TrackId, count(*) / (SELECT count(*) FROM music_invoice_line) AS est_share
FROM music_invoice_line
WHERE TrackId IS NOT NULL
GROUP BY TrackId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM music_invoice_line)
