-- Each stored spelling of an agency, with its channel and standard commission.
SELECT source, channel, rate
FROM (SELECT DISTINCT source, lower(regexp_replace(source, '^[\s\pZ]+|[\s\pZ]+$', '',
    'g')) AS channel FROM reservations)
JOIN (
    VALUES ('booking.com', 0.15), ('expedia', 0.15), ('airbnb', 0.15),
        ('airbnb (api)', 0.15), ('agoda', 0.15), ('vrbo', 0.08)
) AS rates (channel, rate) USING (channel)
