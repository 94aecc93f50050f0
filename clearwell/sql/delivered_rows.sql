-- The feed on the UTC clock.
SELECT * REPLACE (
    make_timestamp(epoch_us(received_at)) AS received_at,
    make_timestamp(epoch_us(date_prelevement)) AS date_prelevement
)
FROM result_feed
