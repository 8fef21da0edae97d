-- uses: receiver_geometry
WITH bins AS (
    SELECT unnest(range(30))::INTEGER AS bin, low, width
    FROM (
        SELECT if(min(pass_time) = max(pass_time), 0.5, 0) AS margin, min(pass_time) - margin AS low,
            (max(pass_time) + margin - low) / 30 AS width
        FROM receiver_geometry
        HAVING count(*) > 0
    )
)
SELECT bin, low + bin * width AS bin_low, bin_low + width AS bin_high, count(pass_time) AS play_count
FROM bins LEFT JOIN receiver_geometry ON bin = least(29, floor((pass_time - low) / width + 1e-9))
GROUP BY bin, low, width
