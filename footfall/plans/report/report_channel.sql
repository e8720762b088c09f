-- The report's rows per channel.
-- uses: traffic_report
SELECT * FROM traffic_report WHERE channel_group3 <> 'Total'
