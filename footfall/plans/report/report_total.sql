-- The report's rows over all channels.
-- uses: traffic_report
SELECT * FROM traffic_report WHERE channel_group3 = 'Total'
