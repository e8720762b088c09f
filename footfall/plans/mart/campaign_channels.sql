-- Each campaign id with the channel of the first rule that it fits.
WITH rules (precedence, channel, pattern, exception) AS (
    VALUES
    (1, 'PLA', 'pla-ecomm|imecom_pla|^pla-ecom', NULL),
    (2, 'Display Retargeting', '^dis-cnvr|^dis-ecomm|^disrtg-ecomm', NULL),
    (3, 'Social (Paid)', 'smp-ecomm', NULL),
    (4, 'Paid Search', 'sem|SEM', NULL),
    (5, 'Paid Search', 'ppc|pcc|PPC|PCC', '^us_pla_google-|^pla-|^pla_'),
    (6, 'Other Paid Ecomm', '^opmc-ecom|^OPMC-ECOM', NULL),
    (7, 'Email - Upsell it', '^eml-ecom|^eml-new-ecom1-cart|^eml-abdn|^EML-ABDN', NULL),
    (8, 'Email - eComm', '^emlcom-', NULL),
    (9, 'Email - CRM', '^em-|^eml|^EML', NULL),
    (10, 'Display', '^dis', NULL),
    (11, 'PLA', 'pla_|pla-', NULL),
    (12, 'Affiliate', 'afl|AFL', NULL),
    (13, 'Push Notifications', '^pnf|psh', NULL),
    (14, 'Social (Paid)', 'smc|smp|ecomfb', NULL),
    (15, 'Other External Campaign', '', NULL)
),
campaigns AS (SELECT cid, count(*) AS event_rows FROM app_events GROUP BY cid)
SELECT cid, arg_min(channel, precedence) AS channel_group3, event_rows
FROM campaigns
JOIN rules ON regexp_matches(cid, pattern) AND regexp_matches(cid, exception) IS NOT TRUE
GROUP BY ALL
