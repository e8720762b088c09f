-- The division of every item code and page address in the log, and whether it looks like an appliance.
WITH codes AS (
    SELECT unnest(string_split(concat_ws(',', line_items, item_id, line_item_id, sku, product_family), ',')) AS item
    FROM app_events
    UNION
    SELECT url FROM app_events
),
rules (precedence, division, prefixes, other_prefixes, banned_word) AS (
    VALUES
    (1, 'IM', ['mobile', 'smartphone', 'tablet', 'watch', 'wearable', 'accessory', 'laptop'], NULL,
        'iot'),
    (1, 'IM', ['mob-', 'phn-', 'tab-', 'wat-', 'ear-', 'acc-', 'spk-', 'cbl-', 'chg-', 'cvr-',
        'cas-', 'scr-', 'prt-', 'kbd-', 'mou-', 'hub-'], NULL, NULL),
    (2, 'VD', ['tv', 'television', 'monitor', 'home_audio', 'display', 'audio', 'projector',
        'soundbar', 'lifestyle_display'], NULL, NULL),
    (2, 'VD', ['mon-', 'dis-', 'prj-', 'aud-', 'snd-', 'bar-', 'sig-', 'frm-', 'lft-', 'srs-',
        'lst-', 'qled-', 'neo-', 'pnl-', 'led-', 'oled-', 'qd-'], NULL, 'covergsm'),
    (2, 'VD', ['micro led', 'un', 'gu', 'lh', 'be[^\n]*-h$'], ['unspecified', 'guijiaoyouhuiquan',
        'lh0'], 'covergsm'),
    (3, 'HA', ['dishwasher', 'oven', 'refrigerator', 'vacuum', 'washing_machine', 'home_appliance',
        'air_conditioner', 'microwave', 'washer', 'dryer'], NULL, NULL),
    (3, 'HA', ['ref-', 'fre-', 'was-', 'dry-', 'dis-', 'ove-', 'mic-', 'vac-', 'air-', 'acp-',
        'hum-', 'cln-', 'flt-', 'bot-', 'crp-', 'rng-', 'coo-'], NULL, NULL),
    (3, 'HA', ['ar', 'nl', 'ms'], ['artstore', 'nl-1yr', 'ms-kb', 'ms-mo'], NULL),
    (3, 'HA', ['cfx', 'frh', 'frc', 'fpc', 's-1', 'ra-k', 'ra-b2', 'ra-f', 'ra-m', 'ra-r', 'ra-c',
        'ra-timo', 'haf', 'f-hub', 'f-str', 'f-mlt', 'hd', 'vca', 'ma-cf', 'ma-tk', 'skk-', 'sk-',
        'we357', 'we402', 'we272', 'we302', 'fsc1412z3', 'rat42', 'raf36'], NULL, NULL),
    (3, 'HA', ['p-'], ['p-qt', 'p-gt', 'p-qs', 'p-uh', 'p-ut', 'p-prj'], NULL)
)
SELECT
    item,
    coalesce(arg_min(division, precedence), 'Others') AS product_division,
    count(*) FILTER (division = 'HA') > 0 AS fits_appliance
FROM codes
LEFT JOIN rules
    ON regexp_matches(item, '^(' || array_to_string(prefixes, '|') || ')')
    AND regexp_matches(item, '^(' || array_to_string(other_prefixes, '|') || ')') IS NOT TRUE
    AND contains(item, banned_word) IS NOT TRUE
GROUP BY item
