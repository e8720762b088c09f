"""Test business rules on individual values. All IDs, codes and parameter strings are synthetic."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall import ExtractWindow
from footfall.functions.amounts import amount_of
from footfall.functions.channels import CHANNEL_RULES, OWNED_MEDIA_RULES, channel_of
from footfall.functions.divisions import DIVISIONS, division_of
from footfall.functions.periods import lookback_start, utc_day, week_key, week_start
from footfall.functions.text import list_elements, list_length
from footfall.plans.mart.jobs import classified_events
from tests.support import make_event, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each `text` value to its expected result."""

    def assert_evaluates_to(expression, expected):
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(list(expected), pa.string())})
        )
        assert dict(input_df.select("text", expression).collect()) == expected

    return assert_evaluates_to


def labels_by_text(examples):
    return {text: label for label, texts in examples.items() for text in texts}


def test_campaign_channel_uses_first_matching_rule(check):
    examples = {
        "PLA": [
            "pla-ecom1",
            "x_imecom_pla",
            "a-pla-ecomm-sem",
            "us_pla_google-ppc",
            "pla_PCC",
        ],
        "Display Retargeting": ["dis-cnvr-1", "dis-ecomm", "disrtg-ecomm-sem"],
        "Social (Paid)": ["x-smp-ecomm-sem", "a-smc", "smp", "ecomfb"],
        "Paid Search": [
            "emlassembly",
            "xSEMx",
            "us_ppc_google",
            "sem-ecomm",
            "x-pla-ppc",
        ],
        "Other Paid Ecomm": ["opmc-ecom-1", "OPMC-ECOM"],
        "Email - Upsell it": [
            "eml-ecom-1",
            "eml-new-ecom1-cart",
            "eml-abdn",
            "EML-ABDN",
        ],
        "Email - eComm": ["emlcom-1"],
        "Email - CRM": ["em-1", "emlcrm-1", "EML-ecom"],
        "Display": ["dis-9", "discount-afl"],
        "Affiliate": ["x-afl", "AFL-psh"],
        "Push Notifications": ["pnf-1", "x-psh-smc"],
        "Other External Campaign": [
            "",
            "Sem",
            " dis-9",
            "x-pnf",
            "smf-1",
            "van-1",
            "x\neml",
        ],
        "Direct": [None],
    }
    check(channel_of("text"), labels_by_text(examples))


def test_paid_rules_take_precedence_over_owned_media_rules(check):
    expected = {
        "smf-1": "Social (Free and Owned)",
        "van-1": "Vanity",
        "van-sem": "Paid Search",
    }
    check(channel_of("text", CHANNEL_RULES + OWNED_MEDIA_RULES), expected)


def test_item_division_uses_first_matching_rule(check):
    examples = {
        "IM": ["mobile 1", "laptop", "mob-iot", "hub-1"],
        "VD": [
            "tv-covergsm",
            "dis-1",
            "micro led 1",
            "un55",
            "gu1",
            "lh2",
            "be1-h",
            "be\r-h",
        ],
        "HA": [
            "dis-covergsm",
            "dryer",
            "ar18",
            "nl-2yr",
            "ms7",
            "p-z",
            "ra-kscrq",
            "we357",
        ],
        "Others": [
            *(
                "mobile\niot",
                "Mobile",
                " tv-1",
                "x\ntv",
                "unspecified",
                "lh0",
                "be1-h\n",
                "be\n-h",
            ),
            *(
                "guijiaoyouhuiquan",
                "un-covergsm",
                "artstore",
                "nl-1yr",
                "ms-kb",
                "p-prj",
                "",
                None,
            ),
        ],
    }
    check(division_of("text"), labels_by_text(examples))


def test_amounts_round_half_away_from_zero_or_are_null(check):
    examples = {
        1235: ["1,234.5", " 1,2,35 ", "+1235.", "1.235E3"],
        -13: ["-12.5"],
        1: [".5", "5e-1"],
        0: ["0.49999999999999999999", "-0.4", "1e-999999999", "0e999999999"],
        999_999_999_999_999: ["999999999999999.4"],
        None: [
            "999999999999999.5",
            "1e9999999",
            "",
            " ",
            "n/a",
            "$12",
            "1 2",
            "12d",
            "NaN",
            None,
        ],
    }
    check(amount_of("text"), labels_by_text(examples))


def test_list_parsing_preserves_empty_elements(check):
    expected = {"a": ["a"], "": [""], "a,, b,": ["a", "", " b", ""], None: []}
    check(list_elements("text"), expected)
    check(
        list_length("text"),
        {text: len(elements) for text, elements in expected.items()},
    )


def test_label_bitmask_decodes_to_original_labels(check):
    combined_mask = DIVISIONS.only("text").bitwiseOR(DIVISIONS.bits("HA"))
    check(
        DIVISIONS.members(combined_mask),
        {"IM": ["IM", "HA"], "HA": ["HA"], "x": None, None: None},
    )


def test_week_key_combines_calendar_year_and_iso_week(check):
    expected = {
        "2021-01-01": "2021-W53",
        "2024-12-30": "2024-W1",
        "2024-01-08": "2024-W2",
    }
    check(week_key("text"), expected)


def test_calendar_arithmetic(check):
    day = F.to_date("text")
    check(
        week_start(day),
        {"2023-01-01": date(2022, 12, 26), "2023-01-02": date(2023, 1, 2)},
    )
    check(lookback_start(day), {"2024-02-29": date(2022, 2, 28)})
    check(
        utc_day(F.col("text").cast("bigint")),
        {"-1": date(1969, 12, 31), "0": date(1970, 1, 1)},
    )


def test_lookback_spans_two_years_before_start_to_day_before_end():
    lookback = ExtractWindow.of("2024-02-29", "2024-03-01").lookback
    assert lookback == ExtractWindow.of("2022-02-28", "2024-02-29")
    assert ExtractWindow.of("2024-03-02", "2024-03-01").days == []


def classify(spark, data_of, column, cases):
    """Classify one event per case and return the values of `column` in case order."""
    data_dir = data_of(
        *(
            make_event("search", offset, **overrides)
            for offset, overrides in enumerate(cases)
        )
    )
    rows = values(
        classified_events(spark, data_dir), "max_event_timestamp_micros", column
    )
    return [value for _, value in rows]


def test_login_status_classification(spark, data_of):
    login_cases = [
        {"event_name": "LogIn"},
        {"acct_type": "brand_account"},
        {"max_event_params": "account\ntype: brand, account"},
        {"max_event_params": "accttypebrandaccount"},
        {"max_event_params": "{loggedin-status, {null, null, true}}"},
        {"max_event_params": "a?forcelogin=true"},
    ]
    non_login_cases = [
        {"event_name": "login "},
        {"max_event_params": "brand account type"},
        {"max_event_params": "{loggedin_status, {null, null, false}}"},
        # Guards against catastrophic backtracking, which would take hours on this input.
        {"max_event_params": "account " * 2000 + "type " * 2000 + "brand " * 2000},
        {},
    ]
    statuses = classify(spark, data_of, "login_status", login_cases + non_login_cases)
    assert statuses == ["LOGIN"] * len(login_cases) + [None] * len(non_login_cases)


def test_event_business_type_classification(spark, data_of):
    cases = [
        ("SMB", {"currentmode": "b2b", "store_id": "1"}),
        ("EPP", {"store_id": ""}),
        ("EPP", {"cid": "stepping"}),
        ("EPP", {"utm_campaign": "x_epp"}),
        ("EPP", {"max_event_params": "store_name\r"}),
        ("B2C", {"max_event_params": "store_name\nstore_name", "cid": "EPP"}),
        ("unknown", {"currentmode": "B2C"}),
        ("unknown", {"currentmode": None}),
    ]
    expected, overrides = zip(*cases)
    assert classify(spark, data_of, "biz_type", overrides) == list(expected)
