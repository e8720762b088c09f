"""Map item codes to product divisions: IM (mobile), VD (displays), HA (appliances) or Others."""

from pyspark.sql import Column

from footfall.functions.columns import ColumnOrName, as_column, first_match, reused
from footfall.functions.label_sets import LabelSet
from footfall.functions.text import build_token_pattern

OTHERS = "Others"
DIVISIONS = LabelSet("IM", "VD", "HA", OTHERS)
ALL_DIVISIONS = "ALL"

# Catalogue item code prefixes by division. Matching is case-sensitive and codes are not trimmed.
# A *_SERIES entry maps a prefix to the longer prefixes that are excluded from it.
MOBILE_CATEGORIES = (
    "mobile",
    "smartphone",
    "tablet",
    "watch",
    "wearable",
    "accessory",
    "laptop",
)
MOBILE_MODEL_PREFIXES = (
    "mob-",
    "phn-",
    "tab-",
    "wat-",
    "ear-",
    "acc-",
    "spk-",
    "cbl-",
    "chg-",
    "cvr-",
    "cas-",
    "scr-",
    "prt-",
    "kbd-",
    "mou-",
    "hub-",
)
DISPLAY_CATEGORIES = (
    "tv",
    "television",
    "monitor",
    "home_audio",
    "display",
    "audio",
    "projector",
    "soundbar",
    "lifestyle_display",
)
DISPLAY_MODEL_PREFIXES = (
    "mon-",
    "dis-",
    "prj-",
    "aud-",
    "snd-",
    "bar-",
    "sig-",
    "frm-",
    "lft-",
    "srs-",
    "lst-",
    "qled-",
    "neo-",
    "pnl-",
    "led-",
    "oled-",
    "qd-",
    "micro led",
)
DISPLAY_SERIES = {"un": ["unspecified"], "gu": ["guijiaoyouhuiquan"], "lh": ["lh0"]}
BUSINESS_DISPLAY_PATTERN = r"be[^\n]*-h\z"
APPLIANCE_CATEGORIES = (
    "dishwasher",
    "oven",
    "refrigerator",
    "vacuum",
    "washing_machine",
    "home_appliance",
    "air_conditioner",
    "microwave",
    "washer",
    "dryer",
)
APPLIANCE_MODEL_PREFIXES = (
    "ref-",
    "fre-",
    "was-",
    "dry-",
    "dis-",
    "ove-",
    "mic-",
    "vac-",
    "air-",
    "acp-",
    "hum-",
    "cln-",
    "flt-",
    "bot-",
    "crp-",
    "rng-",
    "coo-",
)
APPLIANCE_PART_PREFIXES = (
    "cfx",
    "frh",
    "frc",
    "fpc",
    "s-1",
    "ra-k",
    "ra-b2",
    "ra-f",
    "ra-m",
    "ra-r",
    "ra-c",
    "ra-timo",
    "haf",
    "f-hub",
    "f-str",
    "f-mlt",
    "hd",
    "vca",
    "ma-cf",
    "ma-tk",
    "skk-",
    "sk-",
    "we357",
    "we402",
    "we272",
    "we302",
    "fsc1412z3",
    "rat42",
    "raf36",
)
APPLIANCE_SERIES = {
    "ar": ["artstore"],
    "nl": ["nl-1yr"],
    "ms": ["ms-kb", "ms-mo"],
    "p-": ["p-qt", "p-gt", "p-qs", "p-uh", "p-ut", "p-prj"],
}
# Substrings that exclude a code from the mobile categories and the display models, respectively.
MOBILE_EXCLUDED_TOKEN = "iot"
DISPLAY_EXCLUDED_TOKEN = "covergsm"


def _build_series_patterns(series: dict[str, list[str]]) -> list[str]:
    return [
        f"(?!{build_token_pattern(excluded)}){build_token_pattern([prefix])}"
        for prefix, excluded in series.items()
    ]


def _build_exclusion_pattern(excluded_token: str, *prefix_patterns: str) -> str:
    return f"(?={'|'.join(prefix_patterns)})(?!.*{excluded_token})"


# One combined pattern per division limits each code to at most three regex evaluations.
_DIVISION_PREFIX_PATTERNS = {
    "IM": [
        _build_exclusion_pattern(
            MOBILE_EXCLUDED_TOKEN, build_token_pattern(MOBILE_CATEGORIES)
        ),
        build_token_pattern(MOBILE_MODEL_PREFIXES),
    ],
    "VD": [
        build_token_pattern(DISPLAY_CATEGORIES),
        _build_exclusion_pattern(
            DISPLAY_EXCLUDED_TOKEN,
            build_token_pattern(DISPLAY_MODEL_PREFIXES),
            BUSINESS_DISPLAY_PATTERN,
            *_build_series_patterns(DISPLAY_SERIES),
        ),
    ],
    "HA": [
        build_token_pattern(
            APPLIANCE_CATEGORIES + APPLIANCE_MODEL_PREFIXES + APPLIANCE_PART_PREFIXES
        ),
        *_build_series_patterns(APPLIANCE_SERIES),
    ],
}


@reused
def fits_division(item: ColumnOrName, division: str) -> Column:
    """Check whether the item code matches the division's pattern, ignoring division precedence."""
    return as_column(item).rlike(
        f"(?s)^(?:{'|'.join(_DIVISION_PREFIX_PATTERNS[division])})"
    )


@reused
def division_of(item: ColumnOrName) -> Column:
    """Return the first matching division, or Others for a null or unmatched item code."""
    return first_match(
        [(fits_division(item, name), name) for name in _DIVISION_PREFIX_PATTERNS],
        OTHERS,
    )
