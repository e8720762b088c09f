"""Rules that map campaign ids to marketing channels."""

from dataclasses import dataclass

from pyspark.sql import Column

from footfall.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    first_match,
    reused,
)

DIRECT = "Direct"
OTHER_CAMPAIGN = "Other External Campaign"
ALL_CHANNELS = "Total"


@dataclass(frozen=True)
class ChannelRule:
    """Matches campaign ids that start with any of `prefixes` or contain any of `tokens`.

    Ids that start with any of `not_prefixes` are excluded.
    """

    channel: str
    prefixes: tuple[str, ...] = ()
    tokens: tuple[str, ...] = ()
    not_prefixes: tuple[str, ...] = ()

    def claims(self, cid: Column) -> Column:
        is_match = any_of(
            [*map(cid.startswith, self.prefixes), *map(cid.contains, self.tokens)]
        )
        if self.not_prefixes:
            is_match &= ~any_of(map(cid.startswith, self.not_prefixes))
        return is_match


# The marketing team's campaign naming scheme. Rules are case-sensitive and the first match wins.
CHANNEL_RULES = (
    ChannelRule("PLA", prefixes=("pla-ecom",), tokens=("pla-ecomm", "imecom_pla")),
    ChannelRule(
        "Display Retargeting", prefixes=("dis-cnvr", "dis-ecomm", "disrtg-ecomm")
    ),
    ChannelRule("Social (Paid)", tokens=("smp-ecomm",)),
    ChannelRule("Paid Search", tokens=("sem", "SEM")),
    ChannelRule(
        "Paid Search",
        tokens=("ppc", "pcc", "PPC", "PCC"),
        not_prefixes=("us_pla_google-", "pla-", "pla_"),
    ),
    ChannelRule("Other Paid Ecomm", prefixes=("opmc-ecom", "OPMC-ECOM")),
    ChannelRule(
        "Email - Upsell it",
        prefixes=("eml-ecom", "eml-new-ecom1-cart", "eml-abdn", "EML-ABDN"),
    ),
    ChannelRule("Email - eComm", prefixes=("emlcom-",)),
    ChannelRule("Email - CRM", prefixes=("em-", "eml", "EML")),
    ChannelRule("Display", prefixes=("dis",)),
    ChannelRule("PLA", tokens=("pla_", "pla-")),
    ChannelRule("Affiliate", tokens=("afl", "AFL")),
    ChannelRule("Push Notifications", prefixes=("pnf",), tokens=("psh",)),
    ChannelRule("Social (Paid)", tokens=("smc", "smp", "ecomfb")),
)

# Unpaid links, which the report groups under Other External Campaign.
OWNED_MEDIA_RULES = (
    ChannelRule("Social (Free and Owned)", prefixes=("smf-",)),
    ChannelRule("Vanity", prefixes=("van-",)),
)

# All channels that a campaign id can map to in the report.
CAMPAIGN_CHANNELS = tuple(
    sorted({rule.channel for rule in CHANNEL_RULES} | {OTHER_CAMPAIGN})
)


@reused
def channel_of(
    cid: ColumnOrName, rules: tuple[ChannelRule, ...] = CHANNEL_RULES
) -> Column:
    """Return the marketing channel for a campaign id, or Direct if the id is null."""
    cid = as_column(cid)
    cases = [(rule.claims(cid), rule.channel) for rule in rules]
    return first_match([(cid.isNull(), DIRECT), *cases], OTHER_CAMPAIGN)
