"""Shopper attributes derived from a single event: business type and login status.

The business types are SMB (small business), EPP (employee purchase programme) and B2C.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column, reused
from footfall.functions.events import LOGIN_EVENTS, named
from footfall.functions.label_sets import LabelSet
from footfall.functions.text import contains_in_order

SMB = "SMB"
EPP = "EPP"
B2C = "B2C"
UNKNOWN = "unknown"
BIZ_TYPES = LabelSet(SMB, EPP, B2C, UNKNOWN)


@reused
def shows_login() -> Column:
    """Check whether the event's name, account type or parameters indicate a login; never null.

    Each pattern is only evaluated on parameter strings that pass a cheap substring check.
    """
    params = F.col("max_event_params")
    has_brand_account = contains_in_order(
        params, "(?:account|acct)", "type", "brand", "account"
    )
    return (
        named(LOGIN_EVENTS)
        | (F.col("acct_type") == "brand_account")
        | (params.contains("brand") & has_brand_account)
        | (
            params.contains("true}")
            & params.like("%loggedin_status, {null, null, true}%")
        )
        | params.contains("forcelogin=true")
    ).eqNullSafe(True)


@reused
def login_status(logged_in: ColumnOrName) -> Column:
    return F.when(as_column(logged_in), "LOGIN").otherwise("LOGOUT")


@reused
def event_biz_type() -> Column:
    """Derive an event's business type from its shop mode, store, campaign and parameters."""
    mode = F.col("currentmode")
    params = F.col("max_event_params")
    is_employee_store = (
        F.isnotnull("store_id")
        | F.col("cid").contains("epp")
        | F.col("utm_campaign").contains("epp")
        | (params.contains("store_name") & params.rlike(r"store_name[^\n]"))
    )
    return (
        F.when(mode == "b2b", SMB)
        .when(is_employee_store, EPP)
        .when(mode == "b2c", B2C)
        .otherwise(UNKNOWN)
    )


@reused
def purchase_biz_type() -> Column:
    """Derive the business type recorded in purchase history, using only shop mode and store."""
    is_b2b = F.col("currentmode") == "b2b"
    return F.when(is_b2b, SMB).when(F.isnotnull("store_id"), EPP).otherwise(B2C)


@reused
def leading_biz_type(biz_types: ColumnOrName) -> Column:
    """Resolve a session's `BIZ_TYPES` bitmask to one type by precedence: SMB, EPP, then B2C."""
    return (
        F.when(BIZ_TYPES.has(biz_types, SMB), SMB)
        .when(BIZ_TYPES.has(biz_types, EPP), EPP)
        .otherwise(B2C)
    )
