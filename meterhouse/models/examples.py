"""Extensions that many teams want, and that show how to write others."""

from __future__ import annotations

from meterhouse.models.extensions import Extensions, CustomMart, Rule
from meterhouse.models.marts import REGION_MART
from meterhouse.models.views import INTERMEDIATE, STAGING
from meterhouse.schema import CURRENCIES

HOURLY_USAGE = Extensions(
    columns={
        "operation_hour": "hour(operation_at)",
        # NaN sorts above infinity, so it is no kind of charge either.
        "charge_kind": (
            "CASE WHEN abs(credit_used) >= double('inf') THEN NULL"
            " WHEN credit_used > 0 THEN 'charge' WHEN credit_used = 0 THEN 'free'"
            " WHEN credit_used < 0 THEN 'refund' END"
        ),
    },
    marts=[
        CustomMart(
            name="mart_usage_by_hour",
            grain=("operation_date", "operation_hour", "charge_kind", "currency"),
            measures={
                "total_credits": "sum(credit_used)",
                "operation_count": "count(*)",
            },
            description="Credits and operations per hour, kind of charge and currency.",
        )
    ],
    meanings={
        "operation_hour": "The hour of the timestamp, from 0 to 23.",
        "charge_kind": "A charge, a refund or free; null unless the amount is finite.",
    },
)

# Three of these measures would show an identifier, and are withheld. The counts are not.
ACCOUNT_ACTIVITY = Extensions(
    columns={
        "account": "CAST(user_id AS string)",
        "placement": "concat(region, '/', resource_id)",
    },
    marts=[
        CustomMart(
            name="mart_account_activity",
            grain=("operation_date", "currency"),
            measures={
                "account_count": "count(DISTINCT account)",
                "placement_count": "count(DISTINCT placement)",
                "invoiced_operations": "count(invoice_id)",
                "last_account": "max(account)",
                "last_placement": "max(placement)",
                "last_invoice": "max(invoice_id)",
                "last_region": "max(region)",
            },
            description="Active accounts and placed resources per day and currency.",
        )
    ],
)

DATA_RULES = (
    Rule("known_currency", STAGING.name, condition=f"currency IN {CURRENCIES}"),
    Rule(
        "unique_operation",
        INTERMEDIATE.name,
        unique=("operation_at", "resource_id", "operation_type"),
        where="resource_id IS NOT NULL",
    ),
    Rule("mostly_successful", REGION_MART.name, condition="success_rate >= 0.5"),
)
