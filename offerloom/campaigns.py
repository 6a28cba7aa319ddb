"""Configuration for the issuer's standard campaigns. Contains job defaults only, no logic.

- golden: spend-and-get on the three shopping cards, in November 2023.
- travel: spend-and-get on the travel card's international purchases, in the third quarter of 2023.
- rate: a low purchase rate or interest-free months for low-risk travel-card users, in early 2024.
- onboarding: the emails sent to every new account in its first weeks.
"""

from datetime import date

from offerloom.functions.dates import Period
from offerloom.functions.rules import Rule
from offerloom.operators.audience import (
    RATE_OFFER_LAYOUT,
    Arms,
    Audience,
    ColumnSubsegments,
)
from offerloom.operators.engagement import ACTION_LABELS, Program, Report
from offerloom.operators.offers import OfferConfig, ScoreFilter, Tier
from offerloom.operators.onboarding import JourneyConfig
from offerloom.operators.seeds import ACTIVATION_SEEDS
from offerloom.operators.spend import PurchaseFilter
from offerloom.operators.wash import WashConfig

# Default run date for daily jobs.
RUN_DATE = date(2024, 6, 30)

# The ledgers each product posts to and the model that scores its accounts. Store cards have no model.
PRODUCT_LEDGERS = {
    "SHOP": (160, 161),
    "FLEX": (550,),
    "FLEXNZ": (450,),
    "ROAM": (330,),
    "STORE": (700,),
}
SCORE_MODELS = {"SHOP": "shop", "FLEX": "flex", "FLEXNZ": "flex", "ROAM": "roam"}
SHOPPING_LEDGERS = (
    *PRODUCT_LEDGERS["SHOP"],
    *PRODUCT_LEDGERS["FLEXNZ"],
    *PRODUCT_LEDGERS["FLEX"],
)
TRAVEL_LEDGERS = PRODUCT_LEDGERS["ROAM"]

# For this product, the retail partner's offer depends on the dealer that originated the account.
MERCHANT_SPLIT_PRODUCT = "FLEXNZ"
DEALER_ARMS = {"LEAD": "RP_NZ_LEAD", "OTHER": "RP_NZ_OTHER"}
IS_LEAD_DEALER = "top_dealer_name IN ('Brindlewick', 'NZ Brindlewick')"

# Exclusions applied first in every waterfall. The labels appear in the waterfall charts.
STANDARD_EXCLUSIONS = (
    Rule("1.ACCT-NOT-ACTIVE-EXCL", "inactive = 1"),
    Rule("2.NON-MARKETABLE-AND-DNS-EXCL", "not_marketable = 1"),
    Rule("3.MISSING-CONTACT-EXCL", "missing_contact = 1"),
)

# Sub-segment labels for the spend-and-get campaigns, ordered from highest spend to inactive.
HIGH = "1.SCH_MORE_OVER_$500"
TIER_MEDIUM = "2.SCH_MORE_UNDER_$500"
LOW = "3.SCH_LESS"
TIER_INACTIVE = "4.SCH_INACTIVE"

GOLDEN_AUDIENCE = Audience(
    campaign_id="golden",
    period=Period("2023-11-01", "2023-11-30"),
    wash=WashConfig(
        products=("SHOP", "FLEX", "FLEXNZ"),
        exclusions=(
            *STANDARD_EXCLUSIONS,
            Rule("4.SPAMHAUS-INELIGIBLE-EXCL", "spam_ineligible = 1"),
            Rule("5.OTB-LESSTHAN-300-EXCL", "low_otb = 1"),
        ),
        passed_label="Total {product} Passed Wash",
        card_columns=("top_dealer_name", "crm_otb_amt"),
    ),
    segments=OfferConfig(
        purchases=PurchaseFilter(Period("2023-04-01", "2023-09-30"), SHOPPING_LEDGERS),
        scores=ScoreFilter(
            {"flex": ("FLEX", "FLEXNZ"), "shop": ("SHOP",)}, month="2022Nov"
        ),
        tiers=(
            Tier(
                HIGH,
                "spend >= 2000 OR y_sch_more_over_500 >= 0.85",
                offer="100",
                uplift=2000,
            ),
            Tier(
                TIER_MEDIUM,
                "spend > 1000 OR y_sch_more_under_500 >= 0.80",
                offer="100",
                uplift=1000,
            ),
            Tier(LOW, "spend > 0 OR y_sch_less >= 0.80", offer="50", uplift=500),
            Tier(TIER_INACTIVE, "true"),
        ),
    ),
    arms=Arms(
        drawn={"SCH": 0.5},
        strata=("crm_product",),
        rules=(
            *(
                Rule(f"RP_{name}", f"crm_product = '{name}'")
                for name in SCORE_MODELS
                if name != MERCHANT_SPLIT_PRODUCT
            ),
            Rule(DEALER_ARMS["LEAD"], IS_LEAD_DEALER),
        ),
        otherwise=DEALER_ARMS["OTHER"],
    ),
    control_share=0.1,
)

TRAVEL = Audience(
    campaign_id="travel",
    period=Period("2023-07-04", "2023-09-30"),
    wash=WashConfig(
        products=("ROAM",),
        exclusions=(
            *STANDARD_EXCLUSIONS,
            Rule("4.OTB-LESSTHAN-300-EXCL", "low_otb = 1"),
        ),
        card_columns=("crm_otb_amt",),
    ),
    segments=OfferConfig(
        purchases=PurchaseFilter(Period("2022-04-01", "2023-03-30"), TRAVEL_LEDGERS),
        measure="international_quarterly",
        scores=ScoreFilter({"roam": ()}, distinct=False),
        tiers=(
            Tier(
                HIGH,
                "spend >= 2000 OR y_sch_more_over_500 >= 0.80",
                offer="150",
                uplift=2000,
            ),
            Tier(
                TIER_MEDIUM,
                "spend > 1001 OR y_sch_more_under_500 >= 0.80",
                offer="100",
                uplift=1500,
            ),
            Tier(
                LOW,
                "(spend > 0 AND spend < 1000) OR y_sch_less >= 0.70",
                offer="50",
                uplift=1200,
            ),
            Tier(TIER_INACTIVE, "spend = 0 OR y_sch_no >= 0.70", offer="50", flat=1000),
        ),
    ),
    arms=Arms(otherwise="Scheme"),
    control_share=0.4,
    seed_cell=("subseg",),
    fixed={"crm_product_variant": ""},
)

RATE_AUDIENCE = Audience(
    campaign_id="rate",
    period=Period("2024-02-26", "2024-03-25"),
    wash=WashConfig(
        products=("ROAM",),
        consent="dns_digital_flag = 'I' AND email_optout = 'I'",
        activity=PurchaseFilter(
            Period("2023-01-01", "2023-12-31"), TRAVEL_LEDGERS, positive_only=False
        ),
        exclusions=(
            *STANDARD_EXCLUSIONS,
            Rule("4.NON-TRANSACTORS", "non_transactor = 1"),
        ),
        card_columns=("beco_grade",),
    ),
    segments=ColumnSubsegments(excluded=("CR4", "CR5")),
    arms=Arms(drawn={"IR": 0.5, "IF3": 0.5}, strata=("crm_product",), otherwise="IF6"),
    control_share=0.1,
    control_strata=("seg",),
    seed_cell=("seg",),
    seed_sets=ACTIVATION_SEEDS,
    layout=RATE_OFFER_LAYOUT,
    fixed={"crm_product_variant": "", "threshold": "", "offer": "", "channel": "EDM"},
)

AUDIENCES = (GOLDEN_AUDIENCE, TRAVEL, RATE_AUDIENCE)
CAMPAIGN_AUDIENCES = {audience.campaign_id: audience for audience in AUDIENCES}
CAMPAIGN_PERIODS = {audience.campaign_id: audience.period for audience in AUDIENCES}

# Each report's `threshold_names` maps its sub-segments to their dashboard labels.
GOLDEN_REPORT = Report(
    campaign_code="golden",
    program=Program("SpendGet", "Golden23"),
    period=GOLDEN_AUDIENCE.period,
    threshold_names={
        HIGH: "A. Avg Mthly + $2,000",
        TIER_MEDIUM: "B. Avg Mthly + $1,000",
        LOW: "C. Avg Mthly + $500",
    },
)

TRAVEL_REPORT = Report(
    campaign_code="travel",
    program=Program("SpendGet", "Travel23"),
    period=TRAVEL.period,
    launch_group="SG-ROAM23",
    threshold_names={
        HIGH: "A. Avg Mthly + $2,000",
        TIER_MEDIUM: "B. Avg Mthly + $1,500",
        LOW: "C. Avg Mthly + $1,200",
        TIER_INACTIVE: "D. $1,000",
    },
    action_labels={
        "email": {**ACTION_LABELS["email"], "first_optout_dt": "70. email opt_out"},
        "sms": {**ACTION_LABELS["sms"], "first_optout_dt": "71. sms opt_out"},
    },
)

RATE_REPORT = Report(
    campaign_code="rate",
    program=Program("Utilisation", "Applications"),
    period=Period("2024-02-27", "2024-03-08"),
    subsegment="seg",
    threshold_names={
        "IR": "1.99% IR TILL 11SEP",
        "IF3": "INTEREST FREE 3 MONTHS TILL 11JUN",
        "IF6": "INTEREST FREE 6 MONTHS TILL 11SEP",
    },
    fixed={"spend_qualified_flag": "N"},
)

REPORTS = (GOLDEN_REPORT, TRAVEL_REPORT, RATE_REPORT)
CAMPAIGN_REPORTS = {report.campaign_code: report for report in REPORTS}

ONBOARDING_JOURNEY = JourneyConfig(
    launch_date=date(2023, 8, 7),
    products=("SHOP", "FLEX", "FLEXNZ", "ROAM"),
    approved_merchants=("Brindlewick", "Quorvale", "Oakenmere", "Lumavox", "Vexley's"),
    phone_wallets=("WalletA", "WalletB", "WalletC", "WalletD", "WalletE"),
)
ONBOARDING_PROGRAM = Program("Onboarding", "Lifecycle")
FIRST_ONBOARDING_EMAIL_DATE = date(2023, 8, 10)

# Dashboard labels for the actions in the onboarding email log. The link name patterns use the LIKE
# single-character wildcard `_` because word separators vary between templates.
EMAIL_SENT = "1. Email Sent"
APP_CLICK = "31. Get the App Click"
WALLET_CLICK = "33. Digital Wallet Page Click"
PAY_BILL_CLICK = "35. Pay Bill Click"
ONBOARDING_ACTIONS = (
    Rule(EMAIL_SENT, "event_type = 'sent'"),
    Rule("2. Email Unique Open", "event_type = 'open'"),
    Rule("30. Unique Click", "event_type = 'click'"),
    Rule(APP_CLICK, "event_type = 'click' AND offer_name LIKE 'Get_the_app%'"),
    Rule(
        "32. Where to Shop Page Click",
        "event_type = 'click' AND offer_name LIKE 'Tell_me_more%'",
    ),
    Rule(WALLET_CLICK, "event_type = 'click' AND offer_name LIKE 'Find_out_more%'"),
    Rule(
        "34. Ways to Pay Click",
        "event_type = 'click' AND offer_name LIKE 'Ways_to_pay%'",
    ),
    Rule(PAY_BILL_CLICK, "event_type = 'click' AND offer_name LIKE 'Pay_Bill%'"),
    Rule("36. Survey click", "event_type = 'click' AND offer_category LIKE 'Survey%'"),
    Rule("5. Email Bounce", "event_type = 'bounce'"),
    Rule("6. Email Opt_out", "event_type = 'opt_out'"),
    Rule("7. Email Skipped", "event_type = 'skipped'"),
)
