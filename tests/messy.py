"""Generate a small test warehouse in which nearly every value is an edge case.

All names, addresses and malformed strings are synthetic. The data satisfies only the constraints
of the real tables: the two account snapshots have one row per ID, rows sharing a `txn_id` are exact
duplicates, and a few metadata columns are never null. One hot-key account has a third of all events.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

from offerloom.campaigns import HIGH, TIER_INACTIVE, LOW, TIER_MEDIUM

ACCOUNTS = [f"{number:016d}" for number in range(1, 241)] + [
    "",
    "7",
    "TEST_7",
    "0TEST0",
    "é" * 16,
]
HOT_KEY_ACCOUNT = ACCOUNTS[0]
UNKNOWN_ACCOUNTS = [None, "9" * 16, "TEST_SHOP_1", f"{HOT_KEY_ACCOUNT} "]

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'a "quote"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "Zoë 😀",
    "～",
]
PRODUCTS = ["SHOP", "FLEX", "FLEXNZ", "ROAM", "ROAM"]
DEALERS = [
    "Brindlewick",
    "NZ Brindlewick",
    "Quorvale NZ",
    "Vexley's",
    "HNZ ABC",
    "lumavox",
    "Lumavox ",
    " NNZ Z",
]
SCORES = [0.0, 0.1, 0.3, 0.5, 0.69, 0.7, 0.79, 0.8, 0.85, 1.0]
AMOUNTS = [
    "0.01",
    "0.05",
    "19.99",
    "100",
    "500",
    "500.01",
    "1000",
    "1000.50",
    "1001",
    "2000",
    "4000.01",
    "9000",
]
LINKS = [
    "Get_the_app",
    "Get the app now",
    "get_the_app",
    "Tell_me_more",
    "Find-out-more",
    "Ways_to_pay",
    "Pay\nBill",
]

# Start and end dates of the periods that the jobs filter on.
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in """2022-04-01 2022-06-30 2022-11-01 2022-11-30 2022-12-31 2023-03-30 2023-04-01 2023-04-05 2023-07-04
    2023-08-03 2023-08-07 2023-08-10 2023-09-30 2023-11-01 2023-11-02 2023-11-30 2023-12-31 2024-02-26 2024-03-08
    2024-03-25 2024-05-01 2024-05-31 2024-06-23 2024-06-30""".split()
]

# Campaign code -> (strategy, program, start date, end date).
CAMPAIGNS = {
    "golden": ("SpendGet", "Golden23", date(2023, 11, 1), date(2023, 11, 30)),
    "travel": ("SpendGet", "Travel23", date(2023, 7, 4), date(2023, 9, 30)),
    "rate": ("Utilisation", "Applications", date(2024, 2, 26), date(2024, 3, 8)),
}
MAILINGS = {
    1: ("Onboarding", "Lifecycle", "LCM_AU_01_Welcome_Email_A"),
    2: ("Onboarding", "Lifecycle", "LCM_AU_02_App"),
    3: ("SpendGet", "Travel23", "SG_ROAM23_Launch"),
    4: ("SpendGet", "Travel23", "SG_ROAM23_x_REMINDER"),
    5: ("SpendGet", "Golden23", "SG_Nov_EDM"),
    6: ("Service", None, "Notice"),
}


class RandomDataGenerator(random.Random):
    def mostly(self, typical: Any, *edge_cases: Any) -> Any:
        """Return `typical` (a random element if it is a list) with probability 5/6, otherwise None or an edge case."""
        if self.random() < 5 / 6:
            return self.choice(typical) if isinstance(typical, list) else typical
        return self.choice([None, *edge_cases])

    def flag(self, typical: str | list[str] = "Y") -> str | None:
        return self.mostly(typical, "N", "O", "y", "Y ", "")

    def account(self) -> str | None:
        return self.mostly(ACCOUNTS, *UNKNOWN_ACCOUNTS)

    def busy_account(self) -> str | None:
        return HOT_KEY_ACCOUNT if self.random() < 1 / 3 else self.account()

    def day(self, anchor_dates: Sequence[date] = BOUNDARY_DATES) -> date:
        return self.choice(anchor_dates) + timedelta(
            days=self.choice([-7, -3, -1, 0, 0, 0, 1, 3, 6, 7, 8])
        )

    def time(self, anchor_dates: Sequence[date] = BOUNDARY_DATES) -> datetime:
        time_of_day = self.choice(
            ["00:00:00", "00:00:00.000001", "02:30:00", "12:00:00.5", "23:59:59.999999"]
        )
        return datetime.fromisoformat(f"{self.day(anchor_dates)} {time_of_day}")

    def amount(self) -> Decimal | str | None:
        return self.mostly(
            [*AMOUNTS, *[Decimal(self.randrange(1, 300_000)) / 100] * 6], "0", "-25.10"
        )

    def rows(
        self, count: int, row_factory: Callable[[RandomDataGenerator], dict]
    ) -> list[dict]:
        return self.with_copies([row_factory(self) for _ in range(count)])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _make_card(dice: RandomDataGenerator, account_id: str) -> dict:
    return {
        "cust_acct_appl_id": account_id,
        "customer_master_id": dice.mostly(f"P{dice.randrange(200)}", ""),
        "clv_customer_id": dice.mostly(f"P{dice.randrange(200)}", ""),
        "open_dt": dice.mostly(dice.day()),
        "crm_product": dice.mostly(PRODUCTS, "STORE", "shop"),
        "crm_product_variant": dice.mostly(["Classic", "Plus"], ""),
        "application_channel": dice.mostly(
            ["Merchant", "Merchant", "Phone"], "merchant"
        ),
        "top_dealer_name": dice.mostly([*DEALERS, *DEALERS[:2] * 2], *EDGE_CASE_TEXTS),
        "mobileapp_link_flag": dice.flag(["Y", "N"]),
        "crm_otb_amt": dice.amount(),
        "crm_card_activation_flag": dice.mostly([0, 1], 2),
        "ach_flag": dice.flag(),
        "curr_bal_amt": dice.amount(),
        "crm_card_activation_dt": dice.mostly(dice.time()),
        "statuscurr": dice.mostly("OPEN", "ARREARS"),
        "crm_mob": dice.mostly([0, 11, 12, 40]),
        "beco_grade": dice.mostly(["CR1", "CR2", "CR3"], "CR4", "CR5", "cr4", ""),
    }


def _make_details(dice: RandomDataGenerator, account_id: str) -> dict:
    return {
        "cust_acct_appl_id": account_id,
        "crm_product": dice.mostly(PRODUCTS, "STORE", "ROAM ", ""),
        "crm_product_variant": dice.mostly(["Classic", "Plus"], ""),
        "crm_account_active_flag": dice.mostly(1, 0, -1, 2),
        "first_name": dice.mostly("Sam", *EDGE_CASE_TEXTS),
        "emailaddress": dice.mostly("sam@example.invalid", "", "null", '""'),
        "gender": dice.mostly(["F", "M"], "\\N"),
        "creditlimit_amt": dice.mostly(
            ["2499.50", "2499.49", "5000", "20000"], "400", "400.01", "-0.50"
        ),
        "curr_bal_amt": dice.mostly("100", "-3"),
        "stmt_pref_flag": dice.mostly(["E", "P"], ""),
    }


def _make_eligibility(dice: RandomDataGenerator) -> dict:
    flag_columns = ("marketable_cards_flag", "marketable_emob_flag", "serviceable_flag")
    opt_in_columns = (
        "dns_digital_flag",
        "acma_optin",
        "spamhaus_optin",
        "email_optout",
    )
    return {
        "cust_acct_appl_id": dice.choice([*ACCOUNTS, "9" * 16]),
        **{column: dice.mostly("Y", "N", "y") for column in flag_columns},
        **{column: dice.mostly("I", "O") for column in opt_in_columns},
    }


def _make_transaction(dice: RandomDataGenerator, txn_id: int) -> dict:
    return {
        "txn_id": txn_id,
        "cust_acct_appl_id": dice.busy_account(),
        "orgnbr": dice.mostly([160, 161, 450, 550, 330, 330, 330, 330], 700),
        "trandate": dice.mostly(dice.day(), date(1999, 12, 31)),
        "crm_tran_type": dice.mostly(
            "SCH", "RF", "RF", "CASH", "PAYMENT", "PAYMENT", "FEE", "sch"
        ),
        "crm_amt_net": dice.amount(),
        "mcc_group": dice.mostly(["FOOD", "FUEL", "TRAVEL"], "", "UNKNOWN"),
        "crm_merchant": dice.mostly(DEALERS, *EDGE_CASE_TEXTS),
        "crm_pos_entry": dice.mostly(["CARDNOTPRESENT_ONLINE", "CHIP"], ""),
        "crm_intl_flag": dice.mostly([0, 1, 1], 2),
        "crm_mobilewallet_type": dice.mostly(None, "WalletA", ""),
        "load_dt": dice.time(),
    }


def _make_wallet(dice: RandomDataGenerator) -> dict:
    return {
        "cust_acct_appl_id": dice.busy_account(),
        "source_system": dice.choice(["A", "A", "B", "B", ""]),
        "active_status": dice.flag(),
        "wallet_type": dice.mostly(["WalletA", "WalletE", "CardOnFile"], "walleta"),
        "provision_date": dice.mostly(dice.time()),
    }


def _make_link(dice: RandomDataGenerator) -> dict:
    return {
        "account_number": dice.busy_account(),
        "event_date": dice.mostly(dice.time()),
        "linking_type": dice.mostly("LINKED", "UNLINKED", "linked"),
    }


def _make_case(dice: RandomDataGenerator) -> dict:
    account_id = dice.busy_account()
    return {
        "long_account": dice.mostly(
            f"SYS{account_id}", account_id, f"SYS{account_id} ", "123"
        ),
        "source_system": dice.choice("AB"),
        "action_code": dice.mostly("SCPR", "scpr", "ADDR"),
        "create_dt": dice.mostly(dice.time()),
    }


def _make_score(dice: RandomDataGenerator) -> dict:
    model, product = dice.choice(
        [("shop", "SHOP"), ("flex", "FLEX"), ("flex", "FLEXNZ"), ("roam", "ROAM")]
    )
    probability_columns = (
        "y_sch_no",
        "y_sch_more_under_500",
        "y_sch_more_over_500",
        "y_sch_less",
    )
    return {
        "cust_acct_appl_id": dice.account(),
        "score_model": model,
        "crm_product": dice.mostly(product, "SHOP"),
        "year_month": dice.mostly("2022Nov", "2022NOV", "2023Mar"),
        **{
            column: dice.mostly([*SCORES, *SCORES[:5]], float("nan"), 1.5, -0.1)
            for column in probability_columns
        },
    }


def _make_launch(dice: RandomDataGenerator) -> dict:
    campaign_id = dice.choice(list(MAILINGS))
    strategy, program, name = MAILINGS[campaign_id]
    return {
        "campaign_id": campaign_id,
        "campaign_name": dice.mostly(
            [name, name, f"{name}_v2"], "", "SG_ROAM23", "__ _ "
        ),
        "marketing_strategy": dice.mostly(strategy),
        "marketing_program": dice.mostly(program),
        "launch_status": dice.mostly(["C", "S"], "F"),
        "launch_type": dice.mostly(["S", "P", "R"], "T"),
        "launch_completed_dt": dice.mostly(
            dice.time([date(2023, 7, 4), date(2023, 9, 23)])
        ),
    }


def _make_email_event(dice: RandomDataGenerator) -> dict:
    event_time = dice.time(BOUNDARY_DATES[10:14])
    ingestion_delays = [
        timedelta(),
        timedelta(hours=-1),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
    ]
    return {
        "customer_id": dice.busy_account(),
        "campaign_id": dice.mostly([1, 1, 2, 5, 6], 99),
        "event_type": dice.choice(
            [
                *["sent", "open", "click"] * 4,
                "bounce",
                "bounce",
                "opt_out",
                "skipped",
                "Sent",
            ]
        ),
        "event_captured_dt": dice.mostly(event_time, event_time),
        "offer_name": dice.mostly(LINKS, *EDGE_CASE_TEXTS),
        "offer_category": dice.mostly(None, "Survey 1", "survey"),
        "event_stored_dt": event_time + dice.choice(ingestion_delays),
    }


def _make_contact(dice: RandomDataGenerator) -> dict:
    strategy, program, *campaign_dates = dice.choice(list(CAMPAIGNS.values()))
    event_time_columns = (
        "skipped_dt",
        "first_opened_dt",
        "first_activated_dt",
        "first_bounce_dt",
        "first_optout_dt",
    )
    return {
        "customer_id": dice.busy_account(),
        "channel": dice.choice(["email", "email", "email", "sms", "sms", "Email"]),
        "campaign_id": dice.mostly([3, 4, 5]),
        "campaign_name": dice.mostly("SG_Nov_EDM", "AB", "", "A_B_", "Ä_É"),
        "control_group": dice.flag("N"),
        "sent_dt": dice.mostly(dice.time(campaign_dates)),
        **{
            column: dice.choice([None, dice.time(campaign_dates)])
            for column in event_time_columns
        },
        "marketing_strategy": dice.mostly(strategy, strategy),
        "marketing_program": dice.mostly(program, program.lower()),
    }


def _make_member(dice: RandomDataGenerator) -> dict:
    code, (_, _, start, end) = dice.choice(list(CAMPAIGNS.items()))
    amount_columns = (
        "spend_up_to_date",
        "spending_post30days",
        "spending_post60days",
        "spending_post90days",
    )
    flag_names = (
        "spend_or_not",
        "spend_qualified",
        "offer_activated",
        "email_opened",
        "offer_qualified",
    )
    return {
        "customer_id": dice.account(),
        "campaign_code": dice.choice([code] * 30 + ["Golden"]),
        "crm_product": dice.mostly(PRODUCTS[:3], ""),
        "crm_product_variant": dice.mostly("Classic", ""),
        "seg": dice.mostly(
            ["IR", "IF3", "IF6"] if code == "rate" else ["SCH", "RP_SHOP"], ""
        ),
        "subseg": dice.mostly([HIGH, TIER_MEDIUM, LOW, TIER_INACTIVE], ""),
        "threshold": dice.mostly(
            [1000, 1001, 1199, 1200, 1499, 1500, 1999, 2000, 3000, 4000, 6000, 6001],
            0,
            -150,
        ),
        "offer": dice.mostly(["50", "100"], "", "007", "1234567", "50\n", "-5", "５０"),
        "control_group": dice.flag(["N", "N", "Y"]),
        "campaign_start_date": dice.mostly(
            str(start), "", "2023-02-30", "2023-7-4", f"{start}\n", "01/11/2023"
        ),
        "campaign_end_date": dice.mostly(
            str(end), f" {end}", f"{end} 00:00:00", "2020-01-01", "2025-01-01"
        ),
        **{column: dice.amount() for column in amount_columns},
        **{f"{name}_flag": dice.flag(["Y", "N"]) for name in flag_names},
    }


def _make_planned_email(dice: RandomDataGenerator, contact_id: int) -> dict:
    return {
        "contact_id": contact_id,
        "customer_id": dice.busy_account(),
        "campaign_id": dice.mostly([1, 2]),
        "control_group": dice.flag(["N", "N", "Y"]),
        "planned_dt": dice.mostly(dice.time()),
        "sent_dt": dice.choice([dice.time(), None]),
    }


@functools.cache
def messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name. Row order is arbitrary."""
    rng = RandomDataGenerator(seed)
    return {
        "account_card": [
            _make_card(rng, account_id)
            for account_id in ACCOUNTS
            if rng.random() < 0.95
        ],
        "account_details": [
            _make_details(rng, account_id)
            for account_id in ACCOUNTS
            if rng.random() < 0.95
        ],
        "account_eligibility": rng.rows(450, _make_eligibility),
        "card_txn": rng.with_copies(
            [_make_transaction(rng, txn_id) for txn_id in range(5000)]
        ),
        "mobile_wallet": rng.rows(500, _make_wallet),
        "account_link": rng.rows(400, _make_link),
        "service_case": rng.rows(500, _make_case),
        "propensity_score": rng.rows(400, _make_score),
        "launch_state": rng.rows(90, _make_launch),
        "email_event": rng.rows(4000, _make_email_event),
        "contact_history": rng.rows(1200, _make_contact),
        "campaign_attribute": rng.rows(700, _make_member),
        "onboarding_contact": rng.with_copies(
            [_make_planned_email(rng, contact_id) for contact_id in range(400)]
        ),
    }
