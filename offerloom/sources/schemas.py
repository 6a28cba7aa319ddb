"""Schemas of the warehouse tables.

Timestamps are in local time with no time zone, so they use `timestamp_ntz` and are never converted.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

ACCOUNT_ID = "cust_acct_appl_id"
CUSTOMER_ID = "customer_id"


def columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    # The card snapshot, one row per account. `crm_otb_amt` is the open-to-buy amount, `crm_mob` the months
    # on book, `ach_flag` the direct debit flag, and `beco_grade` the risk grade from CR1 (best) to CR5.
    "account_card": columns(
        cust_acct_appl_id=TEXT,
        customer_master_id=TEXT,
        clv_customer_id=TEXT,
        open_dt=DATE,
        crm_product=TEXT,
        crm_product_variant=TEXT,
        application_channel=TEXT,
        top_dealer_name=TEXT,
        mobileapp_link_flag=TEXT,
        crm_otb_amt=MONEY,
        crm_card_activation_flag=INT,
        ach_flag=TEXT,
        curr_bal_amt=MONEY,
        crm_card_activation_dt=TIMESTAMP,
        statuscurr=TEXT,
        crm_mob=INT,
        beco_grade=TEXT,
    ),
    # Contact details and credit limit, one row per account.
    "account_details": columns(
        cust_acct_appl_id=TEXT,
        crm_product=TEXT,
        crm_product_variant=TEXT,
        crm_account_active_flag=INT,
        first_name=TEXT,
        emailaddress=TEXT,
        gender=TEXT,
        creditlimit_amt=MONEY,
        curr_bal_amt=MONEY,
        stmt_pref_flag=TEXT,
    ),
    # The consent feed, which may have multiple rows per account. Opt-in values are 'I' (opted in) and 'O' (opted out).
    "account_eligibility": columns(
        cust_acct_appl_id=TEXT,
        marketable_cards_flag=TEXT,
        marketable_emob_flag=TEXT,
        serviceable_flag=TEXT,
        dns_digital_flag=TEXT,
        acma_optin=TEXT,
        spamhaus_optin=TEXT,
        email_optout=TEXT,
    ),
    # Posted transactions for all ledgers (`orgnbr`). Rows sharing a `txn_id` are redelivered duplicates.
    "card_txn": columns(
        txn_id=BIGINT,
        cust_acct_appl_id=TEXT,
        orgnbr=INT,
        trandate=DATE,
        crm_tran_type=TEXT,
        crm_amt_net=MONEY,
        mcc_group=TEXT,
        crm_merchant=TEXT,
        crm_pos_entry=TEXT,
        crm_intl_flag=INT,
        crm_mobilewallet_type=TEXT,
        load_dt=TIMESTAMP,
    ),
    # Cards provisioned to mobile wallets, from two source systems.
    "mobile_wallet": columns(
        cust_acct_appl_id=TEXT,
        source_system=TEXT,
        active_status=TEXT,
        wallet_type=TEXT,
        provision_date=TIMESTAMP,
    ),
    # Attempts to link an account to the mobile app.
    "account_link": columns(
        account_number=TEXT, event_date=TIMESTAMP, linking_type=TEXT
    ),
    # Customer service cases, from two source systems. `long_account` ends with the account ID.
    "service_case": columns(
        long_account=TEXT, source_system=TEXT, action_code=TEXT, create_dt=TIMESTAMP
    ),
    # Monthly propensity scores: the probabilities of no spend, an increase of up to or over 500, and a decrease.
    "propensity_score": columns(
        cust_acct_appl_id=TEXT,
        score_model=TEXT,
        crm_product=TEXT,
        year_month=TEXT,
        y_sch_no=DOUBLE,
        y_sch_more_under_500=DOUBLE,
        y_sch_more_over_500=DOUBLE,
        y_sch_less=DOUBLE,
    ),
    # Mailing platform launches. A campaign may have multiple launches under different names.
    "launch_state": columns(
        campaign_id=BIGINT,
        campaign_name=TEXT,
        marketing_strategy=TEXT,
        marketing_program=TEXT,
        launch_status=TEXT,
        launch_type=TEXT,
        launch_completed_dt=TIMESTAMP,
    ),
    # Raw email events, with event time (`event_captured_dt`) and ingestion time (`event_stored_dt`).
    "email_event": columns(
        customer_id=TEXT,
        campaign_id=BIGINT,
        event_type=TEXT,
        event_captured_dt=TIMESTAMP,
        offer_name=TEXT,
        offer_category=TEXT,
        event_stored_dt=TIMESTAMP,
    ),
    # One row per email or SMS contact, with a timestamp for each subsequent action.
    "contact_history": columns(
        customer_id=TEXT,
        channel=TEXT,
        campaign_id=BIGINT,
        campaign_name=TEXT,
        control_group=TEXT,
        sent_dt=TIMESTAMP,
        skipped_dt=TIMESTAMP,
        first_opened_dt=TIMESTAMP,
        first_activated_dt=TIMESTAMP,
        first_bounce_dt=TIMESTAMP,
        first_optout_dt=TIMESTAMP,
        marketing_strategy=TEXT,
        marketing_program=TEXT,
    ),
    # Members and results of past campaigns, as reported by an external system.
    "campaign_attribute": columns(
        customer_id=TEXT,
        campaign_code=TEXT,
        crm_product=TEXT,
        crm_product_variant=TEXT,
        seg=TEXT,
        subseg=TEXT,
        threshold=INT,
        offer=TEXT,
        control_group=TEXT,
        campaign_start_date=TEXT,
        campaign_end_date=TEXT,
        spend_up_to_date=MONEY,
        spending_post30days=MONEY,
        spending_post60days=MONEY,
        spending_post90days=MONEY,
        spend_or_not_flag=TEXT,
        spend_qualified_flag=TEXT,
        offer_activated_flag=TEXT,
        email_opened_flag=TEXT,
        offer_qualified_flag=TEXT,
    ),
    # One row per planned onboarding email, with the holdout the mailing platform applied. `sent_dt` is null if unsent.
    "onboarding_contact": columns(
        contact_id=BIGINT,
        customer_id=TEXT,
        campaign_id=BIGINT,
        control_group=TEXT,
        planned_dt=TIMESTAMP,
        sent_dt=TIMESTAMP,
    ),
}
