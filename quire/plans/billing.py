"""Billing jobs: webhook deliveries into account state, and their reports.

The signing secret comes from the ``spark.quire.webhook.secret`` setting. Without it
the jobs use ``PLACEHOLDER_SECRET``, a non-secret key for sample data only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import billing as bill
from quire.operators import teams as team_ops
from quire.plans.common import Tables, write_table
from quire.session import as_of

SECRET_CONF = "spark.quire.webhook.secret"
#: Signing key of the sample delivery log; not a real credential.
PLACEHOLDER_SECRET = "whsec_dummy_signing_key_0000"


def signing_secret(spark: SparkSession) -> str:
    """The webhook signing key: ``spark.quire.webhook.secret`` or the placeholder."""
    return spark.conf.get(SECRET_CONF, None) or PLACEHOLDER_SECRET


def verify_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, event_id, outcome): accepted, method_not_allowed or bad_signature."""
    return bill.verify_deliveries(Tables(spark, data_dir).billing_events, signing_secret(spark))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per delivery whose body is a JSON object with a string type."""
    return bill.decode_events(Tables(spark, data_dir).billing_events)


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, event_type, route) for decoded events."""
    return bill.route_events(bill.decode_events(Tables(spark, data_dir).billing_events))


def price_to_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price and tier granted by each checkout and plan-change event."""
    t = Tables(spark, data_dir)
    return bill.price_to_tier(bill.decode_events(t.billing_events), t.subscriptions, t.prices)


def link_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer id of the latest customer.created event on accounts with its e-mail."""
    t = Tables(spark, data_dir)
    return bill.link_customers(t.accounts, bill.decode_events(t.billing_events))


def apply_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed checkouts: tier, subscription, status, period end and non-empty profile fields."""
    t = Tables(spark, data_dir)
    return bill.apply_checkouts(t.accounts, bill.decode_events(t.billing_events), t.subscriptions, t.prices)


def apply_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription updates: tier of the first item's price (else free), subscription, status, period end."""
    t = Tables(spark, data_dir)
    return bill.apply_plan_changes(t.accounts, bill.decode_events(t.billing_events), t.prices)


def trial_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose trial is about to end; one row per delivery, no state change."""
    return bill.trial_notices(bill.decode_events(Tables(spark, data_dir).billing_events))


def apply_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted subscriptions: free, canceled, no subscription or period end; customer id kept."""
    t = Tables(spark, data_dir)
    return bill.apply_cancellations(t.accounts, bill.decode_events(t.billing_events))


def apply_payment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed payments: past_due; the tier stays."""
    t = Tables(spark, data_dir)
    return bill.apply_payment_failures(t.accounts, bill.decode_events(t.billing_events))


def apply_payment_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments: active whatever the previous status; the tier stays."""
    t = Tables(spark, data_dir)
    return bill.apply_payment_successes(t.accounts, bill.decode_events(t.billing_events))


def billing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected, undecodable and retried deliveries per UTC day and reason."""
    return bill.billing_quarantine_report(Tables(spark, data_dir).billing_events, signing_secret(spark))


def billing_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified events per month and type, each event once, with its accepted deliveries."""
    return bill.billing_event_volume(Tables(spark, data_dir).billing_events, signing_secret(spark))


def subscription_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose stored subscription disagrees with the provider snapshot."""
    t = Tables(spark, data_dir)
    return bill.subscription_reconciliation(t.accounts, t.subscriptions, t.prices)


def account_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account state after each verified billing event that touched it."""
    t = Tables(spark, data_dir)
    events = write_table(bill.accepted_events(t.billing_events, signing_secret(spark)), "billing_accepted_events")
    return bill.account_history(t.accounts, events, t.subscriptions, t.prices)


def sync_accounts_from_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole billing job over the delivery log.

    1. Classify and decode every delivery once; write rejected and
       undecodable ones with their reason to a quarantine table.
    2. Replay accepted, decodable deliveries in seq order onto the accounts.
    3. Write the account snapshot as a new table version (a failed write
       fails the job).
    4. Append a team for every account whose tier became publisher and that
       owns none, and write the new team table version.

    Returns the written account snapshot.
    """
    t = Tables(spark, data_dir)
    secret = signing_secret(spark)
    raw = t.billing_events
    classified = write_table(bill.classify_deliveries(raw, secret), "billing_deliveries")
    write_table(classified.where(F.col("problem").isNotNull())
                .select("seq", "event_id", "received_at", F.col("problem").alias("reason")), "billing_quarantine")
    events = bill.accepted_events(raw, secret, classified)
    replayed = write_table(bill.replay_with_upgrades(t.accounts, events, t.subscriptions, t.prices), "account_changes")
    snapshot = write_table(replayed.drop("became_publisher"), "accounts")
    write_table(team_ops.with_publisher_teams(t.teams, replayed.where("became_publisher").select("user_id"), as_of(spark)), "teams")
    return snapshot


def checkout_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of checkout requests per month and price that led to a completed checkout."""
    from quire.operators.checkout import checkout_conversion as conversion

    t = Tables(spark, data_dir)
    events = bill.accepted_events(t.billing_events, signing_secret(spark))
    return conversion(t.checkout_requests, t.accounts, events, t.subscriptions)


def payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each failed payment ended: recovered, canceled or still open."""
    return bill.payment_recovery(bill.accepted_events(Tables(spark, data_dir).billing_events, signing_secret(spark)))


SUBSCRIPTION_RECONCILIATION_SQL = """
WITH r AS (
  SELECT a.user_id, a.stripe_subscription_id,
         CASE WHEN s.id IS NULL THEN ['missing']
              ELSE list_filter([CASE WHEN s.customer IS DISTINCT FROM a.stripe_customer_id THEN 'customer' END,
                                CASE WHEN s.status IS DISTINCT FROM a.subscription_status THEN 'status' END,
                                CASE WHEN p.tier IS DISTINCT FROM a.tier THEN 'tier' END], lambda x: x IS NOT NULL)
         END AS issues
  FROM accounts a
  LEFT JOIN subscriptions s ON s.id = a.stripe_subscription_id
  LEFT JOIN prices p ON p.price_id = s.price_id
  WHERE a.stripe_subscription_id IS NOT NULL AND a.stripe_subscription_id <> '')
SELECT * FROM r WHERE len(issues) > 0
"""


def tier_transitions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrades and downgrades per month from the verified delivery log."""
    t = Tables(spark, data_dir)
    classified = write_table(bill.classify_deliveries(t.billing_events, signing_secret(spark)), "billing_deliveries")
    events = bill.accepted_events(t.billing_events, signing_secret(spark), classified)
    return bill.tier_transitions_by_month(t.accounts, events, t.subscriptions, t.prices)
