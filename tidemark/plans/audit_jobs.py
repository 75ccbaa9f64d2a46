"""The warehouse's data-quality checks on its raw tables, one job per check.

Each job reads one raw table and returns the audit's violations (empty = passed).
Thresholds and patterns are the warehouse's data-quality rules for those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timevars import utc_hour_of_epoch_seconds
from tidemark.operators import audits as A
from tidemark.sources.tables import Sources

# Marketing status values the source may send.
MARKETING_STATUSES = ("active", "inactive", "paused")
# Request methods the ordering app must never log.
FORBIDDEN_METHODS = ("TRACE", "CONNECT", "FETCH")
# Allowed request URLs: secure, or the legacy plain-http host.
ALLOWED_URL_PATTERNS = (r"^https://", r"^http://legacy\.")
# Emails the app must reject: local-only hosts, and any white space.
FORBIDDEN_EMAIL_PATTERNS = (r"@localhost$", r"\s")
# Accepted phone layouts (SQL LIKE).
PHONE_LIKE_PATTERNS = ("555-%", "(555)%", "+1555%")
# URLs that must not reach the API log (SQL LIKE): search queries and static assets.
FORBIDDEN_URL_LIKE_PATTERNS = ("%?q=%", "%/static/%")


def audit_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders with a NULL customer, waiter or business day."""
    return A.not_null(Sources(spark, sf_dir).dine_orders, ["customer_id", "waiter_id", "event_date"])


def audit_unique_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated order ids: the rank of every occurrence after the first."""
    return A.unique_values(Sources(spark, sf_dir).dine_orders, ["id"]).select(F.col("rank_id").cast("int"))


def audit_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Marketing rows whose status is not an accepted value (exact text)."""
    return A.accepted_values(Sources(spark, sf_dir).marketing_feed, "status", MARKETING_STATUSES)


def audit_number_of_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when at most 20 waiters have an id above 140."""
    return A.number_of_rows(Sources(spark, sf_dir).waiter_names, 20, condition=F.col("id") > 140)


def audit_forall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders closing before they open, or with a non-positive customer."""
    return A.forall(
        Sources(spark, sf_dir).dine_orders,
        [F.col("end_ts") >= F.col("start_ts"), F.col("customer_id") > 0],
    )


def audit_accepted_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines with a quantity outside 1..20."""
    return A.accepted_range(Sources(spark, sf_dir).order_lines, "quantity", 1, 20)


def audit_at_least_one(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when customer 1's registrations all lack an email."""
    return A.at_least_one(Sources(spark, sf_dir).diners, "email", condition=F.col("id") == 1)


def audit_not_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when dish 5's January price never changes."""
    cond = (F.col("id") == 5) & (F.col("event_date") < F.lit("2024-02-01").cast("date"))
    return A.not_constant(Sources(spark, sf_dir).menu_prices, "price", condition=cond)


def audit_not_empty_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Waiters whose name is the empty string."""
    return A.not_empty_string(Sources(spark, sf_dir).waiter_names, "name")


def audit_not_null_proportion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when at most 99% of registrations have an email."""
    return A.not_null_proportion(Sources(spark, sf_dir).diners, "email", 0.99)


def audit_not_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests with a forbidden method."""
    return A.not_accepted_values(Sources(spark, sf_dir).request_log, "method", FORBIDDEN_METHODS)


def audit_sequential_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order-line ids that do not follow the previous id by exactly one."""
    return A.sequential_values(Sources(spark, sf_dir).order_lines, "id", 1)


def audit_unique_combination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(dish, day) pairs listed more than once in the price table."""
    return A.unique_combination_of_columns(Sources(spark, sf_dir).menu_prices, ["id", "event_date"])


def audit_mutually_exclusive_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Production ledger records that are inverted, NULL, or overlap the next of their version."""
    ledger = Sources(spark, sf_dir).interval_ledger
    return A.mutually_exclusive_ranges(
        ledger, "start_ts", "end_ts", ["name", "version"],
        condition=~F.col("is_dev") & ~F.col("is_removed"), bucket_width=86_400_000,
    )


def audit_valid_uuid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registrations whose app id is not a version 1-5 UUID."""
    return A.valid_uuid(Sources(spark, sf_dir).diners, "external_id")


def audit_valid_http_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests whose method is not one of the nine upper-case HTTP methods."""
    return A.valid_http_method(Sources(spark, sf_dir).request_log, "method")


def audit_valid_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests whose url is not an absolute http, https or ftp address."""
    return A.valid_url(Sources(spark, sf_dir).request_log, "url")


def audit_valid_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registrations whose email is not local@host.tld."""
    return A.valid_email(Sources(spark, sf_dir).diners, "email")


def audit_match_regex_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests whose url matches none of the allowed patterns."""
    return A.match_regex_pattern_list(Sources(spark, sf_dir).request_log, "url", ALLOWED_URL_PATTERNS)


def audit_not_match_regex_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registrations whose email matches a forbidden pattern."""
    return A.not_match_regex_pattern_list(Sources(spark, sf_dir).diners, "email", FORBIDDEN_EMAIL_PATTERNS)


def audit_match_like_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registrations whose phone matches none of the accepted layouts."""
    return A.match_like_pattern_list(Sources(spark, sf_dir).diners, "phone", PHONE_LIKE_PATTERNS)


def audit_not_match_like_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests whose url matches a forbidden LIKE pattern."""
    return A.not_match_like_pattern_list(Sources(spark, sf_dir).request_log, "url", FORBIDDEN_URL_LIKE_PATTERNS)


def audit_z_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests whose latency is more than three sample deviations from the mean."""
    return A.z_score(Sources(spark, sf_dir).request_log, "latency_ms", 3)


def audit_string_length_between(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Waiters whose name is shorter than 3 or longer than 12 characters."""
    return A.string_length_between(Sources(spark, sf_dir).waiter_names, "name", 3, 12)


def audit_string_length_equal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registrations whose zip is not five characters."""
    return A.string_length_equal(Sources(spark, sf_dir).diners, "zip", 5)


def audit_stddev_in_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when the sample deviation of line quantity leaves 0.5..1.0."""
    return A.stddev_in_range(Sources(spark, sf_dir).order_lines, "quantity", 0.5, 1.0)


def audit_mean_in_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when mean request latency leaves 10..40 ms."""
    return A.mean_in_range(Sources(spark, sf_dir).request_log, "latency_ms", 10, 40)


def audit_kl_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when seat-hour and close-hour distributions of orders diverge beyond 0.01."""
    orders = Sources(spark, sf_dir).dine_orders
    return A.kl_divergence(
        orders, utc_hour_of_epoch_seconds("start_ts"), utc_hour_of_epoch_seconds("end_ts"), 0.01
    )


def audit_chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when request method and status code look independent (declared dependent)."""
    return A.chi_square(Sources(spark, sf_dir).request_log, "method", "status_code", 9.48773, dependent=True)


def orphan_lines(order_lines: DataFrame, dine_orders: DataFrame) -> DataFrame:
    """User-written audit: order lines whose order id never arrives (anti-join)."""
    return order_lines.join(dine_orders.select(F.col("id").alias("__oid")), F.col("order_id") == F.col("__oid"), "left_anti")


def custom_audit_orphan_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines whose order never arrives in the orders table."""
    src = Sources(spark, sf_dir)
    return A.custom_audit(orphan_lines, src.order_lines, src.dine_orders)


def order_audits() -> list[A.Audit]:
    """The audits attached to the orders table, with their blocking flags."""
    return [
        A.row_audit("not_null_customer", F.col("customer_id").isNull(), blocking=True),
        A.row_audit("not_null_event_date", F.col("event_date").isNull(), blocking=True),
        A.row_audit("forall_end_after_start", F.col("end_ts") < F.col("start_ts"), blocking=False),
        A.duplicate_rows_audit("unique_id", "id", blocking=False),
        A.row_audit("accepted_range_waiter", (F.col("waiter_id") < 1) | (F.col("waiter_id") > 150), blocking=False),
    ]


def audit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violation counts of the orders table's audits, all computed in one pass.

    Use :func:`tidemark.operators.audits.enforce` on the result to fail a load when a
    blocking audit has violations (non-blocking ones only warn).
    """
    return A.audit_report(Sources(spark, sf_dir).dine_orders, order_audits())


def audited_orders_load(spark: SparkSession, sf_dir: str) -> list[tuple[str, bool, int]]:
    """Run the orders audits and fail (raise) when a blocking one has violations."""
    return A.enforce(audit_report(spark, sf_dir))
