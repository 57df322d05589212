"""Named queries over a folder of raw shop exports.

Each function takes a ``SparkSession`` and the folder holding the five raw
Parquet tables (``raw_customers``, ``raw_products``, ``raw_orders``,
``raw_order_items``, ``raw_returns``) and returns a lazy ``DataFrame``.
Jobs that also write outputs put them under the session's output root (see
:mod:`shoplens.session`).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.numeric import month_key
from .operators import clean as C
from .operators import features as FE
from .operators import financials as FN
from .operators import insights as IS
from .operators import loyalty as LO
from .operators import measures as M
from .operators import reports as R
from .operators import sampling as SA
from .operators.relational import dedupe_keep_first
from .plans import modelling as ML
from .session import current_run, new_run_dir, publish_run


def _raw(spark: SparkSession, raw_dir: str) -> C.RawTables:
    return C.RawTables.read(spark, raw_dir)


def _star(spark: SparkSession, raw_dir: str) -> C.CleanStar:
    return C.clean_star(_raw(spark, raw_dir))


def _fin(star: C.CleanStar) -> DataFrame:
    return FN.order_financials(star.orders, star.order_items, star.products, star.returns)


def _fin_from_raw(raw: C.RawTables) -> DataFrame:
    """Order financials straight from the raw lines and returns.

    The joins start from the deduplicated orders, so lines and returns of
    unknown orders drop out there; skipping the separate orphan filters saves
    two scans of the order ids and gives the same rows.
    """
    partitions = raw.order_partitions()
    raw = raw.dealt(partitions, "order_items")
    orders = C.dedupe_orders(raw.orders, partitions)
    return FN.order_financials(orders, raw.order_items, raw.products, raw.returns)


def _session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


# --- cleaning -------------------------------------------------------------


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with canonical country spelling and blank channels set to 'unknown'."""
    return C.clean_customers(_raw(spark, raw_dir).customers)


def dedupe_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order: its first delivery (smallest ingest_seq), later deliveries ignored."""
    return C.dedupe_orders(_raw(spark, raw_dir).orders)


def clean_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines whose order exists; identical lines all kept."""
    return _star(spark, raw_dir).order_items


def clean_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return records whose order exists."""
    return _star(spark, raw_dir).returns


# --- financial layer ------------------------------------------------------


def item_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line revenue, cost of goods and units per order with kept lines."""
    star = _star(spark, raw_dir)
    return FN.item_rollup(star.order_items, star.products)


def category_order_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line revenue, cost of goods and units per (category, order)."""
    star = _star(spark, raw_dir)
    return FN.category_order_rollup(star.order_items, star.products)


def order_financials(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gross, cost, units, returns, net revenue and margin for every clean order."""
    return _fin_from_raw(_raw(spark, raw_dir))


# --- reports --------------------------------------------------------------


def monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, net revenue, AOV, gross margin and return rate per order month."""
    return R.monthly_trend(_fin_from_raw(_raw(spark, raw_dir)))


def channel_economics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, orders, net revenue and per-customer ratios per acquisition channel."""
    raw = _raw(spark, raw_dir)
    return R.channel_economics(C.clean_customers(raw.customers), _fin_from_raw(raw))


def category_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item revenue, pre-refund margin, orders and return rate per product category."""
    star = _star(spark, raw_dir)
    # The rollup holds known orders only, so returns of unknown ones find no partner.
    return R.category_margin(FN.category_order_rollup(star.order_items, star.products), _raw(spark, raw_dir).returns)


def cohort_repeat(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeat-purchase rate by the month of each customer's first completed order."""
    return R.cohort_repeat(_star(spark, raw_dir).orders)


def cohort_repeat_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohort repeat rate split by acquisition channel."""
    star = _star(spark, raw_dir)
    return R.cohort_repeat_by_channel(star.orders, star.customers)


def discount_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed orders and their averages per exact discount level."""
    return R.discount_efficiency(_fin_from_raw(_raw(spark, raw_dir)))


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 50 best customers by completed net revenue with dense ranks."""
    return R.top_customers(_fin_from_raw(_raw(spark, raw_dir)))


def customer_revenue_ranks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue rank of every customer, and how much revenue the customers up to it bring."""
    return R.customer_revenue_ranks(_fin_from_raw(_raw(spark, raw_dir)))


def kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row KPI summary over all orders."""
    return R.kpis(_fin_from_raw(_raw(spark, raw_dir)))


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of buying customers with two or more completed orders."""
    return R.repeat_purchase_rate(_star(spark, raw_dir).orders)


def chart_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Data behind the monthly-revenue and revenue-per-customer charts."""
    raw = _raw(spark, raw_dir)
    fin = _fin_from_raw(raw)
    return R.chart_series(R.monthly_trend(fin), R.channel_economics(C.clean_customers(raw.customers), fin))


def kpi_tiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five formatted dashboard tiles from the KPI row."""
    return R.kpi_tiles(R.kpis(_fin_from_raw(_raw(spark, raw_dir))))


def customer_order_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime completed-order summary per buying customer."""
    return R.customer_order_stats(_fin_from_raw(_raw(spark, raw_dir)))


def monthly_channel_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly trend split by acquisition channel."""
    raw = _raw(spark, raw_dir)
    return R.monthly_channel_trend(_fin_from_raw(raw), C.clean_customers(raw.customers))


def reconcile_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """KPI totals against the sums over months and over channels."""
    raw = _raw(spark, raw_dir)
    return R.reconcile_totals(_fin_from_raw(raw), C.clean_customers(raw.customers))


def late_order_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many days after the order day deliveries arrive, per order month."""
    return R.late_order_arrivals(_raw(spark, raw_dir).orders, _session_tz(spark))


def approx_active_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and an approximate distinct-customer count per month."""
    return R.approx_active_customers_by_month(_star(spark, raw_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of completed-order net revenue per month."""
    return R.approx_order_value_quantiles(_fin_from_raw(_raw(spark, raw_dir)))


# --- BI measures ----------------------------------------------------------


def bi_measures_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven BI measures over the whole star schema."""
    return M.bi_measures(_fin_from_raw(_raw(spark, raw_dir)))


def bi_measures_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven BI measures per order month."""
    fin = _fin_from_raw(_raw(spark, raw_dir)).withColumn("month", month_key(F.col("order_date")))
    return M.bi_measures(fin, by_order=["month"])


def bi_measures_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven BI measures per acquisition channel."""
    raw = _raw(spark, raw_dir)
    customers = C.clean_customers(raw.customers)
    return M.bi_measures(_fin_from_raw(raw), customers=customers, by_customer=["acquisition_channel"])


def bi_measures_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven BI measures per cleaned country."""
    raw = _raw(spark, raw_dir)
    customers = C.clean_customers(raw.customers)
    return M.bi_measures(_fin_from_raw(raw), customers=customers, by_customer=["country"])


def bi_measures_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven BI measures per order status (return-rate denominator over all statuses)."""
    return M.bi_measures(_fin_from_raw(_raw(spark, raw_dir)), by_order=["status"])


def bi_measures_by_segment_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven BI measures per customer segment and order month."""
    raw = _raw(spark, raw_dir)
    fin = _fin_from_raw(raw).withColumn("month", month_key(F.col("order_date")))
    customers = C.clean_customers(raw.customers)
    return M.bi_measures(fin, by_order=["month"], customers=customers, by_customer=["customer_segment"])


def bi_measures_by_return_reason(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven BI measures per return reason of the order."""
    star = _star(spark, raw_dir)
    fin = M.with_return_reason(_fin(star), star.returns)
    return M.bi_measures(fin, by_order=["return_reason"])


def bi_measures_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """BI measures for every drill-down of month, country, channel and segment."""
    raw = _raw(spark, raw_dir)
    fin = _fin_from_raw(raw).withColumn("month", month_key(F.col("order_date")))
    return M.bi_measures_cube(fin, C.clean_customers(raw.customers))


def bi_measures_filtered(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The measures per segment for orders that UK and German customers cancelled within twelve months."""
    raw = _raw(spark, raw_dir)
    fin = _fin_from_raw(raw).where("order_date BETWEEN DATE'2024-07-01' AND DATE'2025-06-30'")
    customers = C.clean_customers(raw.customers).where("country IN ('UK', 'Germany')")
    return M.bi_measures(fin, customers=customers, by_customer=["customer_segment"], status="cancelled")


# --- data quality ---------------------------------------------------------


# --- repeat-purchase modelling -------------------------------------------


def _training(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return FE.training_table(_fin_from_raw(raw), C.clean_customers(raw.customers))


def history_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-customer features from completed orders up to the cutoff."""
    return FE.history_features(_fin_from_raw(_raw(spark, raw_dir)))


def history_features_point_in_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History features counting only returns known at the cutoff."""
    raw = _raw(spark, raw_dir)
    return FE.history_features(_fin_from_raw(raw), returns=raw.returns, point_in_time=True)


def future_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who buy again after the cutoff, up to the target end."""
    return FE.future_label(_star(spark, raw_dir).orders)


def training_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History features, customer attributes and the repeat target."""
    return _training(spark, raw_dir)


def holdout_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seeded split into exactly 80% training rows and a 20% holdout."""
    return ML.split_training_table(_star(spark, raw_dir))[1]


def encode_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numeric features and one-hot levels learned from training rows."""
    return ML.prepare(_star(spark, raw_dir)).encoded.select("customer_id", "split", vector_to_array("features").alias("features"), "target")


def scale_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encoded features divided by their training population std."""
    return ML.prepare(_star(spark, raw_dir)).encoded.select("customer_id", "split", vector_to_array("scaled").alias("features"), "target")


def balanced_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Class-balancing weights of the training rows."""
    training, split = ML.split_training_table(_star(spark, raw_dir))
    train = training.join(split.where(F.col("split") == "train"), "customer_id")
    return FE.balanced_weights(train.select("customer_id", "target")).select(
        "customer_id", F.col("target").cast("int").alias("target"), "weight"
    )


def prevalence_baseline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Holdout scores equal to the training positive rate."""
    training, split = ML.split_training_table(_star(spark, raw_dir))
    return ML.baseline_scores(training.join(split, "customer_id"))


def fit_random_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Holdout scores of the balanced random forest."""
    return ML.forest_scores(ML.prepare(_star(spark, raw_dir)))


def feature_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far customers' features moved between the model's cutoff and the end of June 2025."""
    raw = _raw(spark, raw_dir)
    fin, customers = _fin_from_raw(raw), C.clean_customers(raw.customers)
    then, now = (FE.customer_features(fin, customers, d, raw.returns) for d in (FE.DEFAULT_CUTOFF, "2025-06-30"))
    return IS.feature_drift(then, now)


# --- warehouse, reporting and acceptance jobs ------------------------------


# --- incremental ingestion --------------------------------------------------

# Days merged per Spark job when replaying a whole history; each day is still
# its own batch with its own partition and commit record.
REPLAY_BATCHES_PER_COMMIT = 92


def _ingest_run_dir(spark: SparkSession, raw_dir: str, job: str) -> str:
    return new_run_dir(spark, raw_dir, job)


# --- sampling and stress tests ---------------------------------------------

LINE_ORDER = ["order_id", "product_id", "quantity", "unit_price"]


def weighted_sample_lines(spark: SparkSession, raw_dir: str, n: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Seeded sample of kept lines with replacement, weighted by quantity."""
    lines = _star(spark, raw_dir).order_items
    return SA.weighted_sample(lines, "quantity", n, seed, LINE_ORDER)


def weighted_pick_per_group(spark: SparkSession, raw_dir: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Seeded weighted picks of distinct products per category."""
    star = _star(spark, raw_dir)
    units = star.order_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    products = star.products.select("product_id", "category").join(units, "product_id")
    return SA.weighted_pick_per_group(products, "category", "product_id", "units", k, seed)


def corrupt_values(
    spark: SparkSession, raw_dir: str, k: int | None = None, mode: str = "upper", seed: int = 7
) -> DataFrame:
    """Customers with exactly k seeded country values re-cased or blanked."""
    customers = _raw(spark, raw_dir).customers
    if k is None:
        k = customers.count() // 100
    return SA.corrupt_values(customers, "country", "customer_id", k, mode, seed)


def inject_duplicates(spark: SparkSession, raw_dir: str, k: int = 1000, seed: int = 7) -> DataFrame:
    """Raw orders plus exact copies of k seeded rows."""
    orders = _raw(spark, raw_dir).orders
    return SA.inject_duplicates(orders, k, seed, ["ingest_seq", "order_id"])


# --- further reports ---------------------------------------------------------


def return_reason_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returned orders, refunds and shares per return reason."""
    raw = _raw(spark, raw_dir)
    return R.return_reason_mix(_fin_from_raw(raw), raw.returns)


def device_payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, net revenue and AOV per month, device and payment method."""
    return R.device_payment_mix(_fin_from_raw(_raw(spark, raw_dir)))


def rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles and a segment per customer."""
    return FE.rfm_segments(_fin_from_raw(_raw(spark, raw_dir)))


def revenue_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each month's net revenue changed after month end, by late orders and later refunds."""
    raw = _raw(spark, raw_dir)
    rollup = FN.item_rollup(raw.order_items, raw.products)
    first = dedupe_keep_first(raw.orders, ["order_id"], ["ingest_seq"])
    return IS.revenue_restatement(first, rollup, raw.returns, _session_tz(spark))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and revenue of every first-purchase month in each month since."""
    return IS.cohort_retention(_fin_from_raw(_raw(spark, raw_dir)))


def product_margin_leaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What discounts, refunds and costs take from each product's list-price value."""
    raw = _raw(spark, raw_dir)
    return IS.product_margin_leaks(C.dedupe_orders(raw.orders), raw.order_items, raw.products, raw.returns)


def bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five products most closely tied to each product in completed orders."""
    raw = _raw(spark, raw_dir)
    return IS.bought_together(C.dedupe_orders(raw.orders), raw.order_items)


def redelivery_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose last delivery differs from the first that counts, and the revenue at stake."""
    raw = _raw(spark, raw_dir)
    return IS.redelivery_impact(raw.orders, FN.item_rollup(raw.order_items, raw.products), raw.returns)


# --- loyalty --------------------------------------------------------------


def time_to_second_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How fast each channel's customers order again, recent customers counted as long as they were followed."""
    raw = _raw(spark, raw_dir)
    return LO.time_to_second_order(C.dedupe_orders(raw.orders), C.clean_customers(raw.customers))


def discount_payback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What customers bring within 180 days, by the discount on their first order."""
    return LO.discount_payback(_fin_from_raw(_raw(spark, raw_dir)))


def revenue_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each channel's change in revenue from the first half of 2024 to that of 2025, by cause."""
    raw = _raw(spark, raw_dir)
    before, after = ("2024-01-01", "2024-06-30"), ("2025-01-01", "2025-06-30")
    return LO.revenue_drivers(_fin_from_raw(raw), C.clean_customers(raw.customers), before, after)
