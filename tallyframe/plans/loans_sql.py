"""Independent SQL statements (DuckDB dialect) of the loan reports.

Each constant states what one report returns, over views named ``loan_orders``,
``loan_plan`` and ``loan_payments``. They are written the direct way, with a range
join instead of the running sum, so the tests can compare two different plans of the
same question.
"""

_PAID = """
inst AS (
    SELECT order_id, plan_at, max(CAST(plan_sum_total AS DECIMAL(18,2))) AS plan_sum_total
    FROM {plan} GROUP BY order_id, plan_at
),
pay AS (
    SELECT order_id, paid_at, CAST(paid_sum AS DECIMAL(18,2)) AS paid_sum
    FROM (SELECT DISTINCT order_id, paid_at, paid_sum FROM loan_payments WHERE paid_sum IS NOT NULL)
),
paid AS (
    SELECT i.order_id, i.plan_at, i.plan_sum_total,
           coalesce(sum(p.paid_sum), 0) AS paid_to_date, count(p.paid_sum) AS n_paid
    FROM inst i
    LEFT JOIN pay p ON p.order_id = i.order_id AND CAST(p.paid_at AS DATE) <= CAST(i.plan_at AS DATE)
    GROUP BY i.order_id, i.plan_at, i.plan_sum_total
)"""

_OVERDUE = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY plan_at) AS n_payment
    FROM paid {paid_filter}
),
overdue AS (
    SELECT n.order_id, n.plan_at,
           CAST(n.plan_sum_total - n.paid_to_date AS DECIMAL(18,2)) AS sum_diff,
           CAST(n.n_payment AS INTEGER) AS n_payment,
           o.closed_at, o.closed_at IS NOT NULL AS is_closed
    FROM numbered n LEFT JOIN loan_orders o ON o.order_id = n.order_id
    WHERE n.plan_sum_total - n.paid_to_date > 0.01
      AND (o.closed_at IS NULL OR o.closed_at >= n.plan_at)
      {as_of_filter}
)"""

_RESCALED_PLAN = """
rescaled_plan AS (
    SELECT order_id, plan_at,
           CAST(CASE WHEN order_id IN (3999990117, 3999990342, 3999990568, 3999990731, 3999990905, 3999991226)
                     THEN plan_sum_total / 100 ELSE plan_sum_total END AS DECIMAL(18,2)) AS plan_sum_total
    FROM loan_plan
)"""


def _with_overdue(select: str, as_of: bool = False, plan: str = "loan_plan") -> str:
    ctes = [_PAID.format(plan=plan)]
    if plan == "rescaled_plan":
        ctes.insert(0, _RESCALED_PLAN)
    ctes.append(
        _OVERDUE.format(
            paid_filter="" if as_of else "WHERE n_paid > 0",
            as_of_filter="AND n.plan_at <= TIMESTAMP '2022-12-08 00:00:00'" if as_of else "",
        )
    )
    return "WITH " + ",".join(ctes) + "\n" + select


OVERDUE_INSTALMENTS_SQL = _with_overdue("SELECT * FROM overdue")

OVERDUE_INSTALMENTS_AS_OF_SQL = _with_overdue("SELECT * FROM overdue", as_of=True)

PAID_TO_DATE_SQL = "WITH " + _PAID.format(plan="loan_plan") + """
SELECT order_id, plan_at, plan_sum_total, CAST(paid_to_date AS DECIMAL(28,2)) AS paid_to_date FROM paid"""

_COUNTS = """
SELECT is_closed, count(DISTINCT order_id) AS n_loans, count(*) AS n_overdue,
       CAST(sum(sum_diff) AS DECIMAL(28,2)) AS total_shortfall
FROM overdue GROUP BY is_closed"""

OVERDUE_COUNTS_BY_STATUS_SQL = _with_overdue(_COUNTS)

OVERDUE_COUNTS_BY_STATUS_AS_OF_SQL = _with_overdue(_COUNTS, as_of=True)

SHORTFALL_HISTOGRAM_SQL = _with_overdue("""
, bins AS (SELECT range AS b FROM range(0, 38))
, statuses AS (SELECT DISTINCT is_closed FROM overdue)
, counts AS (
    SELECT is_closed, least(CAST(floor((sum_diff - 250) / 250) AS INTEGER), 37) AS b, count(*) AS n
    FROM overdue WHERE sum_diff >= 250 AND sum_diff <= 9750 GROUP BY ALL
)
SELECT s.is_closed, CAST(250 + bins.b * 250 AS DECIMAL(18,2)) AS bin_start,
       CAST(250 + (bins.b + 1) * 250 AS DECIMAL(18,2)) AS bin_end, coalesce(c.n, 0) AS n
FROM statuses s CROSS JOIN bins LEFT JOIN counts c ON c.is_closed = s.is_closed AND c.b = bins.b""")

SHORTFALL_STATISTICS_SQL = _with_overdue("""
SELECT is_closed, avg(CAST(sum_diff AS DOUBLE)) AS mean,
       quantile_cont(CAST(sum_diff AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(sum_diff AS DOUBLE), 0.05) AS q05,
       quantile_cont(CAST(sum_diff AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(sum_diff AS DOUBLE), 0.75) AS q75,
       quantile_cont(CAST(sum_diff AS DOUBLE), 0.95) AS q95
FROM overdue GROUP BY is_closed""")

FIRST_OVERDUE_DISTRIBUTION_SQL = _with_overdue("""
, firsts AS (SELECT order_id, min(n_payment) AS f, count(*) AS c FROM overdue GROUP BY order_id)
, counts AS (SELECT f, sum(c) AS n FROM firsts GROUP BY f)
SELECT CAST(g.range AS INTEGER) AS first_n_payment, CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM range((SELECT min(f) FROM counts), (SELECT max(f) FROM counts) + 1) g
LEFT JOIN counts ON counts.f = g.range""")

FIRST_OVERDUE_PER_LOAN_SQL = _with_overdue("""
, firsts AS (SELECT order_id, min(n_payment) AS f FROM overdue GROUP BY order_id)
, counts AS (SELECT f, count(*) AS n FROM firsts GROUP BY f)
SELECT CAST(g.range AS INTEGER) AS first_n_payment, CAST(coalesce(counts.n, 0) AS BIGINT) AS n_loans
FROM range((SELECT min(f) FROM counts), (SELECT max(f) FROM counts) + 1) g
LEFT JOIN counts ON counts.f = g.range""")

_CONSECUTIVE = """
, pairs AS (
    SELECT order_id, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM overdue o2 WHERE o2.order_id = o1.order_id AND o2.n_payment = o1.n_payment - 1)) AS p
    FROM overdue o1 GROUP BY order_id
)
, consecutive AS (SELECT order_id, CAST(p + 1 AS BIGINT) AS n_consecutive FROM pairs WHERE p > 0)"""

CONSECUTIVE_OVERDUE_SQL = _with_overdue(_CONSECUTIVE + "\nSELECT * FROM consecutive")

CONSECUTIVE_OVERDUE_DISTRIBUTION_SQL = _with_overdue(_CONSECUTIVE + """
, counts AS (SELECT n_consecutive, count(*) AS n_loans FROM consecutive GROUP BY n_consecutive)
SELECT CAST(g.range AS BIGINT) AS n_consecutive, CAST(coalesce(counts.n_loans, 0) AS BIGINT) AS n_loans
FROM range((SELECT min(n_consecutive) FROM counts), (SELECT max(n_consecutive) FROM counts) + 1) g
LEFT JOIN counts ON counts.n_consecutive = g.range""")

LONGEST_OVERDUE_RUN_SQL = _with_overdue("""
, islands AS (
    SELECT order_id, n_payment - row_number() OVER (PARTITION BY order_id ORDER BY n_payment) AS island
    FROM overdue
)
, runs AS (SELECT order_id, island, count(*) AS len FROM islands GROUP BY ALL)
SELECT order_id, CAST(max(len) AS BIGINT) AS longest_run FROM runs GROUP BY order_id HAVING max(len) > 1""")

_TREND_COUNT = """
, daily AS (SELECT plan_at, count(*) AS n_overdue FROM overdue
            WHERE plan_at <= TIMESTAMP '2022-12-08 00:00:00' GROUP BY plan_at)
SELECT plan_at, n_overdue,
       CASE WHEN count(*) OVER w = 5 THEN avg(n_overdue) OVER w END AS rolling_mean
FROM daily WINDOW w AS (ORDER BY plan_at ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

_TREND_AMOUNT = """
, daily AS (SELECT plan_at, CAST(sum(sum_diff) AS DECIMAL(28,2)) AS total_shortfall FROM overdue
            WHERE plan_at <= TIMESTAMP '2022-12-08 00:00:00' GROUP BY plan_at)
SELECT plan_at, total_shortfall,
       CASE WHEN count(*) OVER w = 5 THEN CAST(avg(total_shortfall) OVER w AS DOUBLE) END AS rolling_mean
FROM daily WINDOW w AS (ORDER BY plan_at ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

OVERDUE_COUNT_TREND_SQL = _with_overdue(_TREND_COUNT)

OVERDUE_AMOUNT_TREND_SQL = _with_overdue(_TREND_AMOUNT)

OVERDUE_COUNT_TREND_AS_OF_SQL = _with_overdue(_TREND_COUNT, as_of=True)

OVERDUE_AMOUNT_TREND_AS_OF_SQL = _with_overdue(_TREND_AMOUNT, as_of=True)

OVERDUE_AMOUNT_TREND_RESCALED_SQL = _with_overdue(_TREND_AMOUNT, plan="rescaled_plan")

PEAK_DRILLDOWN_SQL = _with_overdue("""
, daily AS (SELECT plan_at, sum(sum_diff) AS total FROM overdue
            WHERE plan_at <= TIMESTAMP '2022-12-08 00:00:00' GROUP BY plan_at)
, peak AS (SELECT plan_at AS peak_at FROM daily ORDER BY total DESC, plan_at LIMIT 1)
SELECT o.order_id, peak.peak_at, o.sum_diff, CAST(lo.issued_sum AS DECIMAL(18,2)) AS issued_sum,
       inst.plan_at, inst.plan_sum_total
FROM overdue o JOIN peak ON o.plan_at = peak.peak_at
JOIN inst ON inst.order_id = o.order_id
LEFT JOIN loan_orders lo ON lo.order_id = o.order_id""")

PLAN_RESCALED_SQL = "WITH " + _RESCALED_PLAN + "\nSELECT * FROM rescaled_plan"

PLAN_DUPLICATE_DUE_DATES_SQL = """
SELECT order_id, plan_at, count(*) AS n_rows, count(DISTINCT plan_sum_total) AS n_totals,
       min(plan_sum_total) AS min_total, max(plan_sum_total) AS max_total
FROM loan_plan GROUP BY order_id, plan_at HAVING count(*) >= 2"""

MONEY_IN_CENTS_SQL = """
SELECT order_id, paid_at, CAST(CAST(paid_sum AS DECIMAL(18,2)) * 100 AS BIGINT) AS paid_cents
FROM loan_payments"""

ORDER_KEY_CHECK_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT order_id) AS n_distinct,
       count(*) = count(DISTINCT order_id) AS is_unique
FROM loan_orders"""

DUPLICATE_ROWS_SQL = """
SELECT 'loan_orders' AS "table", count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_orders)) AS n_repeats FROM loan_orders
UNION ALL
SELECT 'loan_plan', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_plan)) FROM loan_plan
UNION ALL
SELECT 'loan_payments', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_payments))
FROM loan_payments"""

LOAN_HISTORY_SQL = """
SELECT 'order' AS kind, order_id, created_at, put_at, closed_at, issued_sum,
       NULL::TIMESTAMP AS plan_at, NULL::DOUBLE AS plan_sum_total, NULL::TIMESTAMP AS paid_at, NULL::DOUBLE AS paid_sum
FROM loan_orders WHERE order_id = 3999990342
UNION ALL
SELECT 'plan', order_id, NULL, NULL, NULL, NULL, plan_at, plan_sum_total, NULL, NULL
FROM loan_plan WHERE order_id = 3999990342
UNION ALL
SELECT 'payment', order_id, NULL, NULL, NULL, NULL, NULL, NULL, paid_at, paid_sum
FROM loan_payments WHERE order_id = 3999990342"""

ORPHAN_PAYMENTS_SQL = """
SELECT order_id, count(*) AS n_payments,
       CAST(coalesce(sum(CAST(paid_sum AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS total_paid,
       min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM loan_payments WHERE order_id NOT IN (SELECT order_id FROM loan_orders WHERE order_id IS NOT NULL)
GROUP BY order_id"""

MISSCALED_PLAN_CANDIDATES_SQL = """
WITH largest AS (SELECT order_id, max(CAST(plan_sum_total AS DECIMAL(18,2))) AS max_plan_total
                 FROM loan_plan GROUP BY order_id)
SELECT l.order_id, CAST(o.issued_sum AS DECIMAL(18,2)) AS issued_sum, l.max_plan_total,
       CAST(l.max_plan_total AS DOUBLE) / CAST(CAST(o.issued_sum AS DECIMAL(18,2)) AS DOUBLE) AS ratio
FROM largest l JOIN loan_orders o ON o.order_id = l.order_id
WHERE CAST(o.issued_sum AS DECIMAL(18,2)) > 0
  AND CAST(l.max_plan_total AS DOUBLE) / CAST(CAST(o.issued_sum AS DECIMAL(18,2)) AS DOUBLE) > 10"""

DATE_ANOMALIES_SQL = """
SELECT 'loan_orders' AS "table", 'created_after_put' AS "check", count(*) FILTER (WHERE created_at > put_at) AS n,
       count(*) AS n_rows FROM loan_orders
UNION ALL
SELECT 'loan_payments', 'paid_after_snapshot', count(*) FILTER (WHERE paid_at > TIMESTAMP '2022-12-08 00:00:00'),
       count(*) FROM loan_payments
UNION ALL
SELECT 'loan_plan', 'due_after_snapshot', count(*) FILTER (WHERE plan_at > TIMESTAMP '2022-12-08 00:00:00'),
       count(*) FROM loan_plan"""

PAYMENT_ARRIVAL_ORDER_SQL = """
WITH ordered AS (SELECT paid_at, row_number() OVER () AS pos FROM loan_payments),
seen AS (
    SELECT paid_at, max(paid_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM ordered
)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE paid_at < prev) AS n_late,
       max(CASE WHEN paid_at < prev THEN epoch(prev) - epoch(paid_at) END) / 3600.0 AS max_delay_hours
FROM seen"""

INSTALMENT_SETTLEMENT_SQL = "WITH " + _PAID.format(plan="loan_plan") + """,
days AS (
    SELECT order_id, CAST(paid_at AS DATE) AS day, sum(paid_sum) OVER (PARTITION BY order_id ORDER BY CAST(paid_at AS DATE)) AS total
    FROM pay WHERE CAST(paid_at AS DATE) <= DATE '2022-12-08'
),
settled AS (
    SELECT i.order_id, i.plan_at, i.plan_sum_total, least(min(d.day), min(CAST(o.closed_at AS DATE))) AS settled_on
    FROM inst i
    LEFT JOIN days d ON d.order_id = i.order_id AND d.total >= i.plan_sum_total - 0.01
    LEFT JOIN loan_orders o ON o.order_id = i.order_id AND CAST(o.closed_at AS DATE) <= DATE '2022-12-08'
    GROUP BY i.order_id, i.plan_at, i.plan_sum_total
)
SELECT *, CAST(settled_on - CAST(plan_at AS DATE) AS INTEGER) AS days_late FROM settled"""

VINTAGE_CURVES_SQL = _with_overdue("""
, loans AS (
    SELECT order_id, CAST(date_trunc('month', put_at) AS DATE) AS vintage FROM loan_orders WHERE put_at < TIMESTAMP '2023-01-01 00:00:00'
), ages AS (
    SELECT vintage, unnest(range(CAST(date_diff('month', vintage, DATE '2022-12-01') AS BIGINT) + 1)) AS age, count(*) AS n_loans
    FROM loans GROUP BY vintage
)
SELECT a.vintage, CAST(a.age AS INTEGER) AS age, a.n_loans, count(DISTINCT v.order_id) AS n_overdue,
       count(DISTINCT v.order_id) / a.n_loans AS share_overdue
FROM ages a LEFT JOIN (SELECT l.vintage, o.order_id, o.plan_at FROM loans l JOIN overdue o USING (order_id)) v
  ON v.vintage = a.vintage AND date_diff('month', a.vintage, CAST(v.plan_at AS DATE)) <= a.age
GROUP BY a.vintage, a.age, a.n_loans""", as_of=True)
