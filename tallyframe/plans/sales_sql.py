"""Independent SQL statements (DuckDB dialect) of the deal-sheet reports, over a view
named ``deal_sheet``. Sections are found with a running maximum of header positions
over each whole workbook, a different plan from the blocked fill of the Spark job."""

# Russian month names in the nominative case, January to December.
_MONTH_NAMES = ("Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
                "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь")
_MONTHS = "[" + ", ".join(f"'{m}'" for m in _MONTH_NAMES) + "]"
_LABEL = "(" + "|".join(_MONTH_NAMES) + ") [0-9]{4}"

_SECTIONS = f"""
marked AS (
    SELECT *, (status IS NOT NULL AND client_id IS NULL AND sum IS NULL AND sale IS NULL
               AND new_current IS NULL AND document IS NULL AND receiving_date IS NULL
               AND unnamed_9 IS NULL AND unnamed_10 IS NULL) AS is_header
    FROM deal_sheet
),
filled AS (
    SELECT *, max(CASE WHEN is_header THEN row_no END) OVER (
        PARTITION BY source ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_row_no
    FROM marked
),
headers AS (
    SELECT source, row_no AS header_row_no, status AS label,
           CASE WHEN regexp_full_match(status, '{_LABEL}')
                THEN make_date(CAST(split_part(status, ' ', 2) AS INTEGER),
                               list_position({_MONTHS}, split_part(status, ' ', 1)), 1) END AS report_date
    FROM marked WHERE is_header
)"""

_DEALS = _SECTIONS + """,
deals AS (
    SELECT f.source, f.row_no, CAST(f.client_id AS BIGINT) AS client_id, CAST(f.sum AS DECIMAL(18,2)) AS sum,
           f.status,
           CASE WHEN f.status = 'ВНУТРЕННИЙ' THEN NULL ELSE f.sale END AS sale,
           CASE WHEN f.status = 'ВНУТРЕННИЙ' THEN NULL ELSE f.new_current END AS new_current,
           CASE WHEN f.status = 'ВНУТРЕННИЙ' THEN NULL ELSE f.document END AS document,
           CASE WHEN f.status = 'ВНУТРЕННИЙ' THEN NULL
                WHEN regexp_full_match(f.receiving_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_cast(f.receiving_date AS TIMESTAMP) END AS receiving_date,
           h.report_date
    FROM filled f LEFT JOIN headers h ON h.source = f.source AND h.header_row_no = f.header_row_no
    WHERE NOT f.is_header
)"""


def _with_deals(select: str) -> str:
    return "WITH " + _DEALS + "\n" + select


_NOT_OVERDUE = "status IS DISTINCT FROM 'ПРОСРОЧЕНО'"

DEALS_SQL = _with_deals("SELECT * FROM deals")

SECTIONS_SQL = "WITH " + _SECTIONS + """
SELECT h.source, h.header_row_no AS row_no, h.label, h.report_date,
       (SELECT count(*) FROM filled f WHERE f.source = h.source AND f.header_row_no = h.header_row_no
        AND NOT f.is_header) AS n_rows
FROM headers h"""

EMPTY_COLUMNS_SQL = """
SELECT column_name FROM (
    UNPIVOT (SELECT count(source) AS source, count(row_no) AS row_no, count(client_id) AS client_id,
                    count(sum) AS sum, count(status) AS status, count(sale) AS sale,
                    count(new_current) AS new_current, count(document) AS document,
                    count(receiving_date) AS receiving_date, count(unnamed_9) AS unnamed_9,
                    count(unnamed_10) AS unnamed_10 FROM deal_sheet)
    ON COLUMNS(*) INTO NAME column_name VALUE n
) WHERE n = 0"""

NULL_COUNTS_SQL = """
SELECT column_name, n_null FROM (
    UNPIVOT (SELECT count(*) - count(source) AS source, count(*) - count(row_no) AS row_no,
                    count(*) - count(client_id) AS client_id, count(*) - count(sum) AS sum,
                    count(*) - count(status) AS status, count(*) - count(sale) AS sale,
                    count(*) - count(new_current) AS new_current, count(*) - count(document) AS document,
                    count(*) - count(receiving_date) AS receiving_date, count(*) - count(unnamed_9) AS unnamed_9,
                    count(*) - count(unnamed_10) AS unnamed_10 FROM deal_sheet)
    ON COLUMNS(*) INTO NAME column_name VALUE n_null
)"""

OVERVIEW_SQL = """
WITH counts AS (
    UNPIVOT (SELECT count(source) AS source, count(row_no) AS row_no, count(client_id) AS client_id,
                    count(sum) AS sum, count(status) AS status, count(sale) AS sale,
                    count(new_current) AS new_current, count(document) AS document,
                    count(receiving_date) AS receiving_date, count(unnamed_9) AS unnamed_9,
                    count(unnamed_10) AS unnamed_10 FROM deal_sheet)
    ON COLUMNS(*) INTO NAME column_name VALUE n_non_null
),
types AS (
    SELECT * FROM (VALUES ('source', 'string'), ('row_no', 'bigint'), ('client_id', 'double'),
        ('sum', 'double'), ('status', 'string'), ('sale', 'string'), ('new_current', 'string'),
        ('document', 'string'), ('receiving_date', 'string'), ('unnamed_9', 'double'),
        ('unnamed_10', 'string')) t(column_name, data_type)
)
SELECT c.column_name, t.data_type, (SELECT count(*) FROM deal_sheet) AS n_rows, c.n_non_null
FROM counts c JOIN types t USING (column_name)"""

STATUS_DISTINCT_SQL = _with_deals("""
SELECT status, arg_min(source, (source, row_no)) AS first_source, arg_min(row_no, (source, row_no)) AS first_row_no,
       count(*) AS n
FROM deals GROUP BY status""")

SUM_SUMMARY_SQL = _with_deals("""
SELECT report_date, count(*) AS n_deals, count(sum) AS n_sum,
       CAST(coalesce(sum(sum), 0) AS DECIMAL(28,2)) AS total, avg(CAST(sum AS DOUBLE)) AS mean,
       min(sum) AS min_sum, max(sum) AS max_sum, stddev_samp(CAST(sum AS DOUBLE)) AS std
FROM deals GROUP BY report_date""")

MONTH_REVENUE_SQL = _with_deals(f"""
SELECT CAST(coalesce(sum(sum), 0) AS DECIMAL(28,2)) AS revenue
FROM deals WHERE report_date = DATE '2021-07-01' AND {_NOT_OVERDUE}""")

CUMULATIVE_REVENUE_SQL = _with_deals(f"""
SELECT source, row_no, sum,
       CASE WHEN sum IS NOT NULL THEN CAST(coalesce(sum(sum) OVER (ORDER BY source, row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,2)) END AS running_revenue
FROM deals WHERE report_date = DATE '2021-07-01' AND {_NOT_OVERDUE}""")

CUMULATIVE_REVENUE_ALL_PERIODS_SQL = _with_deals(f"""
SELECT report_date, source, row_no, sum,
       CASE WHEN sum IS NOT NULL THEN CAST(coalesce(sum(sum) OVER (ORDER BY report_date, source, row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,2)) END AS running_revenue
FROM deals WHERE report_date IS NOT NULL AND {_NOT_OVERDUE}""")

REVENUE_BY_MONTH_SQL = _with_deals(f"""
SELECT report_date, CAST(coalesce(sum(sum) FILTER (WHERE {_NOT_OVERDUE}), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE {_NOT_OVERDUE}) AS n_deals
FROM deals WHERE report_date IS NOT NULL GROUP BY report_date""")

MANAGER_RANKING_SQL = _with_deals("""
, per_manager AS (
    SELECT sale, CAST(coalesce(sum(sum), 0) AS DECIMAL(28,2)) AS revenue
    FROM deals WHERE report_date = DATE '2021-09-01' AND sale IS NOT NULL GROUP BY sale
)
SELECT sale, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, sale COLLATE "C") AS INTEGER) AS rank
FROM per_manager""")

DEAL_TYPE_MIX_SQL = _with_deals("""
SELECT new_current, count(*) AS n FROM deals
WHERE report_date = DATE '2021-10-01' AND new_current IS NOT NULL GROUP BY new_current""")

DOCUMENT_COUNTS_SQL = _with_deals("""
SELECT document, count(*) AS n FROM deals
WHERE report_date = DATE '2021-06-01' AND document IS NOT NULL GROUP BY document""")

MAY_ORIGINALS_RECEIVED_JUNE_SQL = _with_deals("""
SELECT count(*) AS n FROM deals
WHERE report_date = DATE '2021-05-01' AND document = 'оригинал'
  AND receiving_date >= TIMESTAMP '2021-06-01 00:00:00' AND receiving_date < TIMESTAMP '2021-07-01 00:00:00'""")

NEW_DEAL_BONUS_CANDIDATES_SQL = _with_deals("""
SELECT source, row_no, sale, sum, report_date, receiving_date FROM deals
WHERE new_current = 'новая' AND status = 'ОПЛАЧЕНО' AND report_date < DATE '2021-07-01'
  AND date_trunc('month', receiving_date) = date_trunc('month', report_date)""")

_CARRYOVER = f"""
SELECT source, row_no, sale, status, sum, report_date, receiving_date FROM deals
WHERE new_current = 'текущая' AND {_NOT_OVERDUE} AND report_date < DATE '2021-07-01'
  AND receiving_date > TIMESTAMP '2021-07-01 00:00:00'"""

CARRYOVER_DEALS_SQL = _with_deals(_CARRYOVER)

BONUS_CARRYOVER_SQL = _with_deals(f"""
, carry AS ({_CARRYOVER})
SELECT sale, CAST(coalesce(sum(sum * CASE WHEN sum > 10000 THEN 0.05 ELSE 0.03 END), 0) AS DOUBLE) AS bonus
FROM carry WHERE sale IS NOT NULL GROUP BY sale""")

BONUS_CARRYOVER_FULL_RULES_SQL = _with_deals(f"""
, rated AS (
    SELECT sale, sum,
           CASE WHEN new_current = 'новая' AND status = 'ОПЛАЧЕНО' THEN 0.07
                WHEN new_current = 'текущая' AND {_NOT_OVERDUE} THEN CASE WHEN sum > 10000 THEN 0.05 ELSE 0.03 END
           END AS rate
    FROM deals
    WHERE report_date < DATE '2021-07-01' AND document = 'оригинал'
      AND receiving_date >= TIMESTAMP '2021-07-01 00:00:00'
)
SELECT sale, CAST(coalesce(sum(sum * rate), 0) AS DOUBLE) AS bonus
FROM rated WHERE rate IS NOT NULL AND sale IS NOT NULL GROUP BY sale""")

ADJACENT_DUPLICATES_SQL = "WITH " + _SECTIONS + """
, deals AS (SELECT * FROM marked WHERE NOT is_header)
SELECT d.source, d.row_no, p.row_no AS previous_row_no, d.client_id, d.sum, d.status, d.sale
FROM deals d JOIN deals p ON p.source = d.source AND p.row_no = d.row_no - 1
WHERE d.client_id IS NOT DISTINCT FROM p.client_id AND d.sum IS NOT DISTINCT FROM p.sum
  AND d.status IS NOT DISTINCT FROM p.status AND d.sale IS NOT DISTINCT FROM p.sale
  AND d.new_current IS NOT DISTINCT FROM p.new_current AND d.document IS NOT DISTINCT FROM p.document
  AND d.receiving_date IS NOT DISTINCT FROM p.receiving_date AND d.unnamed_9 IS NOT DISTINCT FROM p.unnamed_9
  AND d.unnamed_10 IS NOT DISTINCT FROM p.unnamed_10"""

LABEL_VARIANTS_SQL = _with_deals("""
, words AS (
    SELECT * FROM (VALUES ('status', 'ОПЛАЧЕНО'), ('status', 'ПРОСРОЧЕНО'), ('status', 'ВНУТРЕННИЙ'),
                          ('new_current', 'новая'), ('new_current', 'текущая'), ('document', 'оригинал'))
        t(column_name, canonical)
)
, cells AS (
    SELECT 'status' AS column_name, status AS value FROM deals WHERE status IS NOT NULL
    UNION ALL SELECT 'new_current', new_current FROM deals WHERE new_current IS NOT NULL
    UNION ALL SELECT 'document', document FROM deals WHERE document IS NOT NULL
)
, counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT c.column_name, c.value, w.canonical, c.n
FROM counts c JOIN words w ON w.column_name = c.column_name AND lower(trim(c.value)) = lower(w.canonical)
WHERE c.value <> w.canonical""")

BONUS_LEDGER_SQL = _with_deals(f"""
, bonuses AS (
    SELECT sale, date_trunc('month', report_date) AS earned_in,
           greatest(date_trunc('month', report_date), date_trunc('month', receiving_date)) AS paid_in,
           sum * CASE WHEN new_current = 'новая' AND status = 'ОПЛАЧЕНО' THEN 0.07
                      WHEN new_current = 'текущая' AND {_NOT_OVERDUE} THEN CASE WHEN sum > 10000 THEN 0.05 ELSE 0.03 END
                 END AS bonus
    FROM deals WHERE document = 'оригинал' AND receiving_date IS NOT NULL AND report_date IS NOT NULL AND sale IS NOT NULL
), months AS (
    SELECT sale, CAST(unnest(generate_series(CAST(min(earned_in) AS TIMESTAMP), CAST(max(paid_in) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM bonuses WHERE bonus IS NOT NULL GROUP BY sale
)
SELECT m.sale, m.month,
       coalesce(sum(bonus) FILTER (earned_in < month), 0) - coalesce(sum(bonus) FILTER (paid_in < month), 0) AS opening,
       coalesce(sum(bonus) FILTER (earned_in = month), 0) AS earned, coalesce(sum(bonus) FILTER (paid_in = month), 0) AS paid,
       coalesce(sum(bonus) FILTER (earned_in <= month), 0) - coalesce(sum(bonus) FILTER (paid_in <= month), 0) AS closing
FROM months m JOIN bonuses b ON b.sale = m.sale GROUP BY m.sale, m.month""")
