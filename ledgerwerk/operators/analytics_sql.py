"""Reference SQL (DuckDB dialect) for the analytical and quality views, used as test
oracles over the detail tables registered as views under their own names.  Each one
computes the default-parameter result directly, sharing nothing with the Spark plans."""


_VALID = "{a}.data_actual_date <= {d} AND ({a}.data_actual_end_date >= {d} OR {a}.data_actual_end_date IS NULL)"

# Monthly flows between each debit and credit account.
COUNTERPARTY_FLOWS_SQL = """
SELECT date_trunc('month', oper_date)::DATE AS month, debet_account_rk, credit_account_rk,
       count(*) AS postings,
       CAST(sum(credit_amount) AS DECIMAL(33,8)) AS credit_amount,
       CAST(sum(debet_amount) AS DECIMAL(33,8)) AS debet_amount,
       min(oper_date) AS first_day, max(oper_date) AS last_day
FROM ft_posting_f WHERE oper_date IS NOT NULL
GROUP BY 1, 2, 3
"""

# Per posting day: postings, distinct accounts on either side, side totals.
DAILY_POSTING_STATS_SQL = """
SELECT p.oper_date, count(*) AS postings,
       COALESCE((SELECT count(DISTINCT a) FROM (
            SELECT credit_account_rk AS a FROM ft_posting_f q WHERE q.oper_date IS NOT DISTINCT FROM p.oper_date
            UNION ALL
            SELECT debet_account_rk FROM ft_posting_f q WHERE q.oper_date IS NOT DISTINCT FROM p.oper_date) s
          WHERE a IS NOT NULL), 0) AS accounts,
       CAST(sum(credit_amount) AS DECIMAL(33,8)) AS credit_total,
       CAST(sum(debet_amount) AS DECIMAL(33,8)) AS debet_total
FROM ft_posting_f p GROUP BY p.oper_date
"""

# The rate in force per currency and day, January to March 2018.
DAILY_RATE_SERIES_SQL = f"""
WITH days AS (SELECT CAST(x AS DATE) AS on_date
              FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) t(x)),
     cur AS (SELECT DISTINCT currency_rk FROM md_exchange_rate_d)
SELECT c.currency_rk, d.on_date,
       CAST(count(r.data_actual_date) AS INTEGER) AS versions,
       arg_max_null(r.reduced_cource, r.data_actual_date) AS rate
FROM cur c CROSS JOIN days d
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = c.currency_rk AND {_VALID.format(a='r', d='d.on_date')}
GROUP BY 1, 2
"""

# Account versions in force on 2018-01-15.
ACCOUNTS_VALID_ON_DAY_SQL = f"""
SELECT * FROM md_account_d a WHERE {_VALID.format(a='a', d="DATE '2018-01-15'")}
"""

# Account versions in force during January 2018.
ACCOUNTS_VALID_IN_PERIOD_SQL = """
SELECT * FROM md_account_d
WHERE data_actual_date <= DATE '2018-01-31'
  AND (data_actual_end_date >= DATE '2018-01-01' OR data_actual_end_date IS NULL)
"""

# Postings of February 2018 (report date 2018-03-15).
POSTINGS_IN_PERIOD_SQL = """
SELECT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-02-01' AND DATE '2018-02-28'
"""

# The ledger chart in force on 2018-02-15.
LEDGER_CHART_AS_OF_SQL = """
SELECT ledger_account, arg_max_null(chapter, start_date) AS chapter,
       arg_max_null(characteristic, start_date) AS characteristic,
       arg_max_null(ledger_account_name, start_date) AS ledger_account_name, max(start_date) AS start_date
FROM md_ledger_account_s
WHERE start_date <= DATE '2018-02-15' AND (end_date >= DATE '2018-02-15' OR end_date IS NULL)
GROUP BY ledger_account
"""

# Groups of identical postings with more than one row.
DUPLICATE_POSTINGS_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
"""

# One row per posting and broken rule.
POSTING_QUALITY_ISSUES_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, 'null_date' AS issue
  FROM ft_posting_f WHERE oper_date IS NULL
UNION ALL SELECT *, 'null_account' FROM ft_posting_f WHERE credit_account_rk IS NULL OR debet_account_rk IS NULL
UNION ALL SELECT *, 'null_amount' FROM ft_posting_f WHERE credit_amount IS NULL OR debet_amount IS NULL
UNION ALL SELECT *, 'amount_mismatch' FROM ft_posting_f WHERE credit_amount <> debet_amount
UNION ALL SELECT *, 'same_account' FROM ft_posting_f WHERE credit_account_rk = debet_account_rk
UNION ALL SELECT *, 'non_positive' FROM ft_posting_f WHERE credit_amount <= 0 OR debet_amount <= 0
"""

# Distinct period-account combinations of January 2018.

# One row per account and day with a valid version, January to March 2018.
ACCOUNT_DAY_SPINE_SQL = f"""
WITH days AS (SELECT CAST(x AS DATE) AS on_date
              FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) t(x))
SELECT a.account_rk, d.on_date, count(*) AS versions,
       arg_max_null(a.char_type, a.data_actual_date) AS char_type,
       arg_max_null(a.currency_code, a.data_actual_date) AS currency_code
FROM days d JOIN md_account_d a ON {_VALID.format(a='a', d='d.on_date')}
GROUP BY 1, 2
"""

# Overlapping pairs of versions of one account.
ACCOUNT_VERSION_OVERLAPS_SQL = """
WITH v AS (SELECT DISTINCT account_rk, data_actual_date AS s, data_actual_end_date AS e FROM md_account_d
           WHERE data_actual_end_date IS NULL OR data_actual_end_date >= data_actual_date)
SELECT a.account_rk, a.s AS first_start, b.s AS second_start, b.s AS overlap_from,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_to
FROM v a JOIN v b ON a.account_rk = b.account_rk AND b.s > a.s AND (a.e IS NULL OR b.s <= a.e)
"""

# Accounts referenced by postings on days without a valid version.
POSTINGS_UNKNOWN_ACCOUNTS_SQL = f"""
WITH refs AS (
  SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side, credit_amount AS amount FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, 'debit', debet_amount FROM ft_posting_f),
unknown AS (
  SELECT * FROM refs r WHERE r.oper_date IS NOT NULL AND r.account_rk IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = r.account_rk
                    AND {_VALID.format(a='a', d='r.oper_date')}))
SELECT account_rk, side, count(*) AS postings, CAST(COALESCE(sum(amount), 0) AS DECIMAL(23,8)) AS amount,
       min(oper_date) AS first_day, max(oper_date) AS last_day,
       EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = u.account_rk) AS known_elsewhere
FROM unknown u GROUP BY account_rk, side
"""

# Opening snapshot rows without a valid version or with another currency.
OPENING_BALANCE_ORPHANS_SQL = f"""
WITH b AS (
  SELECT b.*,
         EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = b.account_rk) AS known,
         (SELECT count(*) FROM md_account_d a WHERE a.account_rk = b.account_rk
            AND {_VALID.format(a='a', d='b.on_date')}) AS n_valid,
         (SELECT arg_max_null(a.currency_rk, a.data_actual_date) FROM md_account_d a WHERE a.account_rk = b.account_rk
            AND {_VALID.format(a='a', d='b.on_date')}) AS v_currency
  FROM ft_balance_f b)
SELECT on_date, account_rk, currency_rk, balance_out,
       CASE WHEN NOT known THEN 'no_account' WHEN n_valid = 0 THEN 'not_valid' ELSE 'currency_mismatch' END AS issue
FROM b
WHERE NOT known OR n_valid = 0 OR currency_rk IS NULL OR v_currency IS NULL OR currency_rk <> v_currency
"""

# Postings with both sides' attributes and rouble amounts.
ENRICHED_POSTINGS_SQL = f"""
WITH p AS (SELECT * FROM ft_posting_f),
look AS (
  SELECT k.account_rk, k.on_date,
         arg_max_null(a.char_type, a.data_actual_date) AS char_type,
         arg_max_null(a.currency_code, a.data_actual_date) AS currency_code,
         substr(arg_max_null(a.account_number, a.data_actual_date), 1, 5) AS ledger,
         arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk
  FROM (SELECT DISTINCT credit_account_rk AS account_rk, oper_date AS on_date FROM p
        UNION SELECT DISTINCT debet_account_rk, oper_date FROM p) k
  JOIN md_account_d a ON a.account_rk = k.account_rk AND {_VALID.format(a='a', d='k.on_date')}
  GROUP BY 1, 2),
lr AS (
  SELECT l.*, (SELECT arg_max_null(r.reduced_cource, r.data_actual_date) FROM md_exchange_rate_d r
               WHERE r.currency_rk = l.currency_rk AND {_VALID.format(a='r', d='l.on_date')}) AS rate
  FROM look l)
SELECT p.*, c.char_type AS credit_char_type, c.currency_code AS credit_currency_code, c.ledger AS credit_ledger,
       d.char_type AS debet_char_type, d.currency_code AS debet_currency_code, d.ledger AS debet_ledger,
       CAST(p.credit_amount * COALESCE(c.rate, 1) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(p.debet_amount * COALESCE(d.rate, 1) AS DECIMAL(23,8)) AS debet_amount_rub
FROM p
LEFT JOIN lr c ON c.account_rk = p.credit_account_rk AND c.on_date = p.oper_date
LEFT JOIN lr d ON d.account_rk = p.debet_account_rk AND d.on_date = p.oper_date
"""


# Accounts valid all month without postings, January to March 2018.
DORMANT_ACCOUNTS_SQL = f"""
WITH months AS (SELECT DATE '2018-01-01' AS m UNION ALL SELECT DATE '2018-02-01' UNION ALL SELECT DATE '2018-03-01'),
days AS (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) t(x)),
cover AS (
  SELECT a.account_rk, date_trunc('month', days.d)::DATE AS m, count(DISTINCT days.d) AS n
  FROM days JOIN md_account_d a ON {_VALID.format(a='a', d='days.d')} GROUP BY 1, 2)
SELECT c.m AS month, c.account_rk,
       (SELECT CAST(max(b.balance_out) AS DECIMAL(23,8)) FROM ft_balance_f b
         WHERE b.account_rk = c.account_rk AND b.on_date = c.m - INTERVAL 1 DAY) AS opening_balance
FROM cover c
WHERE c.n = day(last_day(c.m))
  AND NOT EXISTS (SELECT 1 FROM ft_posting_f p WHERE date_trunc('month', p.oper_date)::DATE = c.m
                    AND (p.credit_account_rk = c.account_rk OR p.debet_account_rk = c.account_rk))
"""

# Foreign posting sides without a rate valid on their day.
MISSING_RATE_DAYS_SQL = f"""
WITH sides AS (
  SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting_f
  UNION ALL SELECT oper_date, debet_account_rk, debet_amount FROM ft_posting_f),
v AS (
  SELECT s.*,
         (SELECT arg_max_null(a.currency_code, a.data_actual_date) FROM md_account_d a
           WHERE a.account_rk = s.account_rk AND {_VALID.format(a='a', d='s.oper_date')}) AS currency_code,
         (SELECT arg_max_null(a.currency_rk, a.data_actual_date) FROM md_account_d a
           WHERE a.account_rk = s.account_rk AND {_VALID.format(a='a', d='s.oper_date')}) AS currency_rk
  FROM sides s WHERE s.oper_date IS NOT NULL AND s.account_rk IS NOT NULL)
SELECT currency_rk, oper_date AS on_date, count(*) AS sides, CAST(COALESCE(sum(amount), 0) AS DECIMAL(23,8)) AS amount
FROM v
WHERE currency_code IS NOT NULL AND currency_code NOT IN ('810', '643')
  AND NOT EXISTS (SELECT 1 FROM md_exchange_rate_d r WHERE r.currency_rk = v.currency_rk
                    AND {_VALID.format(a='r', d='v.oper_date')})
GROUP BY 1, 2
"""

# Account versions breaking the chart's rules.
ACCOUNT_NUMBER_CHECKS_SQL = """
WITH v AS (SELECT DISTINCT * FROM md_account_d)
SELECT DISTINCT * FROM (
  SELECT data_actual_date, account_rk, account_number, 'format' AS issue FROM v
   WHERE account_number IS NULL OR NOT regexp_full_match(account_number, '[0-9]{20}')
  UNION ALL
  SELECT data_actual_date, account_rk, account_number, 'no_ledger' FROM v
   WHERE NOT EXISTS (SELECT 1 FROM md_ledger_account_s l
                      WHERE l.ledger_account = TRY_CAST(substr(v.account_number, 1, 5) AS INTEGER)
                        AND (l.end_date IS NULL OR v.data_actual_date <= l.end_date)
                        AND (v.data_actual_end_date IS NULL OR l.start_date <= v.data_actual_end_date))
  UNION ALL
  SELECT data_actual_date, account_rk, account_number, 'currency_digits' FROM v
   WHERE currency_code IS NULL OR substr(account_number, 6, 3) IS DISTINCT FROM currency_code
  UNION ALL
  SELECT data_actual_date, account_rk, account_number, 'side' FROM v
   WHERE char_type IS NULL OR char_type NOT IN ('А', 'П'))
"""

# Runs of days with overlapping or missing rates per currency.
EXCHANGE_RATE_OVERLAPS_SQL = f"""
WITH span AS (
  SELECT currency_rk, min(data_actual_date) AS lo,
         CASE WHEN count(*) > count(data_actual_end_date) THEN DATE '2018-03-31' ELSE max(data_actual_end_date) END AS hi
  FROM md_exchange_rate_d GROUP BY 1),
grid AS (SELECT s.currency_rk, CAST(x AS DATE) AS d FROM span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) t(x)),
n AS (SELECT g.currency_rk, g.d, count(r.data_actual_date) AS n FROM grid g
      LEFT JOIN md_exchange_rate_d r ON r.currency_rk = g.currency_rk AND {_VALID.format(a='r', d='g.d')}
      GROUP BY 1, 2),
odd AS (SELECT *, CASE WHEN n = 0 THEN 'gap' ELSE 'overlap' END AS kind FROM n WHERE n <> 1),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY currency_rk, kind ORDER BY d) AS INTEGER) AS run FROM odd)
SELECT currency_rk, kind, min(d) AS from_day, max(d) AS to_day, CAST(max(n) AS INTEGER) AS max_versions
FROM runs GROUP BY currency_rk, kind, run
"""

# Uncovered runs of days between covered days of an account.
ACCOUNT_VERSION_GAPS_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT account_rk, data_actual_date AS s, COALESCE(data_actual_end_date, DATE '9999-12-31') AS e
           FROM md_account_d WHERE data_actual_end_date IS NULL OR data_actual_end_date >= data_actual_date),
c AS (SELECT account_rk, s, max(e) OVER (PARTITION BY account_rk ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
      FROM v)
SELECT account_rk, covered + INTERVAL 1 DAY AS gap_from, s - INTERVAL 1 DAY AS gap_to,
       CAST(datediff('day', covered + INTERVAL 1 DAY, s - INTERVAL 1 DAY) + 1 AS INTEGER) AS days
FROM c WHERE covered IS NOT NULL AND s > covered + INTERVAL 1 DAY
"""

# Changes between consecutive versions of each account.
ACCOUNT_HISTORY_CHANGES_SQL = """
WITH l AS (
  SELECT account_rk, data_actual_date AS next_start,
         lag(data_actual_date) OVER w AS prev_start, lag(data_actual_end_date) OVER w AS prev_end,
         char_type IS DISTINCT FROM lag(char_type) OVER w AS c1,
         currency_rk IS DISTINCT FROM lag(currency_rk) OVER w AS c2,
         currency_code IS DISTINCT FROM lag(currency_code) OVER w AS c3,
         account_number IS DISTINCT FROM lag(account_number) OVER w AS c4
  FROM md_account_d WINDOW w AS (PARTITION BY account_rk ORDER BY data_actual_date))
SELECT account_rk, prev_start, next_start,
       list_filter([CASE WHEN c1 THEN 'char_type' END, CASE WHEN c2 THEN 'currency_rk' END,
                    CASE WHEN c3 THEN 'currency_code' END, CASE WHEN c4 THEN 'account_number' END],
                   lambda x: x IS NOT NULL) AS changed,
       CASE WHEN prev_end IS NULL OR prev_end >= next_start THEN 'overlap'
            WHEN prev_end + INTERVAL 1 DAY = next_start THEN 'adjacent' ELSE 'gap' END AS link
FROM l WHERE prev_start IS NOT NULL
"""


