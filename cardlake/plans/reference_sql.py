"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a self-contained query over the raw exports, registered as
views under their table names. They restate the job definitions in plain
SQL, independently of the Spark plans, and the tests compare the two.
"""

from __future__ import annotations


def _tw(c: str) -> str:
    """Trim white space at both ends."""
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _ts(c: str) -> str:
    """The three accepted time layouts, tried in order, all UTC."""
    def off(g: int) -> str:
        return rf"regexp_extract({c}, '([+-])(\d{{2}}):(\d{{2}})$', {g})"

    offset_minutes = (f"(CASE WHEN {off(1)} = '-' THEN -1 ELSE 1 END) * "
                      f"(CAST({off(2)} AS BIGINT) * 60 + CAST({off(3)} AS BIGINT))")
    micros = rf"CAST(rpad(regexp_extract({c}, '\.(\d{{1,9}})', 1), 6, '0')[1:6] AS BIGINT)"
    return f"""COALESCE(
      CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:[0-5]\\d:[0-5]\\d')
           THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:[0-5]\\d:[0-5]\\d(\\.\\d{{1,9}})?[+-]\\d{{2}}:\\d{{2}}')
           THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S')
                + to_microseconds({micros}) - to_minutes({offset_minutes}) END,
      CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:[0-5]\\d:[0-5]\\d')
           THEN try_strptime({c}, '%d/%m/%Y %H:%M:%S') END)"""


def _amount(c: str) -> str:
    t = _tw(c)
    return (rf"COALESCE(CASE WHEN regexp_full_match({t}, '-?\d+(\.\d{{0,2}})?') THEN TRY_CAST({t} AS DECIMAL(10,2)) END,"
            " CAST(0 AS DECIMAL(10,2)))")


def _int_flag(c: str) -> str:
    t = _tw(c)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?\d+') THEN NOT regexp_full_match({t}, '[+-]?0+') END)"


def _ids(c: str) -> str:
    x = _tw("x")
    return (rf"(CASE WHEN {c} IS NOT NULL THEN list_filter(list_transform(string_split({c}, ','), "
            rf"lambda x: CASE WHEN regexp_full_match({x}, '[+-]?\d+') THEN TRY_CAST({x} AS BIGINT) END), lambda y: y IS NOT NULL) END)")


def _num(c: str) -> str:
    return f"TRY_CAST({_tw(c)} AS DOUBLE)"


def _mean(units: str, n: str, scale: int, typ: str) -> str:
    """Exact units/100/n rounded half away from zero to ``scale`` places."""
    factor = 10 ** (scale - 2) if scale >= 2 else 1
    den_factor = 1 if scale >= 2 else 10 ** (2 - scale)
    q = f"((2 * abs({units}) * {factor} + {n} * {den_factor}) // (2 * {n} * {den_factor}))"
    step = f"{1 / 10 ** scale:.{scale}f}"
    return (f"(CASE WHEN {n} > 0 THEN CAST(CAST(sign({units}) * {q} AS DECIMAL(38,0)) "
            f"* CAST('{step}' AS DECIMAL(18,{scale})) AS {typ}) END)")


def _round8(c: str) -> str:
    """A double rounded half away from zero to 8 places, as the decimal it prints as."""
    return f"COALESCE(round(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,17)), 8), round({c}, 8))"


def _units(c: str) -> str:
    return f"CAST(({c}) * 100 AS BIGINT)"


CLEAN_CTE = f"""
raw_distinct AS (SELECT DISTINCT * FROM transactions_raw),
raw_counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS rows_per_id FROM raw_distinct),
classified AS (
  SELECT id AS transaction_id, {_tw('card_id')} AS card_id, {_tw('business_id')} AS business_id,
         {_tw('user_id')} AS user_id, {_ts('"timestamp"')} AS transaction_ts, {_amount('amount')} AS amount,
         {_int_flag('declined')} AS declined, {_ids('product_ids')} AS product_ids,
         {_num('lat')} AS lat, {_num('longitude')} AS longitude,
         id AS raw_id, card_id AS raw_card_id, business_id AS raw_business_id, user_id AS raw_user_id,
         "timestamp" AS raw_timestamp, amount AS raw_amount, declined AS raw_declined,
         product_ids AS raw_product_ids, lat AS raw_lat, longitude AS raw_longitude, rows_per_id
  FROM raw_counted),
silver AS (
  SELECT transaction_id, card_id, business_id, user_id, transaction_ts, amount, declined, product_ids, lat, longitude
  FROM classified WHERE rows_per_id = 1 AND transaction_ts IS NOT NULL),
gold AS (
  SELECT transaction_id, card_id, business_id, declined, product_ids, user_id, lat, longitude, transaction_ts,
         CAST(amount AS DECIMAL(28,9)) AS amount, CAST(transaction_ts AS DATE) AS transaction_date
  FROM silver WHERE transaction_ts IS NOT NULL AND business_id IS NOT NULL AND amount IS NOT NULL),
products AS (
  SELECT CAST({_tw('id')} AS BIGINT) AS product_id, product_name AS name,
         CASE WHEN regexp_full_match({_tw("replace(price, '$', '')")}, '-?\\d+(\\.\\d+)?')
              THEN TRY_CAST({_tw("replace(price, '$', '')")} AS DECIMAL(12,2)) END AS price,
         colour, weight,
         CASE WHEN regexp_replace(warehouse_id, '[^0-9]', '', 'g') <> ''
              THEN TRY_CAST(regexp_replace(warehouse_id, '[^0-9]', '', 'g') AS BIGINT) END AS warehouse_id
  FROM products_raw),
users AS (
  SELECT id AS user_id, name, surname, phone, email, birth_date, country, city, postal_code, address, 'Europe' AS origin
  FROM european_users
  UNION ALL
  SELECT id, name, surname, phone, email, birth_date, country, city, postal_code, address, 'America' FROM american_users),
user_details AS (
  SELECT DISTINCT user_id, name || ' ' || surname AS full_name, email FROM users),
lines AS (
  SELECT g.transaction_id, g.transaction_ts, g.amount AS total_ticket, p.product_id AS product_sku,
         p.name AS product_name, CAST(p.price AS DECIMAL(28,9)) AS product_price,
         CAST(round(p.price * 1.21, 3) AS DECIMAL(28,9)) AS product_price_tax_inc
  FROM (SELECT transaction_id, transaction_ts, amount, unnest(product_ids) AS sku FROM gold) g
  JOIN products p ON p.product_id = g.sku),
daily AS (
  SELECT transaction_date AS sales_date, CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales
  FROM gold WHERE declined = false GROUP BY transaction_date),
dim_companies AS (SELECT company_id, company_name, phone, email, country, website FROM companies_raw),
user_rows AS (
  SELECT DISTINCT 0 AS file_rank, * FROM american_users
  UNION ALL SELECT DISTINCT 1, * FROM european_users),
user_pick AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_rank, email NULLS FIRST, address NULLS FIRST,
         phone NULLS FIRST, name NULLS FIRST, surname NULLS FIRST, birth_date NULLS FIRST, postal_code NULLS FIRST,
         country NULLS FIRST, city NULLS FIRST) AS pick FROM user_rows),
dim_users AS (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(id AS DECIMAL(38,0)) NULLS LAST, id) AS INTEGER) AS user_key,
         id AS source_user_id, name, surname, phone, email,
         CAST(try_strptime(birth_date, '%b %-d, %Y') AS DATE) AS birth_date, address, postal_code,
         CASE WHEN country IN ('United States', 'Canada') THEN 'America' ELSE 'Europe' END AS continent
  FROM user_pick WHERE pick = 1),
dim_cards AS (
  SELECT id AS card_id, user_id, iban, pan, substr(pin, 1, 4) AS pin, substr(cvv, 1, 3) AS cvv, track1, track2,
         CASE WHEN regexp_full_match(expiring_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN
           CAST(try_strptime(
             regexp_extract(expiring_date, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{2}})$', 1) || '/' ||
             regexp_extract(expiring_date, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{2}})$', 2) || '/' ||
             CAST(CASE WHEN CAST(regexp_extract(expiring_date, '(\\d{{2}})$', 1) AS INTEGER) < 70 THEN 2000 ELSE 1900 END
                  + CAST(regexp_extract(expiring_date, '(\\d{{2}})$', 1) AS INTEGER) AS VARCHAR),
             '%m/%d/%Y') AS DATE) END AS expiring_date
  FROM credit_cards_raw),
fact AS (
  SELECT c.transaction_id, c.card_id, c.business_id AS company_id, u.user_key, c.transaction_ts, c.amount, c.declined,
         c.raw_product_ids AS product_ids,
         CASE WHEN abs({_round8('c.lat')}) < 100 THEN CAST({_round8('c.lat')} AS DECIMAL(10,8)) END AS lat,
         CASE WHEN abs({_round8('c.longitude')}) < 1000 THEN CAST({_round8('c.longitude')} AS DECIMAL(11,8)) END
           AS longitude,
         CAST(strftime(c.transaction_ts, '%Y%m%d') AS INTEGER) AS date_key
  FROM classified c LEFT JOIN dim_users u ON u.source_user_id = c.user_id
  WHERE c.rows_per_id = 1 AND c.transaction_ts IS NOT NULL),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year_number,
         CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%B') AS month_name,
         CAST(quarter(d) AS INTEGER) AS quarter_number, strftime(d, '%A') AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT DISTINCT CAST(transaction_ts AS DATE) AS d FROM fact))
"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_CTE.strip()}\n{body.strip()}\n"


_ACC = "declined = false"

SILVER_TRANSACTIONS_SQL = _with("SELECT * FROM silver")

TRANSACTIONS_QUARANTINE_SQL = _with("""
SELECT raw_id AS id, raw_timestamp,
       CASE WHEN rows_per_id > 1 THEN 'conflicting_id' ELSE 'bad_timestamp' END AS reason
FROM classified WHERE rows_per_id > 1 OR transaction_ts IS NULL""")

SILVER_PRODUCTS_SQL = _with("SELECT * FROM products")
SILVER_USERS_SQL = _with("SELECT * FROM users")
SILVER_COMPANIES_SQL = ("SELECT company_id AS business_id, company_name, phone, email, country, website "
                        "FROM companies_raw")
SILVER_CARDS_SQL = ("SELECT id AS card_id, user_id, iban, pan, pin, cvv, track1, track2, expiring_date "
                    "FROM credit_cards_raw")
GOLD_TRANSACTIONS_SQL = _with("SELECT * FROM gold")
GOLD_TRANSACTION_LINES_SQL = _with("SELECT * FROM lines")
GOLD_PRODUCT_SALES_SQL = _with("""
SELECT p.product_id, p.name, p.price, p.colour, CAST(coalesce(u.n, 0) AS BIGINT) AS total_sold
FROM products p LEFT JOIN (SELECT sku, count(*) AS n FROM (SELECT unnest(product_ids) AS sku FROM gold) GROUP BY sku) u
  ON u.sku = p.product_id""")
PRODUCT_RANKING_SQL = _with("""
SELECT product_id, name, '$' || CAST(CAST(round(price, 2) AS DECIMAL(38,2)) AS VARCHAR) AS price_text, colour,
       total_sold, CAST(price * total_sold AS DECIMAL(32,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY total_sold DESC, product_id) AS INTEGER) AS ranking
FROM (SELECT p.product_id, p.name, p.price, p.colour, CAST(coalesce(u.n, 0) AS BIGINT) AS total_sold
      FROM products p LEFT JOIN (SELECT sku, count(*) AS n FROM (SELECT unnest(product_ids) AS sku FROM gold)
                                 GROUP BY sku) u ON u.sku = p.product_id)""")
APPLY_TAX_SQL = _with("SELECT product_id, price, CAST(round(price * 1.21, 3) AS DECIMAL(28,9)) AS price_tax_inc FROM products")
DAILY_SALES_SQL = _with("SELECT * FROM daily")
TRAILING_DAYS_SALES_SQL = _with("SELECT * FROM gold WHERE transaction_date >= DATE '2024-12-01'")
COMPANY_RECENT_ACTIVITY_SQL = _with(f"""
SELECT transaction_date, count(*) AS transactions,
       CAST(coalesce(sum(CASE WHEN {_ACC} THEN amount END), 0) AS DECIMAL(38,2)) AS accepted_total
FROM gold WHERE business_id = 'b-1001' AND transaction_date >= DATE '2024-12-01' GROUP BY transaction_date""")

MARKETING_TIERS_SQL = _with(f"""
, grouped AS (
  SELECT c.company_name, c.phone, c.country,
         sum(CASE WHEN s.{_ACC} THEN {_units('s.amount')} END) AS units,
         count(CASE WHEN s.{_ACC} THEN 1 END) AS n
  FROM silver s JOIN companies_raw c ON {_tw('c.company_id')} = s.business_id
  GROUP BY c.company_name, c.phone, c.country)
SELECT company_name, phone, country, {_mean('units', 'n', 3, 'DECIMAL(13,3)')} AS avg_amount,
       CASE WHEN n > 0 AND units > 26000 * n THEN 'Premium' ELSE 'Standard' END AS tier
FROM grouped""")

AMOUNT_STATISTICS_BY_COUNTRY_SQL = _with(f"""
SELECT c.country, count(*) AS n, CAST(sum({_units('s.amount')}) AS DOUBLE) / count(*) / 100.0 AS mean,
       stddev_samp(CAST(s.amount AS DOUBLE)) AS stddev, min(s.amount) AS min_amount, max(s.amount) AS max_amount,
       CAST(quantile_disc(s.amount, 0.5) AS DECIMAL(10,2)) AS median
FROM silver s JOIN companies_raw c ON {_tw('c.company_id')} = s.business_id
WHERE s.{_ACC} GROUP BY c.country""")

VIP_CUSTOMERS_SQL = _with(f"""
, per_user AS (
  SELECT user_id, count(*) AS purchases, sum({_units('amount')}) AS units, max(amount) AS mx, sum(amount) AS total
  FROM gold WHERE {_ACC} AND user_id IS NOT NULL GROUP BY user_id HAVING sum(amount) > 500)
SELECT p.user_id, d.full_name, d.email, p.purchases,
       {_mean('p.units', 'p.purchases', 3, 'DECIMAL(28,3)')} AS avg_amount,
       CAST(round(p.mx, 3) AS DECIMAL(28,3)) AS max_amount, CAST(round(p.total, 3) AS DECIMAL(38,3)) AS total_spent
FROM per_user p JOIN user_details d ON d.user_id = p.user_id""")

NTH_PURCHASE_SQL = _with(f"""
, numbered AS (
  SELECT user_id, transaction_ts, amount,
         row_number() OVER (PARTITION BY user_id ORDER BY transaction_ts, transaction_id) AS rn
  FROM gold WHERE {_ACC} AND user_id IS NOT NULL),
firsts AS (
  SELECT user_id, count(*) AS n, max(CASE WHEN rn = 3 THEN transaction_ts END) AS nth_ts,
         max(CASE WHEN rn = 3 THEN amount END) AS nth_amount, sum({_units('amount')}) AS units
  FROM numbered WHERE rn <= 3 GROUP BY user_id HAVING count(*) = 3)
SELECT f.user_id, d.full_name, d.email, f.nth_ts, CAST(f.nth_amount AS DECIMAL(28,9)) AS nth_amount,
       {_mean('f.units', 'f.n', 2, 'DECIMAL(28,2)')} AS avg_first_n
FROM firsts f JOIN user_details d ON d.user_id = f.user_id""")

PURCHASE_SEQUENCE_SQL = _with(f"""
SELECT user_id, transaction_id, transaction_ts, amount,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY transaction_ts, transaction_id) AS INTEGER) AS purchase_number
FROM gold WHERE {_ACC} AND user_id IS NOT NULL""")

USER_MOVING_AVERAGE_SQL = _with(f"""
, w AS (
  SELECT user_id, transaction_id,
         CAST(row_number() OVER o AS INTEGER) AS purchase_number,
         sum({_units('amount')}) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS units,
         count(*) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
  FROM gold WHERE {_ACC} AND user_id IS NOT NULL
  WINDOW o AS (PARTITION BY user_id ORDER BY transaction_ts, transaction_id))
SELECT user_id, transaction_id, purchase_number, {_mean('units', 'n', 2, 'DECIMAL(28,2)')} AS moving_avg FROM w"""
                                  )

COMPANY_DAILY_KPIS_SQL = _with("""
SELECT business_id, transaction_date, count(*) AS attempts, count(CASE WHEN declined THEN 1 END) AS declined,
       count(CASE WHEN declined IS NULL THEN 1 END) AS unknown,
       count(CASE WHEN declined THEN 1 END) / count(*) AS decline_rate,
       CAST(coalesce(sum(CASE WHEN declined = false THEN amount END), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT card_id) AS cards
FROM gold GROUP BY business_id, transaction_date""")

TOP_PRODUCTS_SQL = _with("""
SELECT product_sku, product_name, count(*) AS units FROM lines GROUP BY product_sku, product_name
ORDER BY units DESC, product_sku LIMIT 5""")

PRODUCT_MONTHLY_REVENUE_SQL = _with("""
SELECT product_sku, CAST(date_trunc('month', transaction_ts) AS DATE) AS month, product_name, count(*) AS units,
       CAST(sum(product_price_tax_inc) AS DECIMAL(38,3)) AS revenue_tax_inc
FROM lines GROUP BY product_sku, CAST(date_trunc('month', transaction_ts) AS DATE), product_name""")

SALES_VELOCITY_SQL = _with(f"""
, prev AS (SELECT sales_date, total_sales, lag(total_sales) OVER (ORDER BY sales_date) AS previous_total FROM daily)
SELECT sales_date, total_sales, previous_total,
       CASE WHEN previous_total IS NOT NULL AND previous_total <> 0 THEN
         CAST(CAST(sign({_units('total_sales - previous_total')}) * sign({_units('previous_total')})
                   * ((2 * abs({_units('total_sales - previous_total')}) * 10000 + abs({_units('previous_total')}))
                      // (2 * abs({_units('previous_total')}))) AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(18,2))
              AS DECIMAL(38,2)) END AS pct_change
FROM prev""")

SALES_YEAR_TO_DATE_SQL = _with("""
SELECT sales_date, CAST(round(total_sales, 2) AS DECIMAL(38,2)) AS day_total,
       CAST(round(sum(total_sales) OVER (PARTITION BY year(sales_date) ORDER BY sales_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS ytd_total
FROM daily""")

DAILY_SALES_TREND_SQL = _with("""
SELECT CAST(year(sales_date) AS INTEGER) AS year, count(*) AS days,
       regr_slope(CAST(total_sales AS DOUBLE), CAST(dayofyear(sales_date) AS DOUBLE)) AS slope,
       regr_intercept(CAST(total_sales AS DOUBLE), CAST(dayofyear(sales_date) AS DOUBLE)) AS intercept,
       CASE WHEN var_pop(CAST(total_sales AS DOUBLE)) > 0
            THEN regr_r2(CAST(total_sales AS DOUBLE), CAST(dayofyear(sales_date) AS DOUBLE)) END AS r2
FROM daily GROUP BY year(sales_date) HAVING count(*) >= 2""")

_LENIENT_AMOUNT = (rf"CASE WHEN regexp_full_match({_tw('amount')}, '-?\d+(\.\d+)?') "
                   rf"THEN TRY_CAST({_tw('amount')} AS DECIMAL(30,10)) END")

RAW_TOP_SALES_DAYS_SQL = f"""
WITH parsed AS (
  SELECT CAST({_ts('"timestamp"')} AS DATE) AS sale_date, {_LENIENT_AMOUNT} AS amount,
         CASE WHEN declined IS NOT NULL THEN lower({_tw('declined')}) IN ('true', '1', 'yes') END AS declined
  FROM transactions_raw)
SELECT sale_date, CAST(round(sum(amount), 3) AS DECIMAL(38,3)) AS total_sales
FROM parsed WHERE declined = false AND year(sale_date) = 2021
GROUP BY sale_date ORDER BY total_sales DESC NULLS LAST, sale_date LIMIT 5
"""

RAW_BAND_ON_DATES_SQL = f"""
WITH parsed AS (
  SELECT id, {_tw('business_id')} AS k, CAST({_ts('"timestamp"')} AS DATE) AS sale_date, {_LENIENT_AMOUNT} AS amount
  FROM transactions_raw)
SELECT p.id, c.company_name, c.country, p.sale_date
FROM parsed p JOIN companies_raw c ON {_tw('c.company_id')} = p.k
WHERE p.sale_date IN (DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13') AND p.amount BETWEEN 100 AND 200
"""

DIM_COMPANIES_SQL = "SELECT company_id, company_name, phone, email, country, website FROM companies_raw"
DIM_USERS_SQL = _with("SELECT * FROM dim_users")
DIM_CARDS_SQL = _with("SELECT * FROM dim_cards")
DIM_DATE_SQL = _with("SELECT * FROM dim_date")
FACT_TRANSACTIONS_SQL = _with("SELECT * FROM fact")

STAR_SCHEMA_LOAD_SQL = _with("""
SELECT 'dim_companies' AS table_name, 'rows' AS check_name, count(*) AS value FROM dim_companies
UNION ALL SELECT 'dim_users', 'rows', count(*) FROM dim_users
UNION ALL SELECT 'dim_cards', 'rows', count(*) FROM dim_cards
UNION ALL SELECT 'dim_date', 'rows', count(*) FROM dim_date
UNION ALL SELECT 'fact_transactions', 'rows', count(*) FROM fact
UNION ALL SELECT 'fact_transactions', 'orphan_card_id', count(DISTINCT card_id) FROM fact
  WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM dim_cards WHERE card_id IS NOT NULL)
UNION ALL SELECT 'fact_transactions', 'orphan_company_id', count(DISTINCT company_id) FROM fact
  WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM dim_companies WHERE company_id IS NOT NULL)
UNION ALL SELECT 'fact_transactions', 'orphan_user_id', count(DISTINCT user_id) FROM silver
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT source_user_id FROM dim_users WHERE source_user_id IS NOT NULL)
UNION ALL SELECT 'fact_transactions', 'orphan_date_key', count(DISTINCT date_key) FROM fact
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)""")

_SELLERS = f"company_id IN (SELECT company_id FROM fact WHERE {_ACC})"

SELLING_COUNTRIES_SQL = _with(f"SELECT DISTINCT country FROM dim_companies WHERE {_SELLERS}")
SELLING_COUNTRY_COUNT_SQL = _with(f"SELECT count(DISTINCT country) AS country_count FROM dim_companies WHERE {_SELLERS}")

TOP_COMPANY_BY_AVERAGE_SQL = _with(f"""
, m AS (SELECT company_id, sum({_units('amount')}) AS units, count(*) AS n FROM fact WHERE {_ACC} GROUP BY company_id)
SELECT c.company_id, c.company_name, {_mean('m.units', 'm.n', 3, 'DECIMAL(13,3)')} AS avg_amount
FROM m JOIN dim_companies c ON c.company_id = m.company_id
ORDER BY avg_amount DESC, c.company_id LIMIT 1""")

TRANSACTIONS_BY_COUNTRY_SQL = _with(f"""
SELECT transaction_id, card_id, company_id, user_key, lat, longitude, transaction_ts, amount, declined
FROM fact WHERE {_ACC} AND company_id IN (SELECT company_id FROM dim_companies WHERE country = 'Germany')""")

COMPANIES_ABOVE_AVERAGE_SQL = _with(f"""
, s AS (SELECT sum({_units('amount')}) AS units, count(*) AS n FROM fact WHERE {_ACC})
SELECT DISTINCT c.company_name FROM dim_companies c
WHERE c.company_id IN (SELECT f.company_id FROM fact f, s WHERE f.{_ACC} AND {_units('f.amount')} * s.n > s.units)"""
                                      )

COMPANIES_WITHOUT_TRANSACTIONS_SQL = _with("""
SELECT DISTINCT company_name FROM dim_companies c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.company_id = c.company_id)""")

HEAVY_USERS_SQL = _with(f"""
SELECT u.user_key, u.name, u.surname FROM dim_users u
WHERE u.user_key IN (SELECT user_key FROM fact WHERE {_ACC} AND user_key IS NOT NULL
                     GROUP BY user_key HAVING count(*) > 80)""")

AVERAGE_BY_IBAN_SQL = _with(f"""
SELECT k.iban, CAST(sum({_units('f.amount')}) AS DOUBLE) / count(*) / 100.0 AS avg_amount
FROM fact f JOIN dim_cards k ON k.card_id = f.card_id
WHERE f.{_ACC} AND f.company_id IN (
  SELECT company_id FROM dim_companies
  WHERE company_name = (SELECT company_name FROM dim_companies WHERE company_id = 'b-1001'))
GROUP BY k.iban""")

TOP_SALES_DAYS_SQL = _with(f"""
SELECT d.full_date, CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_sales
FROM fact f JOIN dim_date d ON d.date_key = f.date_key WHERE f.{_ACC}
GROUP BY d.full_date ORDER BY total_sales DESC, d.full_date LIMIT 5""")

SALES_IN_BAND_ON_DATES_SQL = _with(f"""
SELECT f.transaction_id, c.company_name, c.phone, c.country, CAST(f.transaction_ts AS DATE) AS sale_date, f.amount
FROM fact f JOIN dim_companies c ON c.company_id = f.company_id
WHERE f.{_ACC} AND f.amount BETWEEN 350 AND 400
  AND CAST(f.transaction_ts AS DATE) IN (DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13')""")

COMPANY_CAPACITY_SQL = _with(f"""
SELECT c.company_id, c.company_name, n.transactions,
       CASE WHEN n.transactions >= 400 THEN 'Igual o superior a 400' ELSE 'Inferior a 400' END AS capacity
FROM (SELECT company_id, count(*) AS transactions FROM fact WHERE {_ACC} GROUP BY company_id) n
JOIN dim_companies c ON c.company_id = n.company_id""")

MARKETING_SUMMARY_SQL = _with(f"""
SELECT c.company_id, c.company_name, c.phone, c.country, {_mean('m.units', 'm.n', 3, 'DECIMAL(13,3)')} AS avg_amount
FROM (SELECT company_id, sum({_units('amount')}) AS units, count(*) AS n FROM fact WHERE {_ACC} GROUP BY company_id) m
JOIN dim_companies c ON c.company_id = m.company_id""")

CARD_HISTORY_SQL = _with("""
SELECT card_id, transaction_id, declined,
       CAST(row_number() OVER (PARTITION BY card_id ORDER BY transaction_ts DESC, transaction_id DESC) AS INTEGER)
         AS recency
FROM fact WHERE card_id IS NOT NULL""")

_CARD_STATUS = """
, h AS (SELECT card_id, declined,
               row_number() OVER (PARTITION BY card_id ORDER BY transaction_ts DESC, transaction_id DESC) AS recency
        FROM fact WHERE card_id IS NOT NULL),
status AS (SELECT card_id, CASE WHEN count(CASE WHEN declined THEN 1 END) = 3 THEN 'inactive' ELSE 'active' END AS status
           FROM h WHERE recency <= 3 GROUP BY card_id)
"""

CARD_STATUS_SQL = _with(_CARD_STATUS + "SELECT * FROM status")
ACTIVE_CARD_COUNT_SQL = _with(_CARD_STATUS + """
SELECT count(CASE WHEN status = 'active' THEN 1 END) AS active_cards,
       count(CASE WHEN status = 'inactive' THEN 1 END) AS inactive_cards FROM status""")

MONTHLY_COUNTRY_REVENUE_SQL = _with(f"""
SELECT c.country, d.year_number, d.month_number, count(*) AS transactions,
       count(CASE WHEN f.{_ACC} THEN 1 END) AS accepted,
       CAST(coalesce(sum(CASE WHEN f.{_ACC} THEN f.amount END), 0) AS DECIMAL(38,2)) AS revenue
FROM fact f JOIN dim_companies c ON c.company_id = f.company_id JOIN dim_date d ON d.date_key = f.date_key
GROUP BY c.country, d.year_number, d.month_number""")

WEEKEND_SALES_SHARE_SQL = _with(f"""
, y AS (
  SELECT d.year_number,
         CAST(coalesce(sum(CASE WHEN d.is_weekend THEN f.amount END), 0) AS DECIMAL(38,2)) AS weekend_revenue,
         CAST(coalesce(sum(CASE WHEN NOT d.is_weekend THEN f.amount END), 0) AS DECIMAL(38,2)) AS weekday_revenue
  FROM fact f JOIN dim_date d ON d.date_key = f.date_key WHERE f.{_ACC} GROUP BY d.year_number)
SELECT year_number, weekend_revenue, weekday_revenue,
       CASE WHEN weekend_revenue + weekday_revenue <> 0
            THEN CAST(weekend_revenue AS DOUBLE) / CAST(weekend_revenue + weekday_revenue AS DOUBLE) END AS weekend_share
FROM y""")

CONTINENT_QUARTER_SALES_SQL = _with(f"""
SELECT u.continent, d.year_number, d.quarter_number, count(DISTINCT f.user_key) AS buyers,
       CAST(sum(f.amount) AS DECIMAL(38,2)) AS revenue
FROM fact f JOIN dim_users u ON u.user_key = f.user_key JOIN dim_date d ON d.date_key = f.date_key
WHERE f.{_ACC} GROUP BY u.continent, d.year_number, d.quarter_number""")

CHECK_TIME_RANGE_SQL = _with("""
SELECT count(*) AS rows_total,
       count(CASE WHEN transaction_ts < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 50 DAY THEN 1 END) AS too_old,
       count(CASE WHEN transaction_ts > TIMESTAMP '2025-01-01 00:00:00' THEN 1 END) AS in_future,
       count(CASE WHEN transaction_ts BETWEEN TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 50 DAY
                                          AND TIMESTAMP '2025-01-01 00:00:00' THEN 1 END) AS in_window
FROM silver""")

RECONCILE_DIMENSIONS_SQL = _with("""
SELECT 'dim_companies' AS dimension, (SELECT count(*) FROM dim_companies) AS dimension_rows,
       count(DISTINCT company_id) AS fact_keys,
       count(DISTINCT CASE WHEN company_id IN (SELECT company_id FROM dim_companies) THEN company_id END) AS matched_keys
FROM fact
UNION ALL
SELECT 'dim_cards', (SELECT count(*) FROM dim_cards), count(DISTINCT card_id),
       count(DISTINCT CASE WHEN card_id IN (SELECT card_id FROM dim_cards) THEN card_id END) FROM fact
UNION ALL
SELECT 'dim_users', (SELECT count(*) FROM dim_users), count(DISTINCT user_key),
       count(DISTINCT CASE WHEN user_key IN (SELECT user_key FROM dim_users) THEN user_key END) FROM fact
UNION ALL
SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(DISTINCT date_key),
       count(DISTINCT CASE WHEN date_key IN (SELECT date_key FROM dim_date) THEN date_key END) FROM fact""")

RECONCILE_BASKETS_SQL = _with("""
SELECT (SELECT count(*) FROM gold) AS transactions,
       (SELECT coalesce(sum(coalesce(len(product_ids), 0)), 0) FROM gold) AS nested_elements,
       (SELECT count(*) FROM lines) AS flat_rows,
       (SELECT count(*) FROM (SELECT unnest(product_ids) AS sku FROM gold) e
        WHERE e.sku NOT IN (SELECT product_id FROM products)) AS unresolved_elements""")

CHECK_NULLS_AFTER_CLEANING_SQL = _with("""
, clean AS (SELECT * FROM classified WHERE rows_per_id = 1 AND transaction_ts IS NOT NULL)
SELECT 'card_id' AS column_name, count(CASE WHEN card_id IS NULL THEN 1 END) AS null_count,
       count(CASE WHEN card_id IS NULL AND raw_card_id IS NOT NULL THEN 1 END) AS lost_values FROM clean
UNION ALL SELECT 'business_id', count(CASE WHEN business_id IS NULL THEN 1 END),
       count(CASE WHEN business_id IS NULL AND raw_business_id IS NOT NULL THEN 1 END) FROM clean
UNION ALL SELECT 'user_id', count(CASE WHEN user_id IS NULL THEN 1 END),
       count(CASE WHEN user_id IS NULL AND raw_user_id IS NOT NULL THEN 1 END) FROM clean
UNION ALL SELECT 'transaction_ts', count(CASE WHEN transaction_ts IS NULL THEN 1 END),
       count(CASE WHEN transaction_ts IS NULL AND raw_timestamp IS NOT NULL THEN 1 END) FROM clean
UNION ALL SELECT 'amount', count(CASE WHEN amount IS NULL THEN 1 END),
       count(CASE WHEN amount IS NULL AND raw_amount IS NOT NULL THEN 1 END) FROM clean
UNION ALL SELECT 'declined', count(CASE WHEN declined IS NULL THEN 1 END),
       count(CASE WHEN declined IS NULL AND raw_declined IS NOT NULL THEN 1 END) FROM clean
UNION ALL SELECT 'product_ids', count(CASE WHEN product_ids IS NULL THEN 1 END),
       count(CASE WHEN product_ids IS NULL AND raw_product_ids IS NOT NULL THEN 1 END) FROM clean
UNION ALL SELECT 'lat', count(CASE WHEN lat IS NULL THEN 1 END),
       count(CASE WHEN lat IS NULL AND raw_lat IS NOT NULL THEN 1 END) FROM clean
UNION ALL SELECT 'longitude', count(CASE WHEN longitude IS NULL THEN 1 END),
       count(CASE WHEN longitude IS NULL AND raw_longitude IS NOT NULL THEN 1 END) FROM clean""")

ARCHIVE_TRANSACTIONS_SQL = _with("""
SELECT transaction_id, card_id, company_id, user_key, transaction_ts, amount, declined, product_ids, lat, longitude
FROM fact WHERE transaction_ts < TIMESTAMP '2016-01-01 00:00:00'""")

UPDATE_CARD_IBAN_SQL = _with("""
SELECT card_id, user_id, CASE WHEN card_id = 'CcU-1000' THEN 'ZZ00123456789012345678' ELSE iban END AS iban,
       pan, pin, cvv, track1, track2, expiring_date FROM dim_cards""")

DROP_CARD_NUMBER_SQL = _with("SELECT card_id, user_id, iban, pin, cvv, track1, track2, expiring_date FROM dim_cards")

BRONZE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}"
    for t in ("transactions_raw", "companies_raw", "american_users", "european_users", "credit_cards_raw",
              "products_raw"))

PROFILE_TABLES_SQL = """
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position, 'string' AS data_type, n.row_count
FROM information_schema.columns c
JOIN (SELECT 'transactions_raw' AS t, count(*) AS row_count FROM transactions_raw
      UNION ALL SELECT 'companies_raw', count(*) FROM companies_raw
      UNION ALL SELECT 'american_users', count(*) FROM american_users
      UNION ALL SELECT 'european_users', count(*) FROM european_users
      UNION ALL SELECT 'credit_cards_raw', count(*) FROM credit_cards_raw
      UNION ALL SELECT 'products_raw', count(*) FROM products_raw) n ON n.t = c.table_name
"""


def _pk(table: str, key: str, source: str | None = None) -> str:
    src = source or table
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
       coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS null_keys,
       count(CASE WHEN k IS NOT NULL AND n >= 2 THEN 1 END) AS repeated_keys,
       coalesce(sum(CASE WHEN k IS NOT NULL AND n >= 2 THEN n END), 0) AS repeated_rows
FROM (SELECT {key} AS k, count(*) AS n FROM {src} GROUP BY {key})"""


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join([
    _pk("transactions_raw", "id"), _pk("companies_raw", "company_id"), _pk("american_users", "id"),
    _pk("european_users", "id"), _pk("credit_cards_raw", "id"), _pk("products_raw", "id"),
    _pk("users", "id", "(SELECT id FROM american_users UNION ALL SELECT id FROM european_users)"),
])


def _fk(link: str, child: str, parent: str) -> str:
    return f"""SELECT DISTINCT '{link}' AS link, CAST(k AS VARCHAR) AS key_value FROM ({child}) ch
WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM ({parent}) p WHERE k IS NOT NULL)"""


_USER_IDS = f"SELECT {_tw('id')} AS k FROM american_users UNION ALL SELECT {_tw('id')} FROM european_users"

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join([
    _fk("transaction_card", f"SELECT {_tw('card_id')} AS k FROM transactions_raw",
        f"SELECT {_tw('id')} AS k FROM credit_cards_raw"),
    _fk("transaction_company", f"SELECT {_tw('business_id')} AS k FROM transactions_raw",
        f"SELECT {_tw('company_id')} AS k FROM companies_raw"),
    _fk("transaction_user", f"SELECT {_tw('user_id')} AS k FROM transactions_raw", _USER_IDS),
    _fk("card_user", f"SELECT {_tw('user_id')} AS k FROM credit_cards_raw", _USER_IDS),
    _fk("basket_product", f"SELECT unnest({_ids('product_ids')}) AS k FROM transactions_raw",
        f"SELECT TRY_CAST({_tw('id')} AS BIGINT) AS k FROM products_raw"),
])


def _len_rule(table: str, col: str, n: int) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'length' AS rule, count(*) AS violations "
            f"FROM {table} WHERE length({col}) > {n}")


def _type_rule(col: str, bad: str) -> str:
    return (f"SELECT 'transactions_raw' AS table_name, '{col}' AS column_name, 'type' AS rule, count(*) AS violations "
            f"FROM transactions_raw WHERE {col} IS NOT NULL AND ({bad})")


_LENGTHS = {
    "companies_raw": {"company_id": 15, "company_name": 255, "phone": 30, "email": 100, "country": 100, "website": 255},
    "credit_cards_raw": {"id": 20, "user_id": 20, "iban": 34, "pan": 30, "pin": 4, "cvv": 3},
    "transactions_raw": {"id": 36, "card_id": 20, "business_id": 15, "product_ids": 255},
}

CHECK_SCHEMA_VIOLATIONS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [_len_rule(t, c, n) for t, cols in _LENGTHS.items() for c, n in cols.items()] + [
        _type_rule("amount", rf"NOT regexp_full_match({_tw('amount')}, '-?\d{{1,8}}(\.\d{{0,2}})?')"),
        _type_rule("declined", rf"NOT regexp_full_match({_tw('declined')}, '[+-]?\d+')"),
        _type_rule("lat", f"coalesce(abs({_num('lat')}) < 100, false) = false"),
        _type_rule("longitude", f"coalesce(abs({_num('longitude')}) < 1000, false) = false"),
        _type_rule('"timestamp"', f"{_ts('\"timestamp\"')} IS NULL").replace("'\"timestamp\"'", "'timestamp'"),
    ]) + "\n) WHERE violations > 0"


STREAMING_COMPANY_HOURLY_SQL = _with("""
SELECT business_id, date_trunc('hour', transaction_ts) AS window_start,
       date_trunc('hour', transaction_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS attempts,
       CAST(coalesce(sum(CASE WHEN declined = false THEN amount END), 0) AS DECIMAL(38,2)) AS revenue
FROM silver WHERE business_id IS NOT NULL GROUP BY business_id, date_trunc('hour', transaction_ts)""")

CARD_CHURN_RISK_SQL = _with("""
, h AS (SELECT card_id, coalesce(declined, false) AS d,
               row_number() OVER (PARTITION BY card_id ORDER BY transaction_ts DESC, transaction_id DESC) AS recency
        FROM fact WHERE card_id IS NOT NULL),
r AS (SELECT card_id, count(*) AS attempts, count(*) FILTER (d) AS declined, count(*) FILTER (recency <= 3) AS m,
             count(*) FILTER (d AND recency <= 3) AS md FROM h GROUP BY card_id)
SELECT card_id, attempts, md / m AS recent_rate, declined / attempts AS long_run_rate FROM r
WHERE md * attempts > declined * m""")

CLASSIFY_USERS_BY_PATTERN_SQL = _with("""
SELECT user_id, origin, country,
       CASE WHEN contains(lower(country), 'united states') OR contains(lower(country), 'canada') THEN 'America'
            ELSE 'Europe' END AS continent
FROM users""")

COMPANY_WEEKLY_COHORTS_SQL = _with("""
, s AS (SELECT business_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week, amount FROM gold WHERE declined = false),
f AS (SELECT business_id, min(week) AS cohort_week FROM s GROUP BY business_id),
n AS (SELECT cohort_week, count(*) AS cohort_companies FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, any_value(cohort_companies) AS cohort_companies,
       count(DISTINCT business_id) AS active_companies, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM s JOIN f USING (business_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week""")

DECLINE_FEATURES_SQL = _with("""
, t AS (SELECT * FROM gold WHERE card_id IS NOT NULL)
SELECT a.transaction_id, a.card_id, any_value(a.declined) AS declined,
       count(*) FILTER (b.transaction_ts >= a.transaction_ts - INTERVAL 720 HOUR) AS attempts_30d,
       count(*) FILTER (b.declined AND b.transaction_ts >= a.transaction_ts - INTERVAL 720 HOUR) AS declines_30d,
       min(epoch_us(a.transaction_ts) - epoch_us(b.transaction_ts)) / 3.6e9 AS hours_since_last,
       CAST(sum(b.amount) FILTER (b.declined = false) AS DOUBLE) / nullif(count(*) FILTER (b.declined = false), 0) AS usual_amount,
       count(*) FILTER (b.business_id = a.business_id) = 0 AS new_company
FROM t a LEFT JOIN t b ON a.card_id = b.card_id AND b.transaction_ts < a.transaction_ts
GROUP BY a.transaction_id, a.card_id""")

ERASE_USERS_SQL = rf"""
WITH gone_cards AS (SELECT {_tw('id')} AS k FROM credit_cards_raw WHERE {_tw('user_id')} IN ('1', '2', '3')),
rows_and_deleted AS (
  SELECT 'american_users' AS table_name, {_tw('id')} IN ('1', '2', '3') AS deleted FROM american_users
  UNION ALL SELECT 'european_users', {_tw('id')} IN ('1', '2', '3') FROM european_users
  UNION ALL SELECT 'credit_cards_raw', {_tw('user_id')} IN ('1', '2', '3') FROM credit_cards_raw
  UNION ALL SELECT 'transactions_raw', coalesce({_tw('user_id')} IN ('1', '2', '3'), false)
                   OR coalesce({_tw('card_id')} IN (SELECT k FROM gone_cards WHERE k IS NOT NULL), false) FROM transactions_raw)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       count(*) - count(*) FILTER (deleted) AS rows_left
FROM rows_and_deleted GROUP BY table_name
"""

EXPIRED_CARD_USE_SQL = _with("""
SELECT f.card_id, d.expiring_date, count(*) AS payments, CAST(sum(f.amount) AS DECIMAL(38,2)) AS amount,
       max(CAST(f.transaction_ts AS DATE)) AS last_use
FROM fact f JOIN dim_cards d ON d.card_id = f.card_id
WHERE f.declined = false AND CAST(f.transaction_ts AS DATE) > d.expiring_date GROUP BY f.card_id, d.expiring_date""")

IMPOSSIBLE_TRAVEL_SQL = _with("""
, p AS (SELECT card_id, transaction_id, lat, longitude, epoch_us(transaction_ts) AS used_at,
               lag(transaction_id) OVER w AS previous_id, lag(lat) OVER w AS plat, lag(longitude) OVER w AS plon,
               lag(epoch_us(transaction_ts)) OVER w AS previous_at
        FROM gold WHERE card_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        WINDOW w AS (PARTITION BY card_id ORDER BY transaction_ts, transaction_id)),
d AS (SELECT card_id, transaction_id, previous_id,
             12742 * asin(sqrt(least(1, sin(radians(lat - plat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(plat)) * sin(radians(longitude - plon) / 2) ** 2))) AS distance_km,
             (used_at - previous_at) / 3.6e9 AS hours
      FROM p WHERE previous_id IS NOT NULL)
SELECT * FROM d WHERE distance_km > 900 * hours""")

LATE_ARRIVAL_REPORT_SQL = _with(f"""
, r AS (SELECT transaction_id, CAST(min({_ts('received_at')}) AS DATE) AS arrived FROM transaction_receipts GROUP BY transaction_id),
c AS (SELECT business_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
             count(arrived) AS received, count(*) FILTER (arrived > transaction_date) AS late
      FROM gold LEFT JOIN r USING (transaction_id) GROUP BY ALL)
SELECT *, late / nullif(received, 0) AS late_share FROM c""")

PRODUCT_BASKET_PAIRS_SQL = _with("""
, b AS (SELECT DISTINCT transaction_id, product_sku FROM lines)
SELECT x.product_sku AS product_a, y.product_sku AS product_b, count(*) AS baskets
FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_sku < y.product_sku GROUP BY ALL""")

RETYPE_BIRTH_DATE_SQL = _with(r"""
SELECT user_id, name, surname, phone, email,
       CASE WHEN regexp_full_match(birth_date, '[A-Za-z]{3} \d{1,2}, \d{4}')
            THEN CAST(try_strptime(birth_date, '%b %-d, %Y') AS DATE) END AS birth_date,
       country, city, postal_code, address, origin
FROM users""")


CARD_SESSIONS_SQL = _with("""
, p AS (SELECT *, transaction_ts - lag(transaction_ts) OVER w < INTERVAL 30 MINUTE AS goes_on FROM gold WHERE card_id IS NOT NULL
        WINDOW w AS (PARTITION BY card_id ORDER BY transaction_ts, transaction_id)),
s AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY card_id ORDER BY transaction_ts, transaction_id ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT card_id, min(transaction_ts) AS session_start, max(transaction_ts) AS session_end, count(*) AS attempts,
       count(*) FILTER (declined) AS declined, count(DISTINCT business_id) AS companies,
       CAST(coalesce(sum(amount) FILTER (NOT declined), 0) AS DECIMAL(38,2)) AS accepted_total
FROM s GROUP BY card_id, session""")

CARD_LIFETIMES_SQL = _with("""
, l AS (SELECT max(transaction_date) - min(transaction_date) AS days, DATE '2025-01-01' - max(transaction_date) > 365 AS over
        FROM gold WHERE card_id IS NOT NULL AND transaction_date < DATE '2025-01-01' GROUP BY card_id),
a AS (SELECT e.days, (SELECT count(*) FROM l WHERE l.days >= e.days) AS at_risk, e.ended
      FROM (SELECT days, count(*) AS ended FROM l WHERE over GROUP BY days) e)
SELECT CAST(days AS INTEGER) AS days, at_risk, ended, product(1 - ended / at_risk) OVER (ORDER BY days) AS survival FROM a""")

COMPANY_LOOKALIKES_SQL = _with("""
, c AS (SELECT DISTINCT business_id, user_id FROM gold WHERE NOT declined AND user_id IS NOT NULL),
n AS (SELECT business_id, count(*) AS n FROM c GROUP BY business_id),
s AS (SELECT a.business_id AS company_a, b.business_id AS company_b, count(*) AS shared_customers
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY ALL)
SELECT company_a, company_b, shared_customers, shared_customers / (x.n + y.n - shared_customers) AS similarity
FROM s JOIN n x ON company_a = x.business_id JOIN n y ON company_b = y.business_id
WHERE shared_customers / (x.n + y.n - shared_customers) >= 0.1""")

SILENT_CARD_ALERTS_SQL = _with("""
, u AS (SELECT card_id, transaction_ts AS last_use, lead(transaction_ts) OVER (PARTITION BY card_id ORDER BY transaction_ts) AS next_use
        FROM (SELECT DISTINCT card_id, transaction_ts FROM silver WHERE card_id IS NOT NULL))
SELECT card_id, last_use, last_use + INTERVAL 90 DAY AS alert_at FROM u
WHERE (next_use IS NULL OR next_use > last_use + INTERVAL 90 DAY) AND last_use + INTERVAL 90 DAY <= TIMESTAMP '2025-01-01'""")

RECEIPTS_STREAM_JOIN_SQL = _with(f"""
, r AS (SELECT transaction_id, {_ts('received_at')} AS received_at FROM transaction_receipts)
SELECT s.transaction_id, s.transaction_ts, min(r.received_at) AS received_at, count(r.received_at) AS receipts
FROM silver s LEFT JOIN r ON s.transaction_id = r.transaction_id
  AND r.received_at BETWEEN s.transaction_ts - INTERVAL 1 HOUR AND s.transaction_ts + INTERVAL 31 DAY GROUP BY ALL""")


ORACLES = {
    "card_churn_risk": CARD_CHURN_RISK_SQL,
    "card_lifetimes": CARD_LIFETIMES_SQL,
    "card_sessions": CARD_SESSIONS_SQL,
    "classify_users_by_pattern": CLASSIFY_USERS_BY_PATTERN_SQL,
    "company_weekly_cohorts": COMPANY_WEEKLY_COHORTS_SQL,
    "decline_features": DECLINE_FEATURES_SQL,
    "erase_users": ERASE_USERS_SQL,
    "expired_card_use": EXPIRED_CARD_USE_SQL,
    "impossible_travel": IMPOSSIBLE_TRAVEL_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "product_basket_pairs": PRODUCT_BASKET_PAIRS_SQL,
    "retype_birth_date": RETYPE_BIRTH_DATE_SQL,
    "bronze_load": BRONZE_LOAD_SQL,
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "transactions_quarantine": TRANSACTIONS_QUARANTINE_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_users": SILVER_USERS_SQL,
    "silver_companies": SILVER_COMPANIES_SQL,
    "silver_cards": SILVER_CARDS_SQL,
    "gold_transactions": GOLD_TRANSACTIONS_SQL,
    "gold_transaction_lines": GOLD_TRANSACTION_LINES_SQL,
    "gold_product_sales": GOLD_PRODUCT_SALES_SQL,
    "product_ranking": PRODUCT_RANKING_SQL,
    "apply_tax": APPLY_TAX_SQL,
    "daily_sales_materialize": DAILY_SALES_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "trailing_days_sales": TRAILING_DAYS_SALES_SQL,
    "company_recent_activity": COMPANY_RECENT_ACTIVITY_SQL,
    "marketing_tiers": MARKETING_TIERS_SQL,
    "amount_statistics_by_country": AMOUNT_STATISTICS_BY_COUNTRY_SQL,
    "vip_customers": VIP_CUSTOMERS_SQL,
    "nth_purchase": NTH_PURCHASE_SQL,
    "purchase_sequence": PURCHASE_SEQUENCE_SQL,
    "user_moving_average": USER_MOVING_AVERAGE_SQL,
    "company_daily_kpis": COMPANY_DAILY_KPIS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "product_monthly_revenue": PRODUCT_MONTHLY_REVENUE_SQL,
    "sales_velocity": SALES_VELOCITY_SQL,
    "sales_year_to_date": SALES_YEAR_TO_DATE_SQL,
    "daily_sales_trend": DAILY_SALES_TREND_SQL,
    "raw_top_sales_days": RAW_TOP_SALES_DAYS_SQL,
    "raw_band_on_dates": RAW_BAND_ON_DATES_SQL,
    "dim_companies": DIM_COMPANIES_SQL,
    "dim_users": DIM_USERS_SQL,
    "dim_cards": DIM_CARDS_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_transactions": FACT_TRANSACTIONS_SQL,
    "star_schema_load": STAR_SCHEMA_LOAD_SQL,
    "selling_countries": SELLING_COUNTRIES_SQL,
    "selling_country_count": SELLING_COUNTRY_COUNT_SQL,
    "top_company_by_average": TOP_COMPANY_BY_AVERAGE_SQL,
    "transactions_by_country": TRANSACTIONS_BY_COUNTRY_SQL,
    "companies_above_average": COMPANIES_ABOVE_AVERAGE_SQL,
    "companies_without_transactions": COMPANIES_WITHOUT_TRANSACTIONS_SQL,
    "heavy_users": HEAVY_USERS_SQL,
    "average_by_iban": AVERAGE_BY_IBAN_SQL,
    "top_sales_days": TOP_SALES_DAYS_SQL,
    "sales_in_band_on_dates": SALES_IN_BAND_ON_DATES_SQL,
    "company_capacity": COMPANY_CAPACITY_SQL,
    "marketing_summary": MARKETING_SUMMARY_SQL,
    "card_history": CARD_HISTORY_SQL,
    "card_status": CARD_STATUS_SQL,
    "active_card_count": ACTIVE_CARD_COUNT_SQL,
    "monthly_country_revenue": MONTHLY_COUNTRY_REVENUE_SQL,
    "weekend_sales_share": WEEKEND_SALES_SHARE_SQL,
    "continent_quarter_sales": CONTINENT_QUARTER_SALES_SQL,
    "profile_tables": PROFILE_TABLES_SQL,
    "check_schema_violations": CHECK_SCHEMA_VIOLATIONS_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_nulls_after_cleaning": CHECK_NULLS_AFTER_CLEANING_SQL,
    "check_time_range": CHECK_TIME_RANGE_SQL,
    "reconcile_dimensions": RECONCILE_DIMENSIONS_SQL,
    "reconcile_baskets": RECONCILE_BASKETS_SQL,
    "archive_transactions": ARCHIVE_TRANSACTIONS_SQL,
    "update_card_iban": UPDATE_CARD_IBAN_SQL,
    "drop_card_number": DROP_CARD_NUMBER_SQL,
}
