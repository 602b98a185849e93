-- Validation, staging, star schema and marts over the view landed_lines.
WITH
raw AS (
  SELECT row_seq, source_file, loaded_at,
    CASE WHEN invoice_no IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE invoice_no END AS invoice_no,
    CASE WHEN stock_code IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE stock_code END AS stock_code,
    CASE WHEN description IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE description END AS description,
    CASE WHEN quantity IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity END AS quantity,
    CASE WHEN invoice_date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE invoice_date END AS invoice_date,
    CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE country END AS country
  FROM landed_lines
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(quantity) AS DECIMAL(18,6)) END AS quantity_num,
    CASE WHEN regexp_full_match(unit_price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,6)) END AS unit_price_num,
    CASE WHEN regexp_full_match(customer_id, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN TRY_CAST(trim(customer_id) AS DECIMAL(18,6)) END AS customer_num,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') THEN TRY_CAST(invoice_date AS TIMESTAMP) END AS invoice_ts
  FROM raw
),
classified AS (
  SELECT *,
    CASE
      WHEN starts_with(invoice_no, 'C') THEN 'cancelled_order'
      WHEN quantity_num IS NULL OR quantity_num <= 0 THEN 'invalid_quantity'
      WHEN unit_price_num IS NULL OR unit_price_num <= 0 THEN 'invalid_unit_price'
      WHEN customer_num IS NULL THEN 'missing_customer_id'
      WHEN invoice_ts IS NULL THEN 'invalid_invoice_date'
      WHEN country IS NULL THEN 'missing_country'
      WHEN invoice_no IS NULL OR stock_code IS NULL THEN 'missing_key'
      WHEN TRY_CAST(trunc(quantity_num) AS INTEGER) IS NULL
        OR TRY_CAST(trunc(customer_num) AS INTEGER) IS NULL
        OR TRY_CAST(unit_price_num AS DECIMAL(12,2)) IS NULL
        OR TRY_CAST(CAST(quantity_num AS DECIMAL(19,6)) * unit_price_num AS DECIMAL(14,2)) IS NULL
        THEN 'out_of_range'
    END AS reject_reason
  FROM parsed
),
rejected AS (
  SELECT row_seq, source_file, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
    customer_id, country, reject_reason
  FROM classified WHERE reject_reason IS NOT NULL
),
typed AS (
  SELECT invoice_no, stock_code, description,
    CAST(trunc(quantity_num) AS INTEGER) AS quantity,
    invoice_ts AS invoice_date,
    CAST(unit_price_num AS DECIMAL(12,2)) AS unit_price,
    CAST(trunc(customer_num) AS INTEGER) AS customer_id,
    country,
    CAST(CAST(quantity_num AS DECIMAL(19,6)) * unit_price_num AS DECIMAL(14,2)) AS revenue,
    source_file, row_seq
  FROM classified WHERE reject_reason IS NULL
),
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date ORDER BY row_seq) AS rn FROM typed
  ) WHERE rn = 1
),
fact AS (
  SELECT invoice_no, customer_id, stock_code, date_key, country, quantity, unit_price, revenue FROM (
    SELECT *, CAST(invoice_date AS DATE) AS date_key,
      row_number() OVER (PARTITION BY invoice_no, stock_code, CAST(invoice_date AS DATE) ORDER BY row_seq) AS rn
    FROM staged
  ) WHERE rn = 1
),
cust AS (
  SELECT customer_id, arg_max(country, row_seq) AS country, min(invoice_date) AS first_ts,
    max(invoice_date) AS last_ts, count(DISTINCT invoice_no) AS orders,
    CAST(sum(revenue) AS DECIMAL(24,2)) AS monetary
  FROM staged GROUP BY customer_id
),
dim_customer AS (
  SELECT customer_id, country, CAST(first_ts AS DATE) AS first_purchase_date,
    CAST(last_ts AS DATE) AS last_purchase_date, orders AS total_orders,
    CASE WHEN orders <= 1 THEN 'One-time' WHEN orders <= 4 THEN 'Repeat' ELSE 'Loyal' END AS customer_segment
  FROM cust
),
rfm AS (
  SELECT customer_id,
    (epoch_us((SELECT max(last_ts) FROM cust)) - epoch_us(last_ts)) // 86400000000 AS recency_days,
    orders AS frequency, monetary, orders > 1 AS is_repeat_customer,
    CASE WHEN orders <= 1 THEN 'One-time' WHEN orders <= 4 THEN 'Repeat' ELSE 'Loyal' END AS segment
  FROM cust
),
monthly AS (
  SELECT strftime(invoice_date, '%Y-%m') AS month_key, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue,
    count(DISTINCT invoice_no) AS order_count,
    CAST(sum(revenue) AS DOUBLE) / count(DISTINCT invoice_no) AS avg_order_value
  FROM staged GROUP BY 1
),
desc_counts AS (
  SELECT stock_code, description, count(*) AS n FROM staged GROUP BY stock_code, description
),
product AS (
  SELECT stock_code, description FROM (
    SELECT stock_code, description,
      row_number() OVER (PARTITION BY stock_code ORDER BY description IS NULL, n DESC, description) AS rn
    FROM desc_counts
  ) WHERE rn = 1
),
dates AS (
  SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
    strftime(date_key, '%B') AS month_name, CAST(quarter(date_key) AS INTEGER) AS quarter,
    strftime(date_key, '%A') AS day_of_week
  FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS date_key FROM staged)
),
geography AS (
  SELECT DISTINCT country, country AS region FROM staged
)
