"""DuckDB reference SQL for the loaded model, the star schema and the reports on it.

``LOADED_MODEL`` is a chain of common table expressions over the raw feeds
(registered as views under their names) that screens the feeds, builds the
nine operational tables and the six warehouse tables; each query's SQL
appends one final SELECT.  The e-mail/phone first-wins rule is sequential, so
it is stated as a recursive walk over the candidates that share a value.
"""

from __future__ import annotations

_VALID = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"


def _valid(c: str) -> str:
    return _VALID.format(c=c)


def _missing(cols_text, cols_other) -> str:
    parts = [f"({c} IS NULL OR regexp_full_match({c}, '\\s*'))" for c in cols_text]
    parts += [f"{c} IS NULL" for c in cols_other]
    return "(" + " OR ".join(parts) + ")"


_C_TEXT = ["firstname", "lastname", "birthdate", "email", "phone", "createdate", "address", "city", "country", "postal"]
_P_TEXT = ["name", "description", "category_name", "category_description", "supplier"]

LOADED_MODEL = f"""
WITH RECURSIVE
c_rows AS (SELECT *, count(*) AS copies FROM customer_feed GROUP BY ALL),
c_first AS (SELECT id, min((batch_no, line_no)) AS f FROM c_rows GROUP BY id),
c_marked AS (SELECT r.*, (r.batch_no, r.line_no) = f.f AS cand FROM c_rows r JOIN c_first f USING (id)),
c_cand AS (SELECT *, CASE WHEN {_missing(_C_TEXT, ['id', 'batch_no', 'line_no', 'received_at'])} THEN 'missing'
                          WHEN NOT ({_valid('birthdate')} AND {_valid('createdate')}) THEN 'bad_date' END AS pre
           FROM c_marked WHERE cand),
c_valid AS (SELECT * FROM c_cand WHERE pre IS NULL),
c_contested AS (SELECT *, row_number() OVER (ORDER BY batch_no, line_no) AS k FROM c_valid
                WHERE email IN (SELECT email FROM c_valid GROUP BY email HAVING count(*) > 1)
                   OR phone IN (SELECT phone FROM c_valid GROUP BY phone HAVING count(*) > 1)),
greedy(k, emails, phones, line_no, ok) AS (
  SELECT 0, []::VARCHAR[], []::VARCHAR[], NULL::BIGINT, NULL::BOOLEAN
  UNION ALL
  SELECT c.k,
         CASE WHEN list_contains(g.emails, c.email) OR list_contains(g.phones, c.phone) THEN g.emails
              ELSE list_append(g.emails, c.email) END,
         CASE WHEN list_contains(g.emails, c.email) OR list_contains(g.phones, c.phone) THEN g.phones
              ELSE list_append(g.phones, c.phone) END,
         c.line_no,
         NOT (list_contains(g.emails, c.email) OR list_contains(g.phones, c.phone))
  FROM greedy g JOIN c_contested c ON c.k = g.k + 1),
c_decided AS (SELECT c.*, CASE WHEN c.pre IS NOT NULL THEN c.pre WHEN g.ok = false THEN 'duplicate' END AS reason
              FROM c_cand c LEFT JOIN (SELECT line_no, ok FROM greedy WHERE k > 0) g USING (line_no)),
c_acc AS (SELECT * FROM c_decided WHERE reason IS NULL),
p_rows AS (SELECT *, count(*) AS copies FROM product_feed GROUP BY ALL),
p_first AS (SELECT id, min((batch_no, line_no)) AS f FROM p_rows GROUP BY id),
p_marked AS (SELECT r.*, (r.batch_no, r.line_no) = f.f AS cand FROM p_rows r JOIN p_first f USING (id)),
cat_first AS (SELECT category, arg_min({{'v': category_name}}, (batch_no, line_no)).v AS nm,
                     min((batch_no, line_no)) AS f
              FROM product_feed WHERE category IS NOT NULL GROUP BY 1),
cat_dup AS (SELECT a.category FROM cat_first a JOIN cat_first b ON a.nm = b.nm AND b.f < a.f),
p_cand AS (SELECT *, CASE WHEN {_missing(_P_TEXT, ['id', 'price', 'quantity', 'category', 'batch_no', 'line_no',
                                                   'received_at'])} THEN 'missing'
                          WHEN category IN (SELECT category FROM cat_dup) THEN 'duplicate' END AS pre
           FROM p_marked WHERE cand),
p_name_first AS (SELECT name, min((batch_no, line_no)) AS f FROM p_cand WHERE pre IS NULL GROUP BY name),
p_decided AS (SELECT c.*, CASE WHEN c.pre IS NOT NULL THEN c.pre WHEN (c.batch_no, c.line_no) <> n.f
                               THEN 'duplicate' END AS reason
              FROM p_cand c LEFT JOIN p_name_first n USING (name)),
p_acc AS (SELECT * FROM p_decided WHERE reason IS NULL),
l1 AS (SELECT o.*, CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL
                             OR quantity IS NULL OR total_amount IS NULL OR batch_no IS NULL OR line_no IS NULL
                             OR received_at IS NULL THEN 'missing'
                        WHEN NOT {_valid('order_date')} THEN 'bad_date'
                        WHEN customer_id NOT IN (SELECT id FROM c_acc) OR product_id NOT IN (SELECT id FROM p_acc)
                        THEN 'unknown_ref' END AS pre
       FROM order_feed o),
hdr AS (SELECT order_id, arg_min({{'v': (customer_id, order_date, total_amount)}}, (batch_no, line_no)).v AS h
        FROM l1 WHERE pre IS NULL GROUP BY 1),
l2 AS (SELECT l1.*, CASE WHEN pre IS NOT NULL THEN pre
                         WHEN (customer_id, order_date, total_amount) <> hdr.h THEN 'conflict' END AS reason
       FROM l1 LEFT JOIN hdr USING (order_id)),
l_acc AS (SELECT * FROM l2 WHERE reason IS NULL),
quarantine AS (
  SELECT feed, line_no, reason FROM (
    SELECT 'customer_feed' AS feed, line_no, 'repeat' AS reason,
           unnest(range(CAST(CASE WHEN cand THEN copies - 1 ELSE copies END AS BIGINT))) AS k FROM c_marked
    UNION ALL
    SELECT 'product_feed', line_no, 'repeat',
           unnest(range(CAST(CASE WHEN cand THEN copies - 1 ELSE copies END AS BIGINT))) FROM p_marked)
  UNION ALL SELECT 'customer_feed', line_no, reason FROM c_decided WHERE reason IS NOT NULL
  UNION ALL SELECT 'product_feed', line_no, reason FROM p_decided WHERE reason IS NOT NULL
  UNION ALL SELECT 'order_feed', line_no, reason FROM l2 WHERE reason IS NOT NULL),
country AS (SELECT row_number() OVER (ORDER BY f) AS id, country
            FROM (SELECT country, min((batch_no, line_no)) AS f FROM c_acc GROUP BY 1)),
city AS (SELECT row_number() OVER (ORDER BY x.f) AS id, x.city, country.id AS country_id
         FROM (SELECT city, arg_min(country, (batch_no, line_no)) AS country, min((batch_no, line_no)) AS f
               FROM c_acc GROUP BY 1) x LEFT JOIN country USING (country)),
address_named AS (SELECT row_number() OVER (ORDER BY x.f) AS id, x.address, x.city, city.id AS city_id,
                         x.postal AS postal_code
                  FROM (SELECT address, city, arg_min(postal, (batch_no, line_no)) AS postal,
                               min((batch_no, line_no)) AS f FROM c_acc GROUP BY 1, 2) x
                  LEFT JOIN city USING (city)),
customer AS (SELECT c.id, c.firstname AS first_name, c.lastname AS last_name, CAST(c.birthdate AS DATE) AS birthdate,
                    c.email, c.phone, a.id AS address_id, CAST(c.createdate AS DATE) AS create_date
             FROM c_acc c JOIN address_named a USING (address, city)),
supplier AS (SELECT row_number() OVER (ORDER BY f) AS id, supplier AS name
             FROM (SELECT supplier, min((batch_no, line_no)) AS f FROM p_acc GROUP BY 1)),
product AS (SELECT p.id, p.name, p.description, CAST(round(p.price) AS BIGINT) AS price, p.quantity,
                   p.category AS category_id, s.id AS supplier_id
            FROM p_acc p JOIN supplier s ON s.name = p.supplier),
orders AS (SELECT DISTINCT order_id AS id, customer_id, CAST(order_date AS DATE) AS date,
                  CAST(round(total_amount) AS BIGINT) AS amount FROM l_acc),
orderdetail AS (SELECT row_number() OVER (ORDER BY batch_no, line_no) AS id, order_id, product_id, quantity,
                       CAST(round(total_amount) AS BIGINT) AS unit_price FROM l_acc),
sales_extract AS (
  SELECT d.id AS detail_id, o.id AS order_id, o.customer_id, o.date AS order_date, o.amount, d.product_id,
         d.quantity, d.unit_price, c.first_name, c.last_name, c.birthdate, c.email, c.phone, p.name AS product_name,
         p.category_id, p.supplier_id, d.quantity * d.unit_price AS total_sales
  FROM orderdetail d JOIN orders o ON o.id = d.order_id JOIN customer c ON c.id = o.customer_id
  JOIN product p ON p.id = d.product_id),
kept AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY detail_id) AS rn FROM sales_extract),
dim_customer AS (SELECT c.id AS customerid, c.first_name AS firstname, c.last_name AS lastname, c.email,
                        a.address, DATE '1900-01-01' AS startdate, CAST(NULL AS DATE) AS enddate, true AS iscurrent
                 FROM customer c JOIN address_named a ON a.id = c.address_id),
dim_product AS (SELECT id AS productid, name, CAST(category_id AS VARCHAR) AS category,
                       CAST(price AS DECIMAL(10,2)) AS price FROM product),
dim_time AS (SELECT date, CAST(month(date) AS INT) AS month, CAST(quarter(date) AS INT) AS quarter,
                    CAST(year(date) AS INT) AS year FROM (SELECT DISTINCT date FROM orders)),
dim_order AS (SELECT id AS orderid, customer_id AS customerid, date AS orderdate,
                     CAST(amount AS DECIMAL(10,2)) AS totalamount FROM orders),
fact_sales AS (SELECT row_number() OVER (ORDER BY detail_id) AS salesid, order_id AS orderid,
                      product_id AS productid, customer_id AS customerid, order_date AS date,
                      CAST(quantity AS INT) AS quantity_sold, CAST(total_sales AS DECIMAL(10,2)) AS total_sales
               FROM kept WHERE rn = 1),
fact_payment AS (SELECT id AS paymentid, id AS orderid, customer_id AS customerid, date,
                        CAST(amount AS DECIMAL(10,2)) AS amount FROM orders)
"""

INGEST_WITH_QUARANTINE_SQL = LOADED_MODEL + "SELECT feed, line_no, reason FROM quarantine"
SALES_EXTRACT_SQL = LOADED_MODEL + "SELECT * FROM sales_extract"
DIM_CUSTOMER_SQL = LOADED_MODEL + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = LOADED_MODEL + "SELECT * FROM dim_product"
DIM_TIME_SQL = LOADED_MODEL + "SELECT * FROM dim_time"
DIM_ORDER_SQL = LOADED_MODEL + "SELECT * FROM dim_order"
FACT_SALES_SQL = LOADED_MODEL + "SELECT * FROM fact_sales"
FACT_PAYMENT_SQL = LOADED_MODEL + "SELECT * FROM fact_payment"
DISCARDED_SALES_LINES_SQL = LOADED_MODEL + """
SELECT x.detail_id, x.order_id, x.product_id, x.quantity, k.detail_id AS kept_detail_id, k.quantity AS kept_quantity
FROM kept x JOIN kept k ON k.order_id = x.order_id AND k.product_id = x.product_id AND k.rn = 1 WHERE x.rn > 1"""
SALES_BY_PRODUCT_SQL = LOADED_MODEL + """
SELECT p.name AS product_name, sum(f.total_sales) AS total_sales
FROM fact_sales f JOIN dim_product p USING (productid) GROUP BY p.name"""
SALES_BY_MONTH_SQL = LOADED_MODEL + """
SELECT t.month, t.year, sum(f.total_sales) AS total_sales FROM fact_sales f JOIN dim_time t USING (date)
GROUP BY t.month, t.year"""
TOP_PRODUCTS_SQL = LOADED_MODEL + """
SELECT p.name AS product_name, CAST(sum(f.quantity_sold) AS BIGINT) AS total_quantity_sold
FROM fact_sales f JOIN dim_product p USING (productid) GROUP BY p.name
ORDER BY total_quantity_sold DESC NULLS FIRST, product_name LIMIT 10"""
SALES_BY_CATEGORY_SQL = LOADED_MODEL + """
SELECT p.category, sum(f.total_sales) AS total_sales FROM fact_sales f JOIN dim_product p USING (productid)
GROUP BY p.category"""
SALES_BY_QUARTER_SQL = LOADED_MODEL + """
SELECT t.year, t.quarter, sum(f.total_sales) AS total_sales, CAST(sum(f.quantity_sold) AS BIGINT) AS units,
       count(DISTINCT f.orderid) AS orders FROM fact_sales f JOIN dim_time t USING (date) GROUP BY 1, 2"""
PAYMENTS_BY_MONTH_SQL = LOADED_MODEL + """
SELECT t.year, t.month, count(*) AS payments, sum(p.amount) AS amount, count(DISTINCT p.customerid) AS customers
FROM fact_payment p JOIN dim_time t USING (date) GROUP BY 1, 2"""
SALES_PAYMENT_GAP_SQL = LOADED_MODEL + """
SELECT p.orderid, coalesce(s.sales, 0) AS sales, p.amount AS payment, coalesce(s.sales, 0) - p.amount AS gap
FROM fact_payment p LEFT JOIN (SELECT orderid, sum(total_sales) AS sales FROM fact_sales GROUP BY 1) s USING (orderid)"""
SALES_BY_COUNTRY_SQL = LOADED_MODEL + """
SELECT co.country, ci.city, sum(f.total_sales) AS total_sales, count(DISTINCT f.customerid) AS customers
FROM fact_sales f JOIN customer c ON c.id = f.customerid JOIN address_named a ON a.id = c.address_id
JOIN city ci ON ci.id = a.city_id JOIN country co ON co.id = ci.country_id GROUP BY 1, 2"""
SALES_BY_SUPPLIER_SQL = LOADED_MODEL + """
SELECT s.name AS supplier, sum(f.total_sales) AS total_sales, CAST(sum(f.quantity_sold) AS BIGINT) AS units,
       count(DISTINCT f.productid) AS products
FROM fact_sales f JOIN product p ON p.id = f.productid JOIN supplier s ON s.id = p.supplier_id GROUP BY 1"""
CUSTOMER_RFM_SQL = LOADED_MODEL + """
SELECT customerid AS customer_id, max(date) AS last_order_date,
       CAST((SELECT max(date) FROM fact_payment) - max(date) AS INT) AS recency_days, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(20,2)) AS monetary, min(date) AS first_order_date
FROM fact_payment GROUP BY customerid"""
TOP_CUSTOMERS_SQL = LOADED_MODEL + """
SELECT CAST(row_number() OVER (ORDER BY paid DESC, customerid) AS INT) AS rank, customerid AS customer_id, email,
       CAST(paid AS DECIMAL(20,2)) AS paid, CAST(paid AS DOUBLE) / (SELECT sum(amount) FROM fact_payment) AS share
FROM (SELECT customerid, sum(amount) AS paid FROM fact_payment GROUP BY 1) LEFT JOIN dim_customer USING (customerid)
ORDER BY paid DESC, customerid LIMIT 100"""
COHORT_RETENTION_SQL = LOADED_MODEL + """,
m AS (SELECT DISTINCT customerid, date_trunc('month', date) AS month FROM fact_payment),
c AS (SELECT customerid, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INT) AS months_since,
       count(*) AS active_customers, s.cohort_size
FROM m JOIN c USING (customerid) JOIN s USING (cohort_month) GROUP BY 1, 2, 4"""
REPEAT_PURCHASE_INTERVAL_SQL = LOADED_MODEL + """,
i AS (SELECT customerid, date, date - lag(date) OVER (PARTITION BY customerid ORDER BY date, orderid) AS days
      FROM fact_payment)
SELECT customerid AS customer_id, count(*) AS orders, avg(days) AS avg_days, CAST(median(days) AS DOUBLE) AS median_days,
       CAST(min(days) AS INT) AS min_days, CAST(max(days) AS INT) AS max_days, max(date) AS last_order_date
FROM i WHERE customerid IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
BASKET_SIZE_BY_MONTH_SQL = LOADED_MODEL + """,
o AS (SELECT orderid, count(*) AS products, sum(quantity_sold) AS units, sum(total_sales) AS sales,
                  min(date) AS date FROM fact_sales GROUP BY 1)
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, count(*) AS orders,
       avg(products) AS avg_products, avg(units) AS avg_units, avg(CAST(sales AS DOUBLE)) AS avg_sales,
       max(products) AS max_products FROM o GROUP BY 1, 2"""

QUARANTINE_SUMMARY_SQL = LOADED_MODEL + """,
sizes AS (SELECT 'customer_feed' AS feed, count(*) AS n FROM customer_feed
          UNION ALL SELECT 'product_feed', count(*) FROM product_feed
          UNION ALL SELECT 'order_feed', count(*) FROM order_feed)
SELECT q.feed, q.reason, count(*) AS rejected_rows, count(*) / any_value(sizes.n) AS share_of_feed
FROM quarantine q JOIN sizes USING (feed) GROUP BY 1, 2"""


def loaded_model_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        
        
        
        "sales_by_product": SALES_BY_PRODUCT_SQL,
        "sales_by_month": SALES_BY_MONTH_SQL, "top_products": TOP_PRODUCTS_SQL,
        "sales_by_category": SALES_BY_CATEGORY_SQL, "sales_by_quarter": SALES_BY_QUARTER_SQL,
        "payments_by_month": PAYMENTS_BY_MONTH_SQL, "sales_payment_gap": SALES_PAYMENT_GAP_SQL,
        "sales_by_country": SALES_BY_COUNTRY_SQL, "sales_by_supplier": SALES_BY_SUPPLIER_SQL,
        
        "basket_size_by_month": BASKET_SIZE_BY_MONTH_SQL,
        "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    }
