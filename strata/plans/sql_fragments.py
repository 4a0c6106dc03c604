"""Shared pieces of the DuckDB statements that state the jobs' expected results.

Each job module keeps its own statement beside its code, and the tests compare
the job with it; these are
the definitions several statements share, written once.
"""

# Order time: trimmed text shaped 'YYYY-MM-DD' with an optional ' HH:MM:SS' or 'THH:MM:SS'.
ORDER_TIME = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?') "
    "THEN try_strptime(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), 'T', ' '), "
    "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
)


def order_time(column: str = "order_date") -> str:
    return ORDER_TIME.format(c=column)


# Current order lines: latest landing per (order, customer, product), NULL matching NULL.
# Rows tied on the ordering are told apart by their remaining columns, greatest first, as the
# jobs do.
CURRENT_LINES = """{name} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, customer_id, product_id
      ORDER BY delivered_at DESC NULLS LAST, delivery_file DESC NULLS LAST,
               total_amount DESC NULLS LAST, order_date DESC NULLS LAST,
               _rescued_data DESC NULLS LAST) AS _rn
    FROM {src}) WHERE _rn = 1)"""

# Latest customer row per non-NULL customer_id.
LATEST_CUSTOMERS = """{name} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY delivered_at DESC NULLS LAST, delivery_file DESC NULLS LAST, email DESC NULLS LAST,
               last_name DESC NULLS LAST, first_name DESC NULLS LAST,
               region_id DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS _rn
    FROM {src} WHERE customer_id IS NOT NULL) WHERE _rn = 1)"""

# Latest product row per non-NULL product_id.
LATEST_PRODUCTS = """{name} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY updated_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
               delivery_file DESC NULLS LAST, price DESC NULLS LAST,
               product_name DESC NULLS LAST, brand DESC NULLS LAST,
               category DESC NULLS LAST, description DESC NULLS LAST,
               _rescued_data DESC NULLS LAST) AS _rn
    FROM {src} WHERE product_id IS NOT NULL) WHERE _rn = 1)"""

# Mail domain: text after the first '@' up to the next one; NULL without an '@'.
EMAIL_DOMAIN = "CASE WHEN strpos({c}, '@') > 0 THEN string_split({c}, '@')[2] END"


def email_domain(column: str = "email") -> str:
    return EMAIL_DOMAIN.format(c=column)


def current_lines(src: str = "order_lines", name: str = "current_lines") -> str:
    return CURRENT_LINES.format(src=src, name=name)


def latest_customers(src: str = "customers", name: str = "latest_customers") -> str:
    return LATEST_CUSTOMERS.format(src=src, name=name)


def latest_products(src: str = "products", name: str = "latest_products") -> str:
    return LATEST_PRODUCTS.format(src=src, name=name)


def monthly_loads(table: str, n: int | None) -> str:
    """CTEs ``bounds`` and ``loads(i, c)``: the cut-off of each monthly load over ``table``.

    Load i takes rows landed before c, the first instant of the i-th month
    after the first landing month; without ``n`` loads run to the last month.
    """
    count = str(n) if n else "datediff('month', m0, date_trunc('month', mx)) + 1"
    return f"""bounds AS (
  SELECT CAST(date_trunc('month', min(delivered_at)) AS TIMESTAMP) AS m0,
         max(delivered_at) AS mx FROM {table}),
loads AS (
  SELECT i, m0 + to_months(CAST(i AS INTEGER)) AS c
  FROM (SELECT unnest(generate_series(1, {count})) AS i, m0 FROM bounds))"""
