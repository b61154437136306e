"""Building blocks of the reference SQL (DuckDB dialect).

The statements read the source tables registered as views under their own
names.  They restate the shared definitions independently of the Spark code:
the current row of a rental, payment or customer, normalised text, and the
rental's car, store and their places.
"""

from __future__ import annotations

from fleetstar.sources.schemas import SCHEMAS

# Current rental: greatest technical_timestamp, then a returned row, then the
# greatest remaining columns in table order (nulls lowest); repeats count once.
LATEST_RENTAL = """
lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rental_id ORDER BY technical_timestamp DESC NULLS LAST, (return_date IS NOT NULL) DESC,
        rental_rate DESC NULLS LAST, customer_id DESC NULLS LAST, inventory_id DESC NULLS LAST,
        staff_id DESC NULLS LAST, rental_date DESC NULLS LAST, return_date DESC NULLS LAST,
        payment_deadline DESC NULLS LAST, create_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM rental WHERE rental_id IS NOT NULL))
  WHERE rn = 1)"""

# Current payment: greatest last_update, then the greatest remaining columns.
LATEST_PAYMENT = """
lp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY payment_id ORDER BY last_update DESC NULLS LAST, customer_id DESC NULLS LAST,
        rental_id DESC NULLS LAST, amount DESC NULLS LAST, payment_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM payment WHERE payment_id IS NOT NULL))
  WHERE rn = 1)"""

# Current customer row: greatest last_update, then the greatest remaining columns.
LATEST_RENTER = """
lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id ORDER BY last_update DESC NULLS LAST, first_name DESC NULLS LAST,
        last_name DESC NULLS LAST, address_id DESC NULLS LAST, email DESC NULLS LAST,
        birth_date DESC NULLS LAST, create_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM renter WHERE customer_id IS NOT NULL))
  WHERE rn = 1)"""

# Place of an address: its city row's city and country (nulls when missing).
PLACE = """
place AS (
  SELECT a.address_id, c.city, c.country FROM address a LEFT JOIN city c ON a.city_id = c.city_id)"""

# Home store of each car with the store's city and country.
CAR_STORE = """
car_store AS (
  SELECT i.inventory_id, i.store_id, p.city, p.country
  FROM inventory i LEFT JOIN store s ON i.store_id = s.store_id
  LEFT JOIN place p ON s.address_id = p.address_id)"""


def norm(expr: str) -> str:
    """Trimmed, lower-cased text."""
    return f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"

# Customer versions: a change of (city, country) between consecutive distinct
# rows (ordered by last_update, then the remaining columns) opens a version.
HISTORY = """
crow AS (
  SELECT r.*, p.city, p.country FROM (SELECT DISTINCT * FROM renter WHERE customer_id IS NOT NULL) r
  LEFT JOIN place p ON r.address_id = p.address_id),
cord AS (
  SELECT *, row_number() OVER w AS rn, lag(city) OVER w AS prev_city, lag(country) OVER w AS prev_country
  FROM crow WINDOW w AS (PARTITION BY customer_id ORDER BY last_update NULLS FIRST, first_name NULLS FIRST,
    last_name NULLS FIRST, address_id NULLS FIRST, email NULLS FIRST, birth_date NULLS FIRST, create_date NULLS FIRST)),
cmark AS (
  SELECT *, sum(CASE WHEN rn = 1 OR city IS DISTINCT FROM prev_city OR country IS DISTINCT FROM prev_country
                THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY rn) AS version FROM cord),
cver AS (
  SELECT customer_id, version::INT AS version,
    first(first_name ORDER BY rn DESC) AS first_name, first(last_name ORDER BY rn DESC) AS last_name,
    first(email ORDER BY rn DESC) AS email, first(birth_date ORDER BY rn DESC) AS birth_date,
    first(city ORDER BY rn) AS city, first(country ORDER BY rn) AS country,
    CASE WHEN version = 1 THEN first(create_date ORDER BY rn) ELSE first(last_update ORDER BY rn) END AS effective_date,
    first(create_date ORDER BY rn) AS create_date, first(last_update ORDER BY rn DESC) AS last_update
  FROM cmark GROUP BY customer_id, version),
hist AS (
  SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY version) AS end_date,
         lead(effective_date) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
  FROM cver)"""

# The version of each current rental's customer valid on its rental date.
RENTAL_VERSION = """
rv AS (
  SELECT lr.rental_id, max(h.version) AS version FROM lr JOIN hist h ON lr.customer_id = h.customer_id
  WHERE lr.rental_date IS NOT NULL
    AND (h.version = 1 OR CAST(h.effective_date AS DATE) <= lr.rental_date)
    AND (h.end_date IS NULL OR lr.rental_date < CAST(h.end_date AS DATE))
  GROUP BY lr.rental_id),
rvx AS (
  SELECT lr.*, rv.version AS customer_version, h.city, h.country, h.birth_date
  FROM lr LEFT JOIN rv ON lr.rental_id = rv.rental_id
  LEFT JOIN hist h ON h.customer_id = lr.customer_id AND h.version = rv.version)"""


# The tables as of the second night: extracts appended, master tables with every
# newer change applied (of equal stamps the stored row, then the earliest change).
def _appended(table: str) -> str:
    return f"""
both_{table} AS (SELECT * FROM {table} UNION ALL SELECT * FROM next_{table})"""


def _changed_master(table: str) -> str:
    columns = SCHEMAS[table].fieldNames()
    listed = ", ".join(columns)
    return f"""
both_{table} AS (
  SELECT {listed} FROM (
    SELECT {listed}, NULL AS change_id FROM {table} UNION ALL
    SELECT {listed}, change_id FROM next_master WHERE source_table = '{table}')
  WHERE {columns[0]} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {columns[0]} ORDER BY last_update DESC NULLS LAST, change_id NULLS FIRST) = 1)"""


NIGHTS_RENTAL = _appended("rental")
NIGHTS_INVENTORY = _changed_master("inventory")
#: Every table that changes from one night to the next.
NIGHTS = (*map(_appended, ("renter", "rental", "payment")), *map(_changed_master, ("equipment", "car", "store", "address", "staff", "inventory")))
