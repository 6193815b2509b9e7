"""SQL statements (DuckDB dialect) of what the report stages and the report return.

Each constant states what one query returns, over views named after the ten
source tables.  They are written the plain way, joining facts to dimensions
row by row, so that comparing them with the Spark plans (which aggregate
before joining) checks those rewrites.  DuckDB notes: ``/`` on decimals gives
a double, so exact rounding is done in integer arithmetic.
"""

CURRENT_RENTALS = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)"""

DISTINCT_PAYMENTS = """pay AS (SELECT DISTINCT * FROM payment)"""

# whole 24-hour periods from s to e, truncated toward zero
WHOLE_DAYS = "CAST(trunc((epoch_us({e}) - epoch_us({s})) / 86400000000.0) AS INTEGER)"


def whole_days(s: str, e: str) -> str:
    return WHOLE_DAYS.format(s=s, e=e)


def rounded_ratio(n: str, d: str, scale_factor: int = 1) -> str:
    """(n * scale_factor) / d exactly, rounded half away from zero to 2 places, as DECIMAL(20,2)."""
    num = f"({n}) * {scale_factor}"
    return (
        f"CAST(CAST(sign({num}) * ((200 * abs({num}) + ({d})) // (2 * ({d}))) AS DECIMAL(20,0)) "
        f"* 0.01 AS DECIMAL(20,2))"
    )


FILM_RENTALS = """fr AS (
  SELECT c.*, CAST(c.rental_date AS DATE) AS rental_day, f.film_id, f.title, f.rating, f.rental_duration
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id
)"""

CATEGORY_LINKS = """cat_links AS (
  SELECT CAST(c.rental_date AS DATE) AS rental_day, k.name AS category_name
  FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN category k ON k.category_id = fc.category_id
)"""

CITY_RENTALS = """city_rentals AS (
  SELECT CAST(c.rental_date AS DATE) AS rental_day, ci.city
  FROM cur c JOIN renter r ON r.customer_id = c.customer_id
  JOIN address a ON a.address_id = r.address_id JOIN city ci ON ci.city_id = a.city_id
)"""

STAFF_RENTALS = """staff_rentals AS (
  SELECT CAST(c.rental_date AS DATE) AS rental_day, s.staff_id,
         coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, '') AS full_name, c.rental_id
  FROM staff s LEFT JOIN cur c ON c.staff_id = s.staff_id
)"""


def top_label(source: str, label: str, label_as: str, count_as: str, desc: bool = True) -> str:
    order = "DESC" if desc else "ASC"
    return f"""SELECT rental_day, {label} AS {label_as}, CAST(n AS BIGINT) AS {count_as} FROM (
  SELECT rental_day, {label}, n,
         row_number() OVER (PARTITION BY rental_day ORDER BY n {order}, {label} ASC NULLS LAST) AS rk
  FROM (SELECT rental_day, {label}, count(*) AS n FROM {source} GROUP BY rental_day, {label})
) WHERE rk = 1"""


DAILY_REVENUE_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
daily AS (
  SELECT CAST(c.rental_date AS DATE) AS rental_day, count(c.rental_id) AS total_rentals,
         coalesce(sum(p.amount), 0) AS total_revenue, max(p.amount) AS max_paid_amount,
         min(p.amount) AS min_paid_amount
  FROM cur c LEFT JOIN pay p ON p.rental_id = c.rental_id
  GROUP BY 1
)
SELECT rental_day, CAST(total_rentals AS BIGINT) AS total_rentals,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(max_paid_amount AS DECIMAL(12,2)) AS max_paid_amount,
       CAST(min_paid_amount AS DECIMAL(12,2)) AS min_paid_amount,
       CAST(lag(total_rentals, 1, 0) OVER (ORDER BY rental_day) AS BIGINT) AS previous_day,
       CAST(coalesce(total_rentals - lag(total_rentals) OVER (ORDER BY rental_day), 0) AS BIGINT)
         AS rental_difference
FROM daily"""

DAILY_DURATION_STATS_SQL = f"""WITH {CURRENT_RENTALS}, {FILM_RENTALS},
d AS (SELECT rental_day, rental_duration, {whole_days('rental_date', 'return_date')} AS dur FROM fr),
g AS (
  SELECT rental_day, count(*) AS total_rentals, sum(dur) AS s, count(dur) AS c,
         count(CASE WHEN dur = rental_duration THEN 1 END) AS on_time,
         count(CASE WHEN dur > rental_duration THEN 1 END) AS late
  FROM d GROUP BY 1
)
SELECT rental_day, CAST(total_rentals AS BIGINT) AS total_rentals,
       CASE WHEN c > 0 THEN CAST({rounded_ratio('s', 'c')} AS DECIMAL(12,2)) END AS avg_rental_duration,
       CAST(on_time AS BIGINT) AS returned_on_time, CAST(late AS BIGINT) AS late_returns
FROM g"""

DAILY_CATEGORY_COUNTS_SQL = f"""WITH {CURRENT_RENTALS}, {CATEGORY_LINKS}
SELECT rental_day, category_name, CAST(count(*) AS BIGINT) AS rentals FROM cat_links GROUP BY 1, 2"""

DAILY_TOP_CATEGORY_SQL = f"""WITH {CURRENT_RENTALS}, {CATEGORY_LINKS}
{top_label('cat_links', 'category_name', 'most_rented_category', 'total_rentals_per_cat')}"""

DAILY_BOTTOM_CATEGORY_SQL = f"""WITH {CURRENT_RENTALS}, {CATEGORY_LINKS}
{top_label('cat_links', 'category_name', 'least_rented_category', 'total_rentals_per_least_cat', desc=False)}"""

DAILY_FILM_COUNTS_SQL = f"""WITH {CURRENT_RENTALS}, {FILM_RENTALS}
SELECT rental_day, film_id, title, CAST(count(*) AS BIGINT) AS rentals FROM fr GROUP BY 1, 2, 3"""

DAILY_RATING_COUNTS_SQL = f"""WITH {CURRENT_RENTALS}, {FILM_RENTALS}
SELECT rental_day, rating, CAST(count(*) AS BIGINT) AS rentals FROM fr GROUP BY 1, 2"""

DAILY_TOP_MOVIE_SQL = f"""WITH {CURRENT_RENTALS}, {FILM_RENTALS}
SELECT rental_day, most_rented_movie FROM (
{top_label('fr', 'title', 'most_rented_movie', 'n_title')})"""

DAILY_TOP_RATING_SQL = f"""WITH {CURRENT_RENTALS}, {FILM_RENTALS}
{top_label('fr', 'rating', 'most_rented_rating', 'rentals_per_rating')}"""

DAILY_CITY_COUNTS_SQL = f"""WITH {CURRENT_RENTALS}, {CITY_RENTALS}
SELECT rental_day, city, CAST(count(*) AS BIGINT) AS rentals FROM city_rentals GROUP BY 1, 2"""

DAILY_TOP_CITY_SQL = f"""WITH {CURRENT_RENTALS}, {CITY_RENTALS}
{top_label('city_rentals', 'city', 'city_with_most_customers', 'total_customers')}"""

DAILY_STAFF_COUNTS_SQL = f"""WITH {CURRENT_RENTALS}, {STAFF_RENTALS}
SELECT rental_day, staff_id, full_name, CAST(count(rental_id) AS BIGINT) AS rentals
FROM staff_rentals GROUP BY 1, 2, 3"""

DAILY_TOP_STAFF_SQL = f"""WITH {CURRENT_RENTALS}, {STAFF_RENTALS}
SELECT rental_day, best_staff_name, CAST(n AS BIGINT) AS best_staff_rental_count FROM (
  SELECT rental_day, full_name AS best_staff_name, n,
         row_number() OVER (PARTITION BY rental_day ORDER BY n DESC, full_name ASC NULLS LAST) AS rk
  FROM (SELECT rental_day, full_name, count(rental_id) AS n FROM staff_rentals GROUP BY 1, 2)
) WHERE rk = 1"""

DAILY_CUSTOMER_ACTIVITY_SQL = f"""WITH {CURRENT_RENTALS},
g AS (
  SELECT CAST(c.rental_date AS DATE) AS rental_day, count(c.rental_id) AS total,
         count(CASE WHEN r.active = 1 THEN c.rental_id END) AS active
  FROM cur c JOIN renter r ON r.customer_id = c.customer_id GROUP BY 1
)
SELECT rental_day, CAST(total AS BIGINT) AS total_customers, CAST(active AS BIGINT) AS total_active_customers,
       CAST({rounded_ratio('active', 'total', 100)} AS DECIMAL(5,2)) AS active_customers_percentage
FROM g"""

CUSTOMER_DAY_FILM_COUNTS_SQL = f"""WITH {CURRENT_RENTALS}, {FILM_RENTALS}
SELECT fr.rental_day, fr.customer_id, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(DISTINCT fr.film_id) AS BIGINT) AS distinct_films
FROM fr JOIN renter r ON r.customer_id = fr.customer_id GROUP BY 1, 2"""

DAILY_MULTI_FILM_CUSTOMERS_SQL = f"""WITH {CURRENT_RENTALS}, {FILM_RENTALS},
per AS (
  SELECT fr.rental_day, fr.customer_id, count(DISTINCT fr.film_id) AS films
  FROM fr JOIN renter r ON r.customer_id = fr.customer_id GROUP BY 1, 2
)
SELECT rental_day, CAST(count(*) AS BIGINT) AS total_customers_renting_more_than_one_movie_per_day
FROM per WHERE films > 1 GROUP BY 1"""

RENTAL_PAYMENT_TOTALS_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS}
SELECT c.rental_id, CAST(count(p.payment_id) AS BIGINT) AS payments,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(22,2)) AS paid_total,
       CAST(max(p.amount) AS DECIMAL(12,2)) AS max_amount, CAST(min(p.amount) AS DECIMAL(12,2)) AS min_amount
FROM cur c LEFT JOIN pay p ON p.rental_id = c.rental_id GROUP BY c.rental_id"""

RENTAL_ELAPSED_DAYS_SQL = f"""WITH {CURRENT_RENTALS},
r AS (
  SELECT c.rental_id, CAST(c.rental_date AS DATE) AS rental_day, c.return_date,
         {whole_days('c.rental_date', 'c.return_date')} AS duration_days, f.rental_duration AS allowed_days
  FROM cur c LEFT JOIN inventory i ON i.inventory_id = c.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
)
SELECT rental_id, rental_day, duration_days, CAST(allowed_days AS INTEGER) AS allowed_days,
       CASE WHEN return_date IS NULL THEN 'open' WHEN allowed_days IS NULL THEN 'unknown'
            WHEN duration_days = allowed_days THEN 'on_time' WHEN duration_days > allowed_days THEN 'late'
            ELSE 'early' END AS status
FROM r"""

STAFF_DISPLAY_NAMES_SQL = """SELECT staff_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
FROM staff"""

DAILY_REVENUE_CHANGE_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS},
daily AS (
  SELECT CAST(c.rental_date AS DATE) AS rental_day, coalesce(sum(p.amount), 0) AS revenue
  FROM cur c LEFT JOIN pay p ON p.rental_id = c.rental_id GROUP BY 1
)
SELECT rental_day, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(lag(revenue) OVER (ORDER BY rental_day) AS DECIMAL(22,2)) AS previous_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY rental_day) AS DECIMAL(23,2)) AS revenue_change
FROM daily"""


DAILY_REPORT_SQL = f"""WITH {CURRENT_RENTALS}, {DISTINCT_PAYMENTS}, {FILM_RENTALS}, {CATEGORY_LINKS},
{CITY_RENTALS}, {STAFF_RENTALS},
revenue AS (
  SELECT rental_day, total_rentals, total_revenue, max_paid_amount, min_paid_amount,
         coalesce(total_rentals - lag(total_rentals) OVER (ORDER BY rental_day), 0) AS rental_difference
  FROM (
    SELECT CAST(c.rental_date AS DATE) AS rental_day, count(c.rental_id) AS total_rentals,
           coalesce(sum(p.amount), 0) AS total_revenue, max(p.amount) AS max_paid_amount,
           min(p.amount) AS min_paid_amount
    FROM cur c LEFT JOIN pay p ON p.rental_id = c.rental_id GROUP BY 1)
),
durations AS (
  SELECT rental_day, count(*) AS total_rentals, sum(dur) AS s, count(dur) AS c,
         count(CASE WHEN dur = rental_duration THEN 1 END) AS on_time,
         count(CASE WHEN dur > rental_duration THEN 1 END) AS late
  FROM (SELECT rental_day, rental_duration, {whole_days('rental_date', 'return_date')} AS dur FROM fr)
  GROUP BY 1
),
cat_top AS ({top_label('cat_links', 'category_name', 'most_rented_category', 'total_rentals_per_cat')}),
cat_bottom AS ({top_label('cat_links', 'category_name', 'least_rented_category', 'total_rentals_per_least_cat',
                  desc=False)}),
movie_top AS ({top_label('fr', 'title', 'most_rented_movie', 'n_title')}),
city_top AS ({top_label('city_rentals', 'city', 'city_with_most_customers', 'n_city')}),
rating_top AS ({top_label('fr', 'rating', 'most_rented_rating', 'rentals_per_rating')}),
activity AS (
  SELECT CAST(c.rental_date AS DATE) AS rental_day, count(c.rental_id) AS total,
         count(CASE WHEN r.active = 1 THEN c.rental_id END) AS active
  FROM cur c JOIN renter r ON r.customer_id = c.customer_id GROUP BY 1
),
multi AS (
  SELECT rental_day, count(*) AS multi FROM (
    SELECT fr.rental_day, fr.customer_id, count(DISTINCT fr.film_id) AS films
    FROM fr JOIN renter r ON r.customer_id = fr.customer_id GROUP BY 1, 2) WHERE films > 1 GROUP BY 1
),
staff_top AS (
  SELECT rental_day, full_name AS best_staff_name, n AS best_staff_rental_count FROM (
    SELECT rental_day, full_name, n,
           row_number() OVER (PARTITION BY rental_day ORDER BY n DESC, full_name ASC NULLS LAST) AS rk
    FROM (SELECT rental_day, full_name, count(rental_id) AS n FROM staff_rentals GROUP BY 1, 2))
  WHERE rk = 1
)
SELECT revenue.rental_day,
  CAST(revenue.total_rentals AS BIGINT) AS total_rentals,
  CAST(revenue.rental_difference AS BIGINT) AS rental_difference,
  CAST(revenue.total_revenue AS DECIMAL(22,2)) AS total_revenue,
  CAST(coalesce(revenue.max_paid_amount, 0) AS DECIMAL(12,2)) AS max_paid_amount,
  CAST(coalesce(revenue.min_paid_amount, 0) AS DECIMAL(12,2)) AS min_paid_amount,
  CASE WHEN durations.c > 0 THEN CAST({rounded_ratio('durations.s', 'durations.c')} AS DECIMAL(12,2)) END AS avg_rental_duration,
  CAST(durations.on_time AS BIGINT) AS returned_on_time,
  CAST(durations.late AS BIGINT) AS late_returns,
  CAST((durations.late * 100) // durations.total_rentals AS BIGINT) AS percentage_late_returns,
  cat_top.most_rented_category, cat_top.total_rentals_per_cat,
  cat_bottom.least_rented_category, cat_bottom.total_rentals_per_least_cat,
  movie_top.most_rented_movie,
  city_top.city_with_most_customers,
  rating_top.most_rented_rating, rating_top.rentals_per_rating,
  CAST(activity.total AS BIGINT) AS total_customers,
  CAST(activity.active AS BIGINT) AS total_active_customers,
  CAST({rounded_ratio('activity.active', 'activity.total', 100)} AS DECIMAL(5,2)) AS active_customers_perc,
  CAST(coalesce(multi.multi, 0) AS BIGINT) AS total_customers_renting_more_than_one_movie_per_day,
  staff_top.best_staff_name,
  CAST(staff_top.best_staff_rental_count AS BIGINT) AS best_staff_rental_count
FROM revenue
LEFT JOIN durations ON durations.rental_day = revenue.rental_day
LEFT JOIN cat_top ON cat_top.rental_day = durations.rental_day
LEFT JOIN cat_bottom ON cat_bottom.rental_day = cat_top.rental_day
LEFT JOIN movie_top ON movie_top.rental_day = cat_bottom.rental_day
LEFT JOIN city_top ON city_top.rental_day = movie_top.rental_day
LEFT JOIN rating_top ON rating_top.rental_day = city_top.rental_day
LEFT JOIN activity ON activity.rental_day = rating_top.rental_day
LEFT JOIN staff_top ON staff_top.rental_day = activity.rental_day
LEFT JOIN multi ON multi.rental_day = staff_top.rental_day"""

DAILY_REPORT_RANGE_SQL = f"""SELECT * FROM ({DAILY_REPORT_SQL})
WHERE rental_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""

REPORT_KEY_CHECK_SQL = f"""SELECT rental_day, CAST(count(*) AS BIGINT) AS rows FROM ({DAILY_REPORT_SQL})
GROUP BY rental_day HAVING rental_day IS NULL OR count(*) > 1"""
