"""SQL fragments that parse and validate the feeds, used by the load queries' reference SQL."""

from cartlake.queries.sql_parts import trim_sql

# Split each data line into a list f of trimmed fields, padded with empty strings.
FIELDS_CTE = rf"""
fields AS (
    SELECT *, list_transform(
        regexp_extract_all(
            ',' || regexp_replace(line_text, '\r$', '') || ',,,,,,,', ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda raw: {trim_sql('''if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw)''')}) AS f
    FROM feed_lines WHERE line_no <> 1)"""
SUPPLIER_EMAIL_SQL = """if(file_name IN (
    SELECT file_name FROM feed_lines
    WHERE feed = 'suppliers' AND line_no = 1 AND contains(line_text, 'contact_name')
), f[4], f[3])"""


def number(field: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({field}, '{pattern}'), TRY_CAST({field} AS {data_type}), NULL)"


def parse_id_sql(field: str) -> str:
    return number(field, "[0-9]+", "BIGINT")


def _parse_money_sql(field: str) -> str:
    return number(field, r"[+-]?[0-9]+(\.[0-9]+)?", "DECIMAL(10,2)")


def _parse_email_sql(field: str) -> str:
    return f"coalesce(nullif({field}, ''), 'unknown@example.invalid')"


def _date(field: str, formats: dict[str, str]) -> str:
    century = rf"if(regexp_matches({field}, '[7-9]\d$'), '19', '20')"
    with_full_year = f"{field}[:-3] || {century} || {field}[-2:]"
    cases = "".join(
        f"\n        WHEN regexp_full_match({field}, '{pattern}') THEN "
        f"try_strptime({with_full_year if '%y' in fmt else field}, '{fmt.replace('%y', '%Y')}')"
        for pattern, fmt in formats.items()
    )
    return f"(CASE WHEN contains({field}, '0000') THEN NULL {cases} END)::DATE"


_ISO_DATE_FORMATS = {r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d"}
_ORDER_DATE_FORMATS = {
    r"\d\d?-[A-Za-z]{3}-\d\d": "%d-%b-%y",
    r"\d\d?/\d\d?/\d\d": "%m/%d/%y",
    r"[A-Za-z]+ \d\d?, \d{4}": "%B %d, %Y",
    r"\d\d?-\d\d?-\d{4}": "%m-%d-%Y",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    **_ISO_DATE_FORMATS,
}
FEED_COLUMN_EXPRESSIONS = {
    "categories": {"category_id": parse_id_sql("f[1]"), "category_name": "f[2]"},
    "suppliers": {
        "supplier_id": parse_id_sql("f[1]"),
        "supplier_name": "f[2]",
        "contact_email": _parse_email_sql(SUPPLIER_EMAIL_SQL),
    },
    "customers": {
        "customer_id": parse_id_sql("f[1]"),
        "first_name": "f[2]",
        "last_name": "f[3]",
        "email": _parse_email_sql("f[4]"),
        "registration_date": _date("f[5]", _ISO_DATE_FORMATS),
        "city": "f[6]",
        "state": "f[7]",
        "zipcode": "f[8]",
    },
    "products": {
        "product_id": parse_id_sql("f[1]"),
        "product_name": "f[2]",
        "price": _parse_money_sql("f[3]"),
        "category_id": parse_id_sql("f[4]"),
        "supplier_id": parse_id_sql("f[5]"),
    },
    "orders": {
        "order_id": parse_id_sql("f[1]"),
        "customer_id": parse_id_sql("f[2]"),
        "order_date": _date("f[3]", _ORDER_DATE_FORMATS),
        "total_amount": _parse_money_sql("f[4]"),
    },
    "order_items": {
        "order_item_id": parse_id_sql("f[1]"),
        "order_id": parse_id_sql("f[2]"),
        "product_id": parse_id_sql("f[3]"),
        "quantity": number("f[4]", "[+-]?[0-9]+", "INT"),
        "price": _parse_money_sql("f[5]"),
    },
    "reviews": {
        "review_id": parse_id_sql("f[1]"),
        "product_id": parse_id_sql("f[2]"),
        "customer_id": parse_id_sql("f[3]"),
        "rating": number("f[4]", "[1-5]", "INT"),
        "review_text": "f[5]",
        "review_date": _date("f[6]", _ISO_DATE_FORMATS),
    },
}


def judged(feed: str) -> str:
    """Build two CTEs: the feed's lines with their rejection reason, if any, and its valid rows."""
    columns = FEED_COLUMN_EXPRESSIONS[feed]
    key = next(iter(columns))
    bad_key = " OR ".join(f"{name} IS NULL" for name in columns if name.endswith("_id"))
    bad_number = " OR ".join(
        f"{name} IS NULL" for name in columns if name in ("price", "quantity")
    )
    return f"""
judged_{feed} AS (
    SELECT *, coalesce(fault, if(line_id > first_good, 'duplicate_key', NULL)) AS reason
    FROM (SELECT *, min(line_id) FILTER (fault IS NULL) OVER (PARTITION BY {key}) AS first_good
          FROM (SELECT *, CASE WHEN {bad_key} THEN 'bad_key'
                               WHEN {bad_number or "false"} THEN 'bad_number' END AS fault
                FROM (SELECT *, {", ".join(f"{sql} AS {name}" for name, sql in columns.items())}
                      FROM fields WHERE feed = '{feed}')))),
loaded_{feed} AS (SELECT {", ".join(columns)} FROM judged_{feed} WHERE reason IS NULL)"""


def loaded_feed_sql(feed: str) -> str:
    return f"WITH {FIELDS_CTE}, {judged(feed)} SELECT * FROM loaded_{feed}"


ALL_FEEDS_CTES = f"{FIELDS_CTE}, {', '.join(map(judged, FEED_COLUMN_EXPRESSIONS))}"
ALL_LINES_SQL = " UNION ALL ".join(
    f"SELECT line_id, feed, file_name, line_no, line_text, reason, first_good FROM judged_{feed}"
    for feed in FEED_COLUMN_EXPRESSIONS
)
