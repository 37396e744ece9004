"""SQL fragments shared by the reference SQL of several queries."""

from cartlake.queries import RUN_TIME
from cartlake.schemas import Entity

NOW_SQL = f"TIMESTAMP '{RUN_TIME}'"
TODAY_SQL = f"DATE '{RUN_TIME.date()}'"
MAX_LENGTH_SQL = """CASE WHEN column_name IN ('first_name', 'last_name', 'city') THEN 100
    WHEN column_name = 'state' THEN 10
    WHEN column_name = 'zipcode' THEN 20
    WHEN regexp_matches(column_name, 'email|_name') THEN 255 END"""


def trim_sql(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def amount_sql(quantity: str = "quantity", price: str = "price") -> str:
    return f"(({quantity})::DECIMAL(20,0) * {price})::DECIMAL(38,2)"


def _scaled_mean_rating_sql(rating: str) -> str:
    valid_filter = f"FILTER ({rating} BETWEEN 1 AND 5)"
    return f"((20000 * sum({rating}) {valid_filter} + count(*) {valid_filter}) // (2 * count(*) {valid_filter}))"


def mean_rating_4dp_sql(rating: str = "rating") -> str:
    """Build SQL for the mean of valid (1-5) ratings, rounded half up using integer arithmetic."""
    return f"({_scaled_mean_rating_sql(rating)}::INT * 0.0001)::DECIMAL(5,4)"


def mean_rating_2dp_sql(rating: str = "rating") -> str:
    return (
        f"((({_scaled_mean_rating_sql(rating)} + 50) // 100)::INT * 0.01)::DECIMAL(3,2)"
    )


def date_key_sql(date: str) -> str:
    return f"strftime({date}, '%Y%m%d')::INT"


def is_valid_vector_sql(vector: str) -> str:
    return (
        f"(len({vector}) = 64 AND len(list_filter({vector}, lambda x: isfinite(x))) = 64"
        f" AND len(list_filter({vector}, lambda x: x <> 0)) > 0)"
    )


def apply_changes_sql(
    table: str, entity: str, columns: str, condition: str = "true"
) -> str:
    """Build SQL that applies the latest change per key and selects the key and ``columns``."""
    key = f"{entity}_id"
    new_values = ", ".join(f"new_{name}" for name in columns.split(", "))
    return f"""
    WITH last_change AS (
        SELECT * FROM row_changes
        WHERE entity = '{entity}' AND {key} IS NOT NULL AND op IN ('I', 'U', 'D') AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1)
    SELECT {key}, {columns} FROM {table} ANTI JOIN last_change USING ({key})
    UNION ALL
    SELECT {key}, {new_values} FROM last_change WHERE op <> 'D'"""


def apply_item_changes_sql(condition: str = "true") -> str:
    columns = "order_id, product_id, quantity, price"
    return apply_changes_sql("shop_order_items", "order_item", columns, condition)


def updated_tables_ctes(*entities: Entity) -> str:
    """Build CTEs that shadow each entity's table with its key and logged columns after changes."""
    return ", ".join(
        f"{e.table} AS ({apply_changes_sql(f'main.{e.table}', e.name, ', '.join(e.logged))})"
        for e in entities
    )
