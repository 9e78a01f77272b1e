"""Current and historical reports on restaurants and their menus."""

from pyspark.sql import DataFrame

from tiffin.model.entities import LOCATION, MENU, RESTAURANT
from tiffin.model.spec import LOAD_TIME
from tiffin.operators.newest import get_current_rows, get_latest_per_batch
from tiffin.operators.ordering import exact_median
from tiffin.operators.relational import aggregate, join_lookup
from tiffin.operators.timeline import build_periods
from tiffin.scratch import materialize

_LOCATION_COLUMNS = ("city", "state_code", "city_tier", "zip_code")

# Prices have eight integer digits and two decimal places, so this width gives at most
# 200,000 buckets of at most 200,000 distinct prices each.
_PRICE_BUCKET_WIDTH = 1000


def menu_summary(raw_restaurant: DataFrame, raw_menu: DataFrame) -> DataFrame:
    """Summarize each restaurant's current menu: item count, availability, categories and prices."""
    items = get_current_rows(
        raw_menu, MENU, ["restaurant_id_fk", "price", "category", "availability"]
    )
    # The counts and median scan the items three times in total, so materialize this narrow projection once.
    items = materialize(
        items.drop("menu_id").withColumnRenamed("restaurant_id_fk", "restaurant_id"),
        "items",
    ).rows
    menu_stats = aggregate(
        items,
        ["restaurant_id"],
        item_count="count(*)",
        available_items="count_if(availability)",
        categories="count(DISTINCT category)",
        min_price="min(price)",
        max_price="max(price)",
    )
    medians = exact_median(
        items, ["restaurant_id"], "price", "median_price", _PRICE_BUCKET_WIDTH
    )
    restaurants = get_current_rows(raw_restaurant, RESTAURANT, ["name"])
    return (
        restaurants.join(menu_stats, "restaurant_id", "left")
        .join(medians, "restaurant_id", "left")
        .selectExpr(
            "restaurant_id",
            "name",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in ("item_count", "available_items", "categories")
            ),
            "min_price",
            "median_price",
            "max_price",
        )
    )


def price_changes(raw_menu: DataFrame) -> DataFrame:
    """Return each menu item price change, with the relative change and when the old price took effect."""
    price_periods = build_periods(
        get_latest_per_batch(raw_menu, MENU, ["restaurant_id_fk", "price"]),
        MENU.key,
        "batch_ts",
        ["price"],
    )
    periods_with_previous = price_periods.selectExpr(
        "*",
        "lag(struct(price, valid_from)) OVER (PARTITION BY menu_id ORDER BY valid_from) AS old",
    )
    return periods_with_previous.filter("old IS NOT NULL").selectExpr(
        "menu_id",
        "valid_from AS changed_at",
        "restaurant_id_fk",
        "old.price AS old_price",
        "price AS new_price",
        "try_divide(CAST(price - old.price AS DOUBLE), CAST(old.price AS DOUBLE)) AS change_ratio",
        "old.valid_from AS old_price_since",
    )


def location_history(raw_restaurant: DataFrame, raw_location: DataFrame) -> DataFrame:
    """Return each restaurant's location attributes, one row per maximal period in which they are unchanged.

    A restaurant's periods at a location are split at that location's version boundaries. Each location gets
    a null placeholder version before its first, to cover any time when the location was still unknown.
    """
    restaurant_periods = build_periods(
        get_latest_per_batch(raw_restaurant, RESTAURANT, ["location_id_fk"]),
        RESTAURANT.key,
        "batch_ts",
        ["location_id_fk"],
    )
    versions = build_periods(
        get_latest_per_batch(raw_location, LOCATION, _LOCATION_COLUMNS),
        LOCATION.key,
        "batch_ts",
        _LOCATION_COLUMNS,
    )
    location_periods = (
        versions.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY location_id ORDER BY valid_from) = 1 AS is_first",
        )
        .selectExpr(
            "*", "explode(if(is_first, array(false, true), array(true))) AS is_known"
        )
        .selectExpr(
            "location_id AS location_id_fk",
            "if(is_known, valid_from, NULL) AS place_from",
            "if(is_known, valid_to, valid_from) AS place_to",
            *(f"if(is_known, {name}, NULL) AS {name}" for name in _LOCATION_COLUMNS),
        )
    )
    overlap_condition = (
        "(place_from < valid_to) IS NOT FALSE AND (valid_from < place_to) IS NOT FALSE"
    )
    return join_lookup(
        restaurant_periods,
        location_periods,
        ["location_id_fk"],
        where=overlap_condition,
    ).selectExpr(
        "restaurant_id",
        "greatest(valid_from, place_from) AS valid_from",
        "least(valid_to, place_to) AS valid_to",
        "location_id_fk",
        *_LOCATION_COLUMNS,
    )


def daily_snapshots(raw_restaurant: DataFrame) -> DataFrame:
    """Count total, active and open restaurants per calendar day and location.

    Restaurants are aggregated by date range first, so only the aggregates are exploded into daily rows.
    """
    versions = get_latest_per_batch(
        raw_restaurant, RESTAURANT, ["location_id_fk", "active_flag", "open_status"]
    )
    date_ranges = versions.selectExpr(
        "*",
        "CAST(batch_ts AS DATE) AS first_date",
        "CAST(lead(batch_ts) OVER (PARTITION BY restaurant_id ORDER BY batch_ts) AS DATE) - 1 AS last_date",
    ).filter("(first_date <= last_date) IS NOT FALSE")
    count_exprs = {
        "restaurants": "count(*)",
        "active_restaurants": "count_if(active_flag = 'Yes')",
        "open_restaurants": "count_if(active_flag = 'Yes' AND open_status = 'Open')",
    }
    daily_counts = (
        aggregate(
            date_ranges, ["location_id_fk", "first_date", "last_date"], **count_exprs
        )
        .withColumn(
            "final_date",
            raw_restaurant.selectExpr(f"CAST(max({LOAD_TIME}) AS DATE)").scalar(),
        )
        .selectExpr(
            "*",
            "explode(sequence(first_date, coalesce(last_date, final_date))) AS snapshot_date",
        )
    )
    return aggregate(
        daily_counts,
        ["snapshot_date", "location_id_fk"],
        **{name: f"sum({name})" for name in count_exprs},
    )
