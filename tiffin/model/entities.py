"""The seven entities of the food-delivery warehouse."""

from pyspark.sql.types import BooleanType, StringType

from tiffin.functions import places
from tiffin.functions.parsing import (
    DATE,
    FLAG,
    INTEGER,
    ISO_TIME,
    TRIMMED,
    decimal_parser,
    utc_timestamp_parser,
)
from tiffin.functions.times import ntz_to_utc
from tiffin.model.spec import LOAD_TIME, Derived, Dimension, Entity, Field, UpsertRules

LOCATION_DERIVED_COLUMNS = (
    Derived("state_code", StringType(), places.state_code, ("state",)),
    Derived("is_union_territory", BooleanType(), places.is_union_territory, ("state",)),
    Derived("capital_city_flag", BooleanType(), places.is_capital, ("state", "city")),
    Derived("city_tier", StringType(), places.city_tier, ("city",)),
)

LOCATION = Entity(
    name="location",
    folder="location",
    description="Service areas",
    columns=(
        Field("locationid", "location_id", INTEGER, required=True),
        Field("city", "city", required=True, max_length=100),
        Field(
            "state",
            "state",
            required=True,
            max_length=100,
            known_values=tuple(places.STATE_CODES),
        ),
        *LOCATION_DERIVED_COLUMNS,
        Field("zipcode", "zip_code", required=True, max_length=10),
        Field("activeflag", "active_flag", required=True, max_length=10),
        Field("createddate", "created_ts", utc_timestamp_parser(" "), required=True),
        Field("modifieddate", "modified_ts", utc_timestamp_parser(" "), strict=True),
    ),
    modified="modified_ts",
    upsert=UpsertRules(
        key=("location_id",),
        surrogate_key="restaurant_location_sk",
        insert_only=("created_ts",),
        defaults={"is_union_territory": "false", "capital_city_flag": "false"},
        guard=("city", "state", "zip_code", "active_flag", "modified_ts"),
    ),
    dimension=Dimension(
        hash_key="restaurant_location_hk",
        key=("location_id",),
        attributes=(
            "city",
            "state",
            *(column.name for column in LOCATION_DERIVED_COLUMNS),
            "zip_code",
            "active_flag",
        ),
        start="eff_start_dt",
        end="eff_end_dt",
        current="current_flag",
        zoned=True,
    ),
)

RESTAURANT = Entity(
    name="restaurant",
    folder="restaurant",
    description="Restaurants",
    columns=(
        Field("restaurantid", "restaurant_id", INTEGER, required=True),
        Field("name", "name", required=True, max_length=100),
        Field("cuisinetype", "cuisine_type"),
        Field("pricing_for_2", "pricing_for_two", decimal_parser(10, 2)),
        Field("restaurant_phone", "restaurant_phone", max_length=15, tag="SENSITIVE"),
        Field("operatinghours", "operating_hours", max_length=100),
        Field("locationid", "location_id_fk", INTEGER, references="location"),
        Field("activeflag", "active_flag", max_length=10),
        Field("openstatus", "open_status", max_length=10),
        Field("locality", "locality", max_length=100),
        Field("restaurant_address", "restaurant_address"),
        Field("latitude", "latitude", decimal_parser(9, 6)),
        Field("longitude", "longitude", decimal_parser(9, 6)),
        Field(
            "createddate", "created_dt", utc_timestamp_parser(" ", fraction_digits=9)
        ),
        Field(
            "modifieddate", "modified_dt", utc_timestamp_parser(" ", fraction_digits=9)
        ),
    ),
    modified="modified_dt",
    omitted=(LOAD_TIME,),
    upsert=UpsertRules(
        key=("restaurant_id",),
        surrogate_key="restaurant_sk",
        defaults={LOAD_TIME: "batch_ts"},
    ),
    dimension=Dimension(
        hash_key="restaurant_hk",
        key=("restaurant_id",),
        attributes=(
            "name",
            "cuisine_type",
            "pricing_for_two",
            "restaurant_phone",
            "operating_hours",
            "location_id_fk",
            "active_flag",
            "open_status",
            "locality",
            "restaurant_address",
            "latitude",
            "longitude",
        ),
        zoned=True,
    ),
)

CUSTOMER = Entity(
    name="customer",
    folder="customer",
    description="Customer accounts",
    columns=(
        Field("customerid", "customer_id", required=True),
        Field("name", "name", required=True, max_length=100),
        Field("mobile", "mobile", max_length=15, tag="PII"),
        Field("email", "email", max_length=100, tag="EMAIL"),
        Field("loginbyusing", "login_by_using", max_length=50),
        Field("gender", "gender", max_length=10, tag="PII"),
        Field("dob", "dob", DATE, tag="PII"),
        Field("anniversary", "anniversary", DATE),
        Field("preferences", "preferences"),
        Field(
            "createddate", "created_dt", utc_timestamp_parser("T", fraction_digits=6)
        ),
        Field(
            "modifieddate", "modified_dt", utc_timestamp_parser("T", fraction_digits=6)
        ),
    ),
    modified="modified_dt",
    upsert=UpsertRules(
        key=("customer_id",),
        surrogate_key="customer_sk",
        defaults={"created_dt": ntz_to_utc("batch_ts")},
    ),
    dimension=Dimension(
        hash_key="customer_hk",
        key=("customer_id",),
        attributes=(
            "name",
            "mobile",
            "email",
            "login_by_using",
            "gender",
            "dob",
            "anniversary",
            "preferences",
        ),
        zoned=True,
    ),
)

ADDRESS = Entity(
    name="address",
    folder="customer-address",
    description="Customers' delivery addresses",
    columns=(
        Field("addressid", "address_id", INTEGER, required=True),
        Field(
            "customerid", "customer_id_fk", INTEGER, strict=True, references="customer"
        ),
        Field("flatno", "flat_no"),
        Field("houseno", "house_no"),
        Field("floor", "floor"),
        Field("building", "building"),
        Field("landmark", "landmark"),
        Field("locality", "locality"),
        Field("city", "city"),
        Field("state", "state"),
        Field("pincode", "pincode"),
        Field("coordinates", "coordinates"),
        Field("primaryflag", "primary_flag"),
        Field("addresstype", "address_type"),
        Field("createddate", "created_date", utc_timestamp_parser("T")),
        Field("modifieddate", "modified_date", utc_timestamp_parser("T")),
    ),
    # In address files, the pincode column comes before state.
    file_order=(
        "addressid",
        "customerid",
        "flatno",
        "houseno",
        "floor",
        "building",
        "landmark",
        "locality",
        "city",
        "pincode",
        "state",
        "coordinates",
        "primaryflag",
        "addresstype",
        "createddate",
        "modifieddate",
    ),
    modified="modified_date",
    upsert=UpsertRules(
        key=("address_id",),
        surrogate_key="customer_address_sk",
        insert_only=("customer_id_fk",),
    ),
    dimension=Dimension(
        hash_key="customer_address_hk",
        key=("address_id",),
        attributes=(
            "customer_id_fk",
            "flat_no",
            "house_no",
            "floor",
            "building",
            "landmark",
            "locality",
            "city",
            "state",
            "pincode",
            "coordinates",
            "primary_flag",
            "address_type",
        ),
        zoned=True,
        as_text=("customer_id_fk",),
    ),
)

MENU = Entity(
    name="menu",
    folder="menu",
    description="Menu items",
    columns=(
        Field("menuid", "menu_id", INTEGER, required=True),
        Field(
            "restaurantid",
            "restaurant_id_fk",
            INTEGER,
            required=True,
            references="restaurant",
        ),
        Field("itemname", "item_name", TRIMMED, required=True),
        Field("description", "description", TRIMMED, required=True),
        Field("price", "price", decimal_parser(10, 2), required=True),
        Field("category", "category", TRIMMED),
        Field("availability", "availability", FLAG),
        Field("itemtype", "item_type", TRIMMED),
        Field("createddate", "created_dt", ISO_TIME),
        Field("modifieddate", "modified_dt", ISO_TIME),
    ),
    modified="modified_dt",
    upsert=UpsertRules(key=("menu_id",), surrogate_key="menu_sk"),
    dimension=Dimension(
        hash_key="menu_dim_hk",
        key=("menu_id",),
        attributes=(
            "restaurant_id_fk",
            "item_name",
            "description",
            "price",
            "category",
            "availability",
            "item_type",
        ),
    ),
)

AGENT = Entity(
    name="agent",
    folder="delivery-agent",
    description="Delivery agents",
    columns=(
        Field("deliveryagentid", "delivery_agent_id", INTEGER, required=True),
        Field("name", "name", required=True),
        Field("phone", "phone", required=True),
        Field("vehicletype", "vehicle_type", required=True),
        Field(
            "locationid",
            "location_id_fk",
            INTEGER,
            required=True,
            references="location",
        ),
        Field("status", "status"),
        Field("gender", "gender"),
        Field("rating", "rating", decimal_parser(4, 2)),
        Field("createddate", "created_dt", ISO_TIME),
        Field("modifieddate", "modified_dt", ISO_TIME),
    ),
    modified="modified_dt",
    upsert=UpsertRules(
        key=("delivery_agent_id",),
        surrogate_key="delivery_agent_sk",
        insert_only=("name",),
    ),
    dimension=Dimension(
        hash_key="delivery_agent_hk",
        key=("delivery_agent_id",),
        attributes=(
            "name",
            "phone",
            "vehicle_type",
            "location_id_fk",
            "status",
            "gender",
            "rating",
        ),
    ),
)

DELIVERY = Entity(
    name="delivery",
    folder="delivery",
    description="States of deliveries",
    columns=(
        Field("deliveryid", "delivery_id", INTEGER, required=True),
        Field("orderid", "order_id_fk", INTEGER, required=True),
        Field(
            "deliveryagentid",
            "delivery_agent_id_fk",
            INTEGER,
            required=True,
            references="agent",
        ),
        Field("deliverystatus", "delivery_status"),
        Field("estimatedtime", "estimated_time"),
        Field(
            "addressid",
            "customer_address_id_fk",
            INTEGER,
            required=True,
            references="address",
        ),
        Field("deliverydate", "delivery_date", ISO_TIME, strict=True),
        Field("createddate", "created_date", ISO_TIME, strict=True),
        Field("modifieddate", "modified_date", ISO_TIME, strict=True),
    ),
    modified="modified_date",
    # The agent is part of the key, so a reassigned delivery has one row per agent.
    upsert=UpsertRules(
        key=("delivery_id", "order_id_fk", "delivery_agent_id_fk"),
        surrogate_key="delivery_sk",
    ),
)

ENTITIES = {
    entity.name: entity
    for entity in (LOCATION, RESTAURANT, CUSTOMER, ADDRESS, MENU, AGENT, DELIVERY)
}
