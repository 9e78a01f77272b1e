"""Location attributes derived from Indian state and city names.

Lookups use exact matching. The reference data has inconsistent spellings (Bangalore vs. Bengaluru,
``&`` vs. ``and``, tier label casing), which are preserved because published dimensions depend on them.
"""

from tiffin.functions.sqltext import case_when, is_in, literal

# Two-letter codes of the states and union territories.
STATE_CODES = {
    "Andhra Pradesh": "AP",
    "Arunachal Pradesh": "AR",
    "Assam": "AS",
    "Bihar": "BR",
    "Chhattisgarh": "CG",
    "Goa": "GA",
    "Gujarat": "GJ",
    "Haryana": "HR",
    "Himachal Pradesh": "HP",
    "Jharkhand": "JH",
    "Karnataka": "KA",
    "Kerala": "KL",
    "Madhya Pradesh": "MP",
    "Maharashtra": "MH",
    "Manipur": "MN",
    "Meghalaya": "ML",
    "Mizoram": "MZ",
    "Nagaland": "NL",
    "Odisha": "OR",
    "Punjab": "PB",
    "Rajasthan": "RJ",
    "Sikkim": "SK",
    "Tamil Nadu": "TN",
    "Telangana": "TG",
    "Tripura": "TR",
    "Uttar Pradesh": "UP",
    "Uttarakhand": "UK",
    "West Bengal": "WB",
    "Andaman and Nicobar Islands": "AN",
    "Chandigarh": "CH",
    "Dadra and Nagar Haveli and Daman and Diu": "DN",
    "Delhi": "DL",
    "Jammu and Kashmir": "JK",
    "Ladakh": "LA",
    "Lakshadweep": "LD",
    "Puducherry": "PY",
}

# State names that count as union territories.
UNION_TERRITORIES = (
    "Andaman and Nicobar Islands",
    "Chandigarh",
    "Dadra and Nagar Haveli and Daman and Diu",
    "Delhi",
    "Jammu and Kashmir",
    "Ladakh",
    "Lakshadweep",
    "Puducherry",
    "New Delhi",
)

# Capital cities by state name.
CAPITALS = {
    "Andhra Pradesh": ["Amaravati"],
    "Arunachal Pradesh": ["Itanagar"],
    "Assam": ["Dispur"],
    "Bihar": ["Patna"],
    "Chhattisgarh": ["Naya Raipur"],
    "Goa": ["Panaji"],
    "Gujarat": ["Gandhinagar"],
    "Haryana": ["Chandigarh"],
    "Himachal Pradesh": ["Shimla"],
    "Jharkhand": ["Ranchi"],
    "Karnataka": ["Bangalore"],
    "Kerala": ["Thiruvananthapuram"],
    "Madhya Pradesh": ["Bhopal"],
    "Maharashtra": ["Mumbai"],
    "Manipur": ["Imphal"],
    "Meghalaya": ["Shillong"],
    "Mizoram": ["Aizawl"],
    "Nagaland": ["Kohima"],
    "Odisha": ["Bhubaneswar"],
    "Punjab": ["Chandigarh"],
    "Rajasthan": ["Jaipur"],
    "Sikkim": ["Gangtok"],
    "Tamil Nadu": ["Chennai"],
    "Telangana": ["Hyderabad"],
    "Tripura": ["Agartala"],
    "Uttar Pradesh": ["Lucknow"],
    "Uttarakhand": ["Dehradun"],
    "West Bengal": ["Kolkata"],
    "Andaman & Nicobar Islands": ["Sri Vijaya Puram"],
    "Chandigarh": ["Chandigarh"],
    "Dadra & Nagar Haveli and Daman & Diu": ["Daman"],
    "Delhi": ["New Delhi"],
    "Jammu and Kashmir": ["Srinagar", "Jammu"],
    "Ladakh": ["Leh"],
    "Lakshadweep": ["Kavaratti"],
    "Puducherry": ["Puducherry"],
}

# Cities by market tier; unlisted cities default to the lowest tier.
CITY_TIERS = {
    "TIER-1": (
        "Mumbai",
        "Delhi",
        "Bengaluru",
        "Hyderabad",
        "Chennai",
        "Kolkata",
        "Pune",
        "Ahmedabad",
    ),
    "Tier-2": (
        "Jaipur",
        "Lucknow",
        "Kanpur",
        "Nagpur",
        "Indore",
        "Bhopal",
        "Patna",
        "Vadodara",
        "Coimbatore",
        "Ludhiana",
        "Agra",
        "Nashik",
        "Ranchi",
        "Meerut",
        "Raipur",
        "Guwahati",
        "Chandigarh",
    ),
}
LOWEST_TIER = "Tier-3"


def state_code(state: str) -> str:
    """Look up the two-letter state code. Unknown names yield null."""
    entries = ", ".join(
        f"{literal(name)}, {literal(code)}" for name, code in STATE_CODES.items()
    )
    return f"try_element_at(map({entries}), {state})"


def is_union_territory(state: str) -> str:
    """Check whether the state is a union territory. The result is never null."""
    return is_in(state, UNION_TERRITORIES)


def is_capital(state: str, city: str) -> str:
    """Check whether the city is a capital of the state. The result is never null."""
    entries = ", ".join(
        f"{literal(name)}, array({', '.join(map(literal, cities))})"
        for name, cities in CAPITALS.items()
    )
    return f"coalesce(array_contains(try_element_at(map({entries}), {state}), {city}), false)"


def city_tier(city: str) -> str:
    """Look up the city's tier label. The result is never null."""
    branches = (
        (is_in(city, cities), literal(tier)) for tier, cities in CITY_TIERS.items()
    )
    return case_when(branches, literal(LOWEST_TIER))
