"""Predict a menu item's category from its name and description.

The model is a decision list (Yarowsky, 1994): each training feature becomes a rule that predicts its
most frequent category, and an item is classified by the most reliable matching rule. The last word
of a name usually identifies the dish, so last-word rules take precedence over other word rules.
Training and inference use aggregations and joins, so there is no limit on vocabulary size.
"""

from pyspark.sql import DataFrame

from tiffin.model.entities import MENU
from tiffin.model.spec import LOAD_TIME
from tiffin.operators.newest import get_current_rows
from tiffin.operators.relational import aggregate, join_lookup, union_all
from tiffin.scratch import materialize
from tiffin.sources.store import save_table

# Feature kinds: a constant shared by all items, any word of the text, and the last word of the name.
_ANY_ITEM, _WORD, _LAST_WORD = 0, 1, 2

# Pseudocount of counterexamples added to every rule, so a feature seen once is not treated as certain.
_SMOOTHING_COUNT = 2


def get_menu_items(raw_menu: DataFrame) -> DataFrame:
    """Return current menu items with their label, if any, and a flag for items from the initial batch."""
    items_df = get_current_rows(
        raw_menu,
        MENU,
        ["item_name", "description", "category"],
        first_batch=f"min({LOAD_TIME})",
    )
    return items_df.withColumn(
        "initial_batch", raw_menu.selectExpr(f"min({LOAD_TIME})").scalar()
    ).selectExpr(
        "menu_id",
        "item_name",
        "description",
        "nullif(category, '') AS category",
        "first_batch = initial_batch AS is_initial",
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit one rule per feature, with columns ``kind``, ``clue``, ``suggestion`` and ``reliability``."""
    votes_df = aggregate(
        _extract_features(training_df), ["kind", "clue", "category"], votes="count(*)"
    )
    return aggregate(
        votes_df,
        ["kind", "clue"],
        suggestion="min_by(category, struct(-votes, category))",
        reliability=f"max(votes) / (sum(votes) + {_SMOOTHING_COUNT})",
    )


def predict(items_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each item's id, label and ``predicted_category``, which is null only if there are no rules."""
    # Attach the default rule as a scalar subquery. A join would skew every item onto a single key.
    default_rule = (
        rules_df.filter(f"kind = {_ANY_ITEM}")
        .selectExpr("struct(kind, suggestion, reliability)")
        .scalar()
    )
    matched_rules_df = union_all(
        [
            join_lookup(
                _extract_features(items_df).filter(f"kind != {_ANY_ITEM}"),
                rules_df,
                ["kind", "clue"],
                "inner",
            ),
            items_df.withColumn("rule", default_rule).select(
                "menu_id", "category", "rule.*"
            ),
        ]
    )
    prediction_expr = f"min_by(suggestion, struct(suggestion IS NULL, kind != {_LAST_WORD}, -reliability, suggestion))"
    return aggregate(
        matched_rules_df, ["menu_id", "category"], predicted_category=prediction_expr
    )


def fill_categories(raw_menu: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a model on the labelled items of the initial batch, then predict all other items."""
    items_df = materialize(get_menu_items(raw_menu), "items").rows
    is_training = "is_initial AND category IS NOT NULL"
    rules_df = save_table(
        fit(items_df.filter(is_training)),
        model_path,
        "category_model",
        "Rules that suggest a category",
    )
    return predict(items_df.filter(f"NOT ({is_training})"), rules_df)


def _extract_features(items_df: DataFrame) -> DataFrame:
    words_expr = r"array_distinct(regexp_extract_all(lower(item_name || ' ' || description), r'[\p{L}\p{M}]+', 0))"
    exploded_df = items_df.selectExpr(
        "menu_id",
        "category",
        f"posexplode(array('', substring_index(item_name, ' ', -1)) || {words_expr}) AS (place, clue)",
    )
    kind_expr = (
        f"CASE place WHEN 0 THEN {_ANY_ITEM} WHEN 1 THEN {_LAST_WORD} ELSE {_WORD} END"
    )
    return exploded_df.selectExpr("menu_id", "category", f"{kind_expr} AS kind", "clue")
