"""Default planning settings, used as default arguments by the operators."""

# Each time series holds the sales of one product in one store, sorted by SERIES_ORDER_COLUMNS.
SERIES_KEYS = ("store_id", "product_id")
SERIES_ORDER_COLUMNS = ("sale_date", "id")
SERIES_DAY_KEYS = (*SERIES_KEYS, "sale_date")

# Label and ordered feature columns for the demand models.
LABEL_COLUMN = "units_sold"
FEATURE_COLUMNS = (
    "store_id",
    "product_id",
    "dayofweek",
    "month",
    "dayofmonth",
    "promo",
    "lag_7",
    "lag_14",
    "rolling_7",
)
LAGS = (7, 14)
ROLLING_WINDOW_SIZE = 7

# Chronological split: cumulative fractions of the examples at which the training and validation sets end.
SPLIT_POINTS = (0.70, 0.85)
RIDGE_PENALTY = 1.0
MODEL_SEED = 42
HORIZON_DAYS = 7

# Maximum units a store can receive across all products.
SHELF_CAPACITY = 4500
