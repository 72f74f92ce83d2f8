"""Names of the topics that the jobs read and write."""

# Published from the product table and the CSV files.
PRODUCTS = "coffee_products"
CSV_PRODUCTS = "coffee-products"
DRINKS_INFO = "drinks-info"
NUTRITION_INFO = "nutrition-info"
PRODUCER_METRICS = "producer_metrics"

# Written by the drink analytics jobs.
ROUTED_DRINKS = ("no_milk_drinks", "coconut_milk_drinks", "other_milk_drinks")
HIGH_CALORIE_COUNT = "high_calorie_count"
NO_MILK_CALORIES_SUM = "no_milk_calories_sum"
TUMBLING_METRICS = "producer_metrics_tumbling"
HOPPING_METRICS = "producer_metrics_hopping"
SESSION_METRICS = "producer_metrics_session"
WINDOWED_CALORIES = "windowed_calories"
WINDOWED_COUNT = "windowed_count"
DEDUPLICATED_TOTALS = "resend_free_totals"
PRODUCT_VARIETY = "product_variety"

# Written by the nutrition join.
HIGH_CALORIE_NUTRITION = "high-calorie-nutrition"
LOW_CALORIE_NUTRITION = "low-calorie-nutrition"
JOINED_NUTRITION = "joined-nutrition-info"

# Dead-letter topics for invalid or late records, tagged with a ``reason``; one per job that rejects records.
CSV_REJECTS = "csv_rejects"
ROUTING_REJECTS = "routing_rejects"
BRANCH_REJECTS = "branch_rejects"
TOTALS_REJECTS = "totals_rejects"
WINDOW_REJECTS = "window_rejects"
JOIN_REJECTS = "join_rejects"

# Written when rejected drinks are replayed.
REPAIRED_DRINKS = "repaired_drinks"
UNREPAIRED_DRINKS = "unrepaired_drinks"
REPAIRED_TOTALS = "repaired_totals"

TOTALS_TOPICS = (HIGH_CALORIE_COUNT, NO_MILK_CALORIES_SUM)
WINDOW_METRICS_TOPICS = (TUMBLING_METRICS, HOPPING_METRICS, SESSION_METRICS)
AGGREGATE_TOPICS = (*TOTALS_TOPICS, *WINDOW_METRICS_TOPICS)
PRODUCT_WINDOW_TOPICS = (WINDOWED_CALORIES, WINDOWED_COUNT)
CALORIE_BAND_TOPICS = (HIGH_CALORIE_NUTRITION, LOW_CALORIE_NUTRITION)
REPORT_TOPICS = (
    *ROUTED_DRINKS,
    *TOTALS_TOPICS,
    *PRODUCT_WINDOW_TOPICS,
    PRODUCER_METRICS,
)
