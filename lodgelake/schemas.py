"""Column lists and schemas shared by the jobs."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# The 24 columns of a raw listings row, in source order.
LISTING_COLUMNS = [
    "id", "name", "description", "last_scraped", "host_id", "host_name", "host_since",
    "host_response_rate", "host_is_superhost", "neighbourhood_cleansed", "latitude",
    "longitude", "property_type", "room_type", "accommodates", "bedrooms", "beds", "price",
    "security_deposit", "cleaning_fee", "extra_people", "availability_365",
    "review_scores_rating", "reviews_per_month",
]

# The 17 listing columns that the silver step keeps, in output order.
CLEAN_LISTING_COLUMNS = [
    "id", "host_id", "neighbourhood_cleansed", "room_type", "price", "cleaning_fee",
    "security_deposit", "extra_people", "host_response_rate", "review_scores_rating",
    "reviews_per_month", "accommodates", "bedrooms", "beds", "availability_365",
    "latitude", "longitude",
]

# The six values a review feed file carries, in file order.
FEED_COLUMNS = ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"]

# Review feed schema.  Ids are 64-bit: newer listing and review ids exceed 2^31.
FEED_SCHEMA = StructType([
    StructField("listing_id", LongType()),
    StructField("id", LongType()),
    StructField("date", StringType()),
    StructField("reviewer_id", LongType()),
    StructField("reviewer_name", StringType()),
    StructField("comments", StringType()),
])

# Review columns of the silver table: the feed columns with id renamed.
SILVER_REVIEW_COLUMNS = ["listing_id", "review_id", "date", "reviewer_id", "reviewer_name", "comments"]
SILVER_COLUMNS = SILVER_REVIEW_COLUMNS + CLEAN_LISTING_COLUMNS

# Columns added when a dataset lands in bronze.
STAMP_COLUMNS = ["processing_date", "year", "month", "day"]
DATE_PARTITIONS = ["year", "month", "day"]
